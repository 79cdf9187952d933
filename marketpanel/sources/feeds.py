"""Landed source tables, always read with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table named in ``SOURCE_SCHEMAS``.

    The schema is declared rather than inferred, so a vendor-side type change
    fails the scan instead of flowing silently downstream.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
