"""Streaming reads of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.schemas import SOURCE_SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def read_source_stream(spark: SparkSession, data_dir: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed table with its declared schema.

    A landing folder ``<data_dir>/<name>.parquet/`` is streamed file by file as
    files arrive; a single landed file is picked out of ``data_dir`` by name.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
