"""Restartable jobs that take on what has landed since the last run.

Every run finds the deliveries (responses or files) that the table has not
taken yet by an anti-join on their ids, so one that lands late for an old load is
picked up like any other. Its rows and the list of ids it took become part of
the table in one commit: a run that stops anywhere leaves the table as it was,
and starting it again neither loses nor doubles rows.

``loads_per_run`` bounds how many loads one run takes on; by default it takes all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.functions import all_positive
from marketpanel.schemas import BAR_COLUMNS
from marketpanel.session import dataset_root
from marketpanel.sources.feeds import read_source
from marketpanel.sources.responses import ingest_prices
from marketpanel.sources.tables import TableStore
from marketpanel.streaming.jobs import merge_months, month_parts

TAKEN = "taken"


def table_rows(store: TableStore, name: str) -> DataFrame:
    """Rows of a table that also keeps the ids of the deliveries they came from."""
    return store.spark.read.parquet(*(p for p in store.parts(name) if not p.endswith(TAKEN)))


def take_pending(store: TableStore, name: str, deliveries: DataFrame, key: str,
                 loads_per_run: int | None = None) -> tuple[DataFrame, str] | None:
    """Deliveries that the table has not taken, and the part folder that lists them; None if there are none.

    The list is written first and read back, so what lands meanwhile waits for the next run.
    """
    spark = store.spark
    pending = deliveries.select(key, "load_id")
    lists = [p for p in store.parts(name) if p.endswith(TAKEN)]
    if lists:
        pending = pending.join(spark.read.parquet(*lists).select(key), key, "left_anti")
    if loads_per_run:
        first = pending.select("load_id").distinct().orderBy("load_id").limit(loads_per_run)
        pending = pending.join(first, "load_id", "left_semi").select(key, "load_id")
    part = f"{store.new_part(name)}-{TAKEN}"
    pending.write.parquet(part)
    taken = spark.read.parquet(part)
    if taken.isEmpty():
        return None
    return deliveries.join(taken.select(key), key, "left_semi"), part


def append_pending(store: TableStore, name: str, deliveries: DataFrame, key: str,
                   to_rows: Callable[[DataFrame], DataFrame], loads_per_run: int | None = None) -> bool:
    """One run: append the rows of pending deliveries. False when nothing was pending."""
    found = take_pending(store, name, deliveries, key, loads_per_run)
    if found is None:
        return False
    todo, taken = found
    part = store.new_part(name)
    to_rows(todo).write.parquet(part)
    store.commit(name, [*store.parts(name), part, taken])
    return True


def ingest_pending(spark: SparkSession, data_dir: str, store: TableStore, loads_per_run: int | None = None) -> bool:
    """One run of raw ingest: append every in-range bar of the pending responses."""
    universe = read_source(spark, data_dir, "universe")
    return append_pending(store, "raw.prices", read_source(spark, data_dir, "price_responses"), "response_id",
                          lambda todo: ingest_prices(todo, universe, keep=("response_id", "load_id")), loads_per_run)


def incremental_ingest(spark: SparkSession, data_dir: str, loads_per_run: int | None = None) -> DataFrame:
    """Append landed responses to ``raw.prices`` until none is pending; returns the table."""
    store = TableStore(spark, f"{dataset_root(spark, data_dir)}/incremental")
    while ingest_pending(spark, data_dir, store, loads_per_run):
        pass
    if not store.exists("raw.prices"):
        raise ValueError("no responses to ingest")
    return table_rows(store, "raw.prices").select(*BAR_COLUMNS, "response_id")


def merge_pending(spark: SparkSession, data_dir: str, store: TableStore, loads_per_run: int | None = None) -> bool:
    """One run of the bronze merge: merge the valid bars of pending responses into their months."""
    name = "bronze.prices"
    found = take_pending(store, name, read_source(spark, data_dir, "price_responses"), "response_id", loads_per_run)
    if found is None:
        return False
    todo, taken = found
    valid = ingest_prices(todo, read_source(spark, data_dir, "universe")).filter(all_positive())
    merge_months(store, name, valid, also=[taken])
    return True


def merge_bronze_incremental(spark: SparkSession, data_dir: str, loads_per_run: int | None = None) -> DataFrame:
    """Merge new responses into the existing bronze table instead of rebuilding it; returns the table."""
    store = TableStore(spark, f"{dataset_root(spark, data_dir)}/incremental")
    while merge_pending(spark, data_dir, store, loads_per_run):
        pass
    return spark.read.parquet(*month_parts(store, "bronze.prices").values()).select(*BAR_COLUMNS)
