"""Streaming ingest, bronze upsert and latest-bar state.

All three read ``price_responses`` as a stream (joined with the static
universe) and checkpoint to the shared checkpoint folder, so a restarted query
resumes from its last committed micro-batch:

* raw ingest appends through the file sink, whose commit log makes each
  micro-batch land exactly once;
* the bronze upsert merges each micro-batch into the keyed table, rewriting
  only the months the batch touches and committing them at once; the merge keeps the preferred bar per key, so replaying a
  batch changes nothing;
* the latest bar per ticker is a stateful aggregation (one state row per
  ticker) whose complete result replaces the snapshot table every batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.functions import all_positive
from marketpanel.operators.clean import dedup_bars
from marketpanel.schemas import BAR_COLUMNS, INGEST_END, INGEST_START
from marketpanel.session import checkpoint_root, dataset_root
from marketpanel.sources.feeds import read_source
from marketpanel.sources.responses import ingest_prices
from marketpanel.sources.tables import TableStore
from marketpanel.streaming.sources import read_source_stream


def _checkpoint(spark: SparkSession, data_dir: str, query: str) -> str:
    key = dataset_root(spark, data_dir).rsplit("/", 1)[-1]
    return f"{checkpoint_root(spark)}/streams/{key}/{query}"


def streaming_raw(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("response_id",),
                  start: str = INGEST_START, end: str = INGEST_END,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of streamed responses for the active universe (a stream-static semi-join)."""
    responses = read_source_stream(spark, data_dir, "price_responses", max_files_per_trigger)
    return ingest_prices(responses, read_source(spark, data_dir, "universe"), start, end, keep=keep)


def stream_ingest(raw_stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append streamed raw rows to ``table_path`` until the available input is processed."""
    q = (raw_stream.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table_path))
    q.awaitTermination()


def stream_ingest_responses(spark: SparkSession, data_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``raw.prices`` current from the response stream; returns the table."""
    store = TableStore(spark, f"{dataset_root(spark, data_dir)}/stream")
    path = store.path("raw.prices")
    stream_ingest(streaming_raw(spark, data_dir, max_files_per_trigger=max_files_per_trigger), path,
                  _checkpoint(spark, data_dir, "ingest"))
    return spark.read.parquet(path).select(*BAR_COLUMNS, "response_id")


def _month(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def merge_bars(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The preferred bar per (ticker, date) over the stored rows and a new batch."""
    rows = batch if existing is None else existing.unionByName(batch)
    return dedup_bars(rows)


def month_parts(store: TableStore, name: str) -> dict[str, str]:
    """Part folder of each month of a keyed table."""
    return {p.rsplit("month=", 1)[1]: p for p in store.parts(name) if "/month=" in p}


def merge_months(store: TableStore, name: str, batch: DataFrame, also: list[str] = ()) -> None:
    """Merge one batch of valid bars into a keyed table with one part a month.

    Only the months that the batch has are read and written anew; they take
    effect, with the part folders in ``also``, in one commit.
    """
    spark = store.spark
    batch = batch.select(*BAR_COLUMNS, _month(F.col("date")).alias("month")).persist()
    try:
        months = [r["month"] for r in batch.select("month").distinct().collect()]
        stored = month_parts(store, name)
        touched = [stored[m] for m in months if m in stored]
        existing = None
        if touched:
            existing = spark.read.parquet(*touched).withColumn("month", _month(F.col("date")))
        part = store.new_part(name)
        if months:
            merge_bars(existing, batch).write.partitionBy("month").parquet(part)
        merged = stored | {m: f"{part}/month={m}" for m in months}
        rest = [p for p in store.parts(name) if "/month=" not in p]
        store.commit(name, [*merged.values(), *rest, *also])
    finally:
        batch.unpersist()


def stream_bronze_upsert(spark: SparkSession, data_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert each streamed valid bar into ``bronze.prices`` keyed by (ticker, date); returns the table."""
    store = TableStore(spark, f"{dataset_root(spark, data_dir)}/stream")
    valid = streaming_raw(spark, data_dir, keep=(), max_files_per_trigger=max_files_per_trigger) \
        .filter(all_positive())

    def each(batch: DataFrame, epoch: int) -> None:
        merge_months(store, "bronze.prices", batch)

    q = (valid.writeStream.foreachBatch(each).option("checkpointLocation",
                                                     _checkpoint(spark, data_dir, "bronze_upsert"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(*month_parts(store, "bronze.prices").values()).select(*BAR_COLUMNS)


def latest_key() -> Column:
    """Orders bars so that the maximum is the latest date, then the first under the bronze
    preference (volume descending; close, open, high, low, adj_close ascending, NULLs last)."""
    return F.struct(
        F.col("date"), F.col("volume"), -F.col("close"), -F.col("open"), -F.col("high"), -F.col("low"),
        F.col("adj_close").isNotNull(), -F.col("adj_close"))


def stream_latest_bars(spark: SparkSession, data_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest clean bar per ticker maintained as keyed streaming state; returns the snapshot."""
    store = TableStore(spark, f"{dataset_root(spark, data_dir)}/stream")
    valid = streaming_raw(spark, data_dir, keep=(), max_files_per_trigger=max_files_per_trigger) \
        .filter(all_positive())
    best = valid.groupBy("ticker").agg(F.max(F.struct(latest_key().alias("k"), F.struct(*BAR_COLUMNS).alias("bar")))
                                       .alias("best"))
    snapshot = best.select("best.bar.*")

    def each(batch: DataFrame, epoch: int) -> None:
        store.replace(batch.select("ticker", "date", "open", "high", "low", "close", "adj_close", "volume"),
                      "snapshot.latest_bars")

    q = (snapshot.writeStream.outputMode("complete").foreachBatch(each)
         .option("checkpointLocation", _checkpoint(spark, data_dir, "latest_bars"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return store.read("snapshot.latest_bars")
