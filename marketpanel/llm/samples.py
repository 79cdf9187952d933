"""Bounded, repeatable samples of rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_ids(rows: DataFrame, key: str, group: str, size: int) -> DataFrame:
    """At most ``size`` rows of each group, those whose key hashes lowest.

    Groups are few, such as languages or labels. The size of a group tells below which hash about twice as many rows lie as
    are wanted. Only those are ranked, so no task sorts a whole group.
    """
    rows = rows.select(key, group)
    share = F.least(F.lit(1.0), (2 * size + 50) / F.col("_rows"))
    shares = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")).select(group, share.alias("_share"))
    place = F.pmod(F.xxhash64(key), F.lit(1 << 32)) / float(1 << 32)
    low = rows.join(F.broadcast(shares), group).where(place < F.col("_share"))
    ranked = low.withColumn("_rank", F.row_number().over(Window.partitionBy(group).orderBy(place, key)))
    return ranked.where(F.col("_rank") <= size).select(key, group)
