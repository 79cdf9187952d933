"""Partition-count helpers: CPU-heavy steps over few input splits, and series that are sorted in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Most rows that a task should sort: some 100 MB of prices.
SORTED_ROWS = 500_000


def by_series(df: DataFrame, by: str = "ticker") -> DataFrame:
    """Deal out rows by series, in as many tasks as it takes to sort each task's rows in memory.

    Windows over ``by`` need no further shuffle. Left to itself, Spark merges small
    partitions by their compressed size, and the rows of one task may not fit when sorted.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, df.count() // SORTED_ROWS), by)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when ``df`` has fewer partitions than the cluster has cores.

    CPU-bound work per row (parsing a whole file, many passes of tree
    learning) would otherwise run on a few cores when the input arrived as a
    few large splits or was coalesced after a shuffle. With many partitions,
    as at scale, nothing is shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
