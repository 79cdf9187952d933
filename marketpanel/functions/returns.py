"""Return arithmetic on Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_return(num: Column, den: Column) -> Column:
    """``num / den - 1``; NULL when either side is NULL or the divisor is zero."""
    return F.try_divide(num, den) - F.lit(1.0)


def excess_return(stock_ret: Column, bench_ret: Column) -> Column:
    """Return in excess of the benchmark; NULL when either side is missing."""
    return stock_ret - bench_ret


def hit_flag(excess: Column, threshold: float) -> Column:
    """1 when the excess return reaches the threshold, else 0 — also when it is unknown."""
    return F.when(excess >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
