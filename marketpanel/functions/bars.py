"""Expressions over single bars: value normalisation, validity and preference order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketpanel.schemas import DEDUP_ORDER, POSITIVE_COLUMNS


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL: Spark treats NaN as larger than any number and it poisons averages."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def round_volume(c: Column | str) -> Column:
    """Delivered volume to a whole number, half to even (12.5 → 12, 13.5 → 14); NaN → NULL."""
    return F.bround(nan_to_null(c), 0).cast("bigint")


def all_positive(cols: list[str] = POSITIVE_COLUMNS) -> Column:
    """True when every column is strictly positive; a NULL value fails (never NULL itself)."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.col(c) > 0, F.lit(False)) for c in cols])


def first_failing(cols: list[str] = POSITIVE_COLUMNS) -> Column:
    """Name of the first column that is NULL or not positive, else NULL."""
    expr = None
    for c in cols:
        cond = F.col(c).isNull() | (F.col(c) <= 0)
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr


def dedup_order(order=DEDUP_ORDER) -> list[Column]:
    """Sort expressions of the bar preference rule, NULLs last in each."""
    return [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last()
            for c, d in order]
