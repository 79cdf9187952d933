"""Raw → bronze: typed, strictly positive, one bar per ticker and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpanel.functions import all_positive, dedup_order, first_failing, nan_to_null, round_volume
from marketpanel.schemas import DEDUP_ORDER, POSITIVE_COLUMNS, RAW_PRICES


def enforce_types(df: DataFrame, schema: T.StructType = RAW_PRICES) -> DataFrame:
    """Select the schema's columns by name, in order, cast to their types.

    Doubles have NaN turned into NULL, and fractions become whole numbers by
    rounding half to even; under ANSI mode an unparsable value fails the cast
    instead of becoming NULL.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.LongType) and isinstance(df.schema[f.name].dataType, (T.DoubleType, T.FloatType)):
            c = round_volume(c)
        c = c.cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def filter_positive(df: DataFrame, cols: list[str] = POSITIVE_COLUMNS) -> DataFrame:
    """Rows whose columns are all strictly positive; NULL fails. ``adj_close`` is not checked."""
    return df.filter(all_positive(cols))


def reject_reason(df: DataFrame, cols: list[str] = POSITIVE_COLUMNS) -> DataFrame:
    """Adds ``reason``: the first of ``cols`` that is NULL or not positive (NULL when valid)."""
    return df.withColumn("reason", first_failing(cols))


def dedup_bars(df: DataFrame, keys: tuple[str, ...] = ("ticker", "date"), order=DEDUP_ORDER) -> DataFrame:
    """Keep one whole row per key: the first under the preference order.

    Rows tied on every ordering column are identical in all bar values, so the
    choice is deterministic whatever the partitioning. The ``row_number() = 1``
    filter is planned as a window group limit, which also trims duplicates
    before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*dedup_order(order))
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1)
              .drop("_rank"))


def bronze_prices(raw: DataFrame) -> DataFrame:
    """Typed, valid, unique bars. The filter runs before dedup, so an invalid
    duplicate never displaces a valid row."""
    return dedup_bars(filter_positive(enforce_types(raw)))
