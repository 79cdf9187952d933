"""Bronze → silver: validity stamps and clipping of prices to mean ± k sample deviations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.schemas import PRICE_COLUMNS, SIGMA_K


def sigma_bounds(df: DataFrame, cols: list[str] = PRICE_COLUMNS, k: float = SIGMA_K) -> DataFrame:
    """One row per column: count, mean and sample deviation of its non-NULL values, and the bounds.

    All columns are reduced in a single aggregate (one pass, partial
    aggregation on every partition), then unpivoted to a row per column.
    ``stddev``, ``lower`` and ``upper`` are NULL with fewer than two values.
    """
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__m"),
                 F.stddev_samp(c).alias(f"{c}__s")]
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{c}', `{c}__n`, `{c}__m`, `{c}__s`" for c in cols)
    long = wide.selectExpr(f"stack({len(cols)}, {rows}) as (column_name, n_values, mean, stddev)")
    return long.select(
        "column_name",
        F.col("n_values").cast("bigint").alias("n_values"),
        "mean",
        "stddev",
        (F.col("mean") - F.lit(k) * F.col("stddev")).alias("lower"),
        (F.col("mean") + F.lit(k) * F.col("stddev")).alias("upper"),
    )


def collect_bounds(bounds: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Bring the per-column bounds (one small row per column) to the driver."""
    return {r["column_name"]: (r["lower"], r["upper"]) for r in bounds.collect()}


def clip(c: Column, lower, upper) -> Column:
    """Values above ``upper`` become ``upper``, below ``lower`` become ``lower``; NULL stays NULL.

    A NULL bound clips nothing on its side (a comparison with NULL is never
    true), which is what undefined bounds must do.
    """
    lower = lower if isinstance(lower, Column) else F.lit(lower).cast("double")
    upper = upper if isinstance(upper, Column) else F.lit(upper).cast("double")
    return F.when(c > upper, upper).when(c < lower, lower).otherwise(c)


def winsorize(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Clip each column in ``bounds`` to its (lower, upper); other columns, rows and order unchanged."""
    return df.select(*[clip(F.col(c), *bounds[c]).alias(c) if c in bounds else F.col(c)
                       for c in df.columns])


def winsorize_by(df: DataFrame, by: str = "ticker", cols: list[str] = PRICE_COLUMNS,
                 k: float = SIGMA_K) -> DataFrame:
    """Clip with bounds computed within each ``by`` group.

    The group statistics are window aggregates over ``by``, so the rows are
    shuffled once by the key and never joined back. A group with fewer than
    two non-NULL values in a column keeps that column unchanged.
    """
    w = Window.partitionBy(by)
    out = []
    for c in df.columns:
        if c in cols:
            m = F.avg(c).over(w)
            s = F.stddev_samp(c).over(w)
            out.append(clip(F.col(c), m - F.lit(k) * s, m + F.lit(k) * s).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def stamp_validity(df: DataFrame, time: str = "date", close: bool = False,
                   by: str = "ticker") -> DataFrame:
    """Adds ``valid_from`` = the bar's date and ``valid_to``.

    ``valid_to`` is NULL (open-ended) by default; with ``close=True`` it is the
    next bar date of the same ticker, so each ticker's intervals tile its span.
    """
    if close:
        valid_to = F.lead(time).over(Window.partitionBy(by).orderBy(time))
    else:
        valid_to = F.lit(None).cast("date")
    return df.withColumns({"valid_from": F.col(time), "valid_to": valid_to})


def silver_prices(bronze: DataFrame, k: float = SIGMA_K, cols: list[str] = PRICE_COLUMNS,
                  by: str | None = None, close_validity: bool = False):
    """Validity-stamped, winsorized bars and the bounds that were applied.

    Pooled bounds (the default) are one aggregate over the whole table, brought
    to the driver as ten numbers and applied as literals. ``by="ticker"``
    computes them per ticker instead. Returns ``(silver, bounds)``; ``bounds``
    is ``None`` for per-group clipping.
    """
    stamped = stamp_validity(bronze, close=close_validity)
    if by is not None:
        return winsorize_by(stamped, by=by, cols=cols, k=k), None
    bounds = sigma_bounds(bronze, cols, k)
    return winsorize(stamped, collect_bounds(bounds)), bounds
