"""Silver → gold: forward-filled prices, trailing momentum, forward and excess returns.

Every series is one ticker's rows in date order; offsets count rows, not
calendar days. All window expressions share one ``(ticker) ORDER BY date``
specification, so the panel is shuffled by ticker once and sorted once.
A ticker's partition holds at most one row per session (bronze is unique on
``(ticker, date)``), so no window group grows beyond a ticker's own calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions import excess_return, hit_flag, ratio_return
from marketpanel.operators.partitioning import by_series
from marketpanel.schemas import BENCHMARK, HIT_THRESHOLD, HORIZON


def series_window(by: str = "ticker", time: str = "date"):
    return Window.partitionBy(by).orderBy(time)


def forward_fill(col: str = "adj_close", by: str = "ticker", time: str = "date") -> Column:
    """Latest non-NULL value at or before the row, within the series; NULL before the first."""
    w = series_window(by, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(col, ignorenulls=True).over(w)


def momentum(filled: str, periods: int = HORIZON, by: str = "ticker", time: str = "date") -> Column:
    """Trailing return ``f[t] / f[t-n] - 1``; NULL on the first ``n`` rows or a zero divisor."""
    return ratio_return(F.col(filled), F.lag(filled, periods).over(series_window(by, time)))


def forward_return(filled: str, periods: int = HORIZON, by: str = "ticker", time: str = "date") -> Column:
    """Forward return ``f[t+n] / f[t] - 1``; NULL on the last ``n`` rows or a zero divisor."""
    return ratio_return(F.lead(filled, periods).over(series_window(by, time)), F.col(filled))


def with_filled(df: DataFrame, col: str = "adj_close", name: str = "_filled") -> DataFrame:
    """Adds the forward-filled ``col``. ``df`` is counted first, so it should be a stored table or close to one."""
    return by_series(df).withColumn(name, forward_fill(col))


def split_benchmark(df: DataFrame, benchmark: str = BENCHMARK) -> tuple[DataFrame, DataFrame]:
    """(benchmark rows, security rows). NULL tickers belong to neither."""
    return (df.filter(F.col("ticker") == benchmark), df.filter(F.col("ticker") != benchmark))


def benchmark_forward_returns(silver: DataFrame, benchmark: str = BENCHMARK,
                              periods: int = HORIZON) -> DataFrame:
    """The benchmark's own series: ``date, adj_close, filled_adj_close, spy_fwd_ret``.

    Computed over the benchmark's rows alone (its own calendar), before any
    join with the securities.
    """
    bench, _ = split_benchmark(silver, benchmark)
    filled = with_filled(bench.select("ticker", "date", "adj_close"), name="filled_adj_close")
    return filled.select("date", "adj_close", "filled_adj_close",
                         forward_return("filled_adj_close", periods).alias("spy_fwd_ret"))


def benchmark_momentum(silver: DataFrame, benchmark: str = BENCHMARK, periods: int = HORIZON) -> DataFrame:
    """The benchmark's trailing momentum per date: ``date, spy_momentum_12m``."""
    bench, _ = split_benchmark(silver, benchmark)
    filled = with_filled(bench.select("ticker", "date", "adj_close"))
    return filled.select("date", momentum("_filled", periods).alias("spy_momentum_12m"))


# Largest per-date series that is broadcast: about 400 years of sessions.
BROADCAST_MAX_ROWS = 100_000


def join_small(df: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``small`` into ``df``, broadcasting it only when it is checked to be small.

    The row count of ``small`` is measured first; above ``max_rows`` the join
    falls back to a shuffle join, so ``df`` is never at risk from a side whose
    size grew with the data.
    """
    if small.count() <= max_rows:
        return df.join(F.broadcast(small), on, how)
    return df.join(small, on, how)


def join_benchmark(df: DataFrame, bench: DataFrame, on: str = "date") -> DataFrame:
    """Left join of a per-date benchmark series on the exact date (no nearest-date matching).

    The benchmark series has at most one row per session, so its size follows
    the calendar, not the data volume; it is broadcast after a size check and
    the securities are not shuffled for this join.
    """
    return join_small(df, bench, on, "left")


def gold_panel(silver: DataFrame, benchmark: str = BENCHMARK, momentum_periods: int = HORIZON,
               label_periods: int = HORIZON, threshold: float = HIT_THRESHOLD) -> DataFrame:
    """Features and labels of every security row in one pass over its series.

    Columns: ``ticker, date``, the silver prices and volume (``adj_close``
    unfilled), ``momentum_12m``, ``stock_fwd_ret``, ``spy_fwd_ret``,
    ``excess_return_12m``, ``hit_2pct``. Warm-up rows are kept.
    """
    _, stocks = split_benchmark(silver, benchmark)
    filled = with_filled(stocks.select("ticker", "date", "open", "high", "low", "close",
                                       "adj_close", "volume"))
    stepped = filled.select(
        "ticker", "date", "open", "high", "low", "close", "adj_close", "volume",
        momentum("_filled", momentum_periods).alias("momentum_12m"),
        forward_return("_filled", label_periods).alias("stock_fwd_ret"),
    )
    bench = benchmark_forward_returns(silver, benchmark, label_periods).select("date", "spy_fwd_ret")
    joined = join_benchmark(stepped, bench)
    excess = excess_return(F.col("stock_fwd_ret"), F.col("spy_fwd_ret"))
    return joined.withColumn("excess_return_12m", excess).withColumn(
        "hit_2pct", hit_flag(F.col("excess_return_12m"), threshold))


FEATURE_OUTPUT = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume", "momentum_12m"]
LABEL_OUTPUT = ["date", "ticker", "stock_fwd_ret", "spy_fwd_ret", "excess_return_12m", "hit_2pct"]


def gold_features(silver: DataFrame, benchmark: str = BENCHMARK, periods: int = HORIZON) -> DataFrame:
    """Prices, volume and trailing momentum per security row; the benchmark is excluded."""
    _, stocks = split_benchmark(silver, benchmark)
    filled = with_filled(stocks.select(*FEATURE_OUTPUT[:-1]))
    return filled.select(*FEATURE_OUTPUT[:-1], momentum("_filled", periods).alias("momentum_12m"))


def gold_labels(silver: DataFrame, benchmark: str = BENCHMARK, periods: int = HORIZON,
                threshold: float = HIT_THRESHOLD) -> DataFrame:
    """Forward return of each security row, of the benchmark on that date, their difference and the hit flag."""
    _, stocks = split_benchmark(silver, benchmark)
    filled = with_filled(stocks.select("ticker", "date", "adj_close"))
    stepped = filled.select("ticker", "date", forward_return("_filled", periods).alias("stock_fwd_ret"))
    bench = benchmark_forward_returns(silver, benchmark, periods).select("date", "spy_fwd_ret")
    joined = join_benchmark(stepped, bench)
    excess = excess_return(F.col("stock_fwd_ret"), F.col("spy_fwd_ret"))
    return (joined.withColumn("excess_return_12m", excess)
                  .withColumn("hit_2pct", hit_flag(F.col("excess_return_12m"), threshold))
                  .select(*LABEL_OUTPUT))


def daily_returns(silver: DataFrame) -> DataFrame:
    """One-session return of forward-filled ``adj_close`` for every ticker, benchmark included."""
    filled = with_filled(silver.select("ticker", "date", "adj_close"))
    return filled.select("ticker", "date", momentum("_filled", 1).alias("ret_1d"))


def multi_horizon_momentum(silver: DataFrame, horizons=(21, 63, 126, 252),
                           benchmark: str = BENCHMARK) -> DataFrame:
    """Trailing momentum at several horizons in one sorted pass over each security's series."""
    _, stocks = split_benchmark(silver, benchmark)
    filled = with_filled(stocks.select("ticker", "date", "adj_close"))
    return filled.select("ticker", "date", *[momentum("_filled", n).alias(f"mom_{n}") for n in horizons])


def relative_momentum(silver: DataFrame, benchmark: str = BENCHMARK, periods: int = HORIZON) -> DataFrame:
    """Each security's trailing momentum next to the benchmark's on the same date."""
    feats = gold_features(silver, benchmark, periods).select("ticker", "date", "momentum_12m")
    joined = join_benchmark(feats, benchmark_momentum(silver, benchmark, periods))
    return joined.select("ticker", "date", "momentum_12m", "spy_momentum_12m",
                         (F.col("momentum_12m") - F.col("spy_momentum_12m")).alias("relative_momentum"))
