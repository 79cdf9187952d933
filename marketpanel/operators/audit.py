"""Audits of deliveries and layers: coverage, counts, revisions, gaps and staleness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions import all_positive
from marketpanel.schemas import BAR_COLUMNS, BENCHMARK, PRICE_COLUMNS


def latest_bar(bronze: DataFrame) -> DataFrame:
    """Each ticker's bar with the greatest date (planned as a window group limit)."""
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return (bronze.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
                  .select("ticker", "date", "open", "high", "low", "close", "adj_close", "volume"))


def ticker_row_counts(raw: DataFrame) -> DataFrame:
    """Per ticker: raw rows, rows passing the positivity filter, bronze rows, duplicates removed.

    One aggregate over raw: bronze keeps one row per distinct date among the
    valid rows, so its count is a distinct count rather than a second job.
    """
    valid = all_positive()
    agg = raw.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct(F.when(valid, F.col("date"))).alias("bronze_rows"))
    return agg.withColumn("duplicates_removed", F.col("valid_rows") - F.col("bronze_rows"))


def universe_coverage(universe: DataFrame, responses: DataFrame, bronze: DataFrame) -> DataFrame:
    """Every universe row with its delivered bar count and its clean history span."""
    # Counting one leaf of the nested bars lets the scan read only that leaf column.
    dates = F.col("bars.date")
    delivered = responses.groupBy("ticker").agg(
        F.sum(F.when(dates.isNotNull(), F.size(dates)).otherwise(0)).alias("delivered_bars"))
    clean = bronze.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    joined = (universe.select("ticker", "active")
                      .join(delivered, "ticker", "left")
                      .join(clean, "ticker", "left"))
    return joined.select(
        "ticker", "active",
        F.coalesce("delivered_bars", F.lit(0)).cast("bigint").alias("delivered_bars"),
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
        "first_date", "last_date")


def rejected_summary(rejected: DataFrame) -> DataFrame:
    """Rows of the quarantine counted per ticker and first failing column."""
    return rejected.groupBy("ticker", "reason").agg(F.count(F.lit(1)).alias("rows"))


def bar_revisions(raw: DataFrame) -> DataFrame:
    """Ticker-days delivered with at least two distinct value tuples (NULL equal to NULL)."""
    values = F.struct(*[F.col(c) for c in ["open", "high", "low", "close", "adj_close", "volume"]])
    agg = raw.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(values).alias("versions"),
        (F.max("adj_close") - F.min("adj_close")).alias("adj_close_spread"))
    return agg.filter(F.col("versions") >= 2)


def load_completeness(load_runs: DataFrame, responses: DataFrame, files: DataFrame) -> DataFrame:
    """Per vendor load: tickers requested, responses or files landed, and the shortfall."""
    landed = (responses.select("load_id", F.lit("primary").alias("vendor"))
              .unionByName(files.select("load_id", F.lit("secondary").alias("vendor")))
              .groupBy("load_id", "vendor").agg(F.count(F.lit(1)).alias("landed")))
    joined = load_runs.join(landed, ["load_id", "vendor"], "left")
    landed_n = F.coalesce("landed", F.lit(0)).cast("bigint")
    return joined.select(
        "load_id", "vendor", "kind", "status", F.col("ticker_count").alias("requested"),
        landed_n.alias("landed"), (F.col("ticker_count") - landed_n).cast("bigint").alias("missing"))


def stale_tickers(universe: DataFrame, bronze: DataFrame, benchmark: str = BENCHMARK,
                  max_behind: int = 5) -> DataFrame:
    """Active tickers whose clean history ends more than ``max_behind`` benchmark sessions
    before the benchmark's latest one, or that have none.

    The benchmark's session calendar (one date per session, bounded by the
    calendar rather than the data volume) is a scalar subquery: each ticker
    counts the sessions after its last date without any join of pairs.
    """
    sessions = (bronze.filter(F.col("ticker") == benchmark)
                      .select(F.sort_array(F.collect_list("date")).alias("d")).scalar())
    last = bronze.groupBy("ticker").agg(F.max("date").alias("last_date"))
    active = universe.filter(F.col("active") & (F.col("ticker") != benchmark)).select("ticker", "delisted_on")
    joined = active.join(last, "ticker", "left").withColumn("_sessions", sessions)
    later = F.filter("_sessions", lambda d: d > F.col("last_date"))
    behind = F.when(F.col("last_date").isNull(), F.size("_sessions")).otherwise(F.size(later))
    return (joined.select("ticker", "last_date", behind.cast("bigint").alias("sessions_behind"), "delisted_on")
                  .filter(F.col("sessions_behind") > max_behind))


def benchmark_gap_dates(silver: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Dates with security rows but no benchmark row, with the number of those rows."""
    agg = silver.groupBy("date").agg(
        F.count_if(F.col("ticker") != benchmark).alias("securities"),
        F.count_if(F.col("ticker") == benchmark).alias("_bench"))
    return agg.filter((F.col("securities") > 0) & (F.col("_bench") == 0)).select("date", "securities")


def price_gap_report(silver: DataFrame, benchmark: str = BENCHMARK, col: str = "adj_close") -> DataFrame:
    """Per security: rows, missing prices, how many the forward fill covers, and leading gaps.

    A missing row is covered when an earlier row of its ticker has a price, i.e.
    when it lies after the ticker's first priced date.
    """
    stocks = silver.filter(F.col("ticker") != benchmark)
    first_priced = F.min(F.when(F.col(col).isNotNull(), F.col("date"))).over(Window.partitionBy("ticker"))
    marked = stocks.select("ticker", "date", col, first_priced.alias("_first"))
    missing = F.col(col).isNull()
    agg = marked.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"),
        F.count_if(missing & (F.col("date") > F.col("_first"))).alias("filled"))
    return agg.withColumn("leading_missing", F.col("missing") - F.col("filled"))


def clipped_rows_report(bronze: DataFrame, bounds: dict, cols=PRICE_COLUMNS) -> DataFrame:
    """Per price column: values strictly below the lower and above the upper bound (0 without bounds)."""
    aggs = []
    for c in cols:
        lo, hi = bounds.get(c, (None, None))
        lo_n = F.count_if(F.col(c) < F.lit(lo)) if lo is not None else F.lit(0)
        hi_n = F.count_if(F.col(c) > F.lit(hi)) if hi is not None else F.lit(0)
        aggs += [F.coalesce(lo_n, F.lit(0)).cast("bigint").alias(f"{c}__lo"),
                 F.coalesce(hi_n, F.lit(0)).cast("bigint").alias(f"{c}__hi")]
    rows = ", ".join(f"'{c}', `{c}__lo`, `{c}__hi`" for c in cols)
    return bronze.agg(*aggs).selectExpr(f"stack({len(cols)}, {rows}) as (column_name, clipped_low, clipped_high)")
