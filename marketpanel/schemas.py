"""Declared schemas and column names of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical bar columns, in table order.
BAR_COLUMNS = ["date", "open", "high", "low", "close", "adj_close", "volume", "ticker"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
# Columns that must be strictly positive for a bar to be valid, in the order
# their failure is reported.
POSITIVE_COLUMNS = ["volume", "close", "open", "high", "low"]
# Preference among duplicate bars of one (ticker, date): larger volume first,
# then smaller close, open, high, low and adj_close; NULLs last in each.
DEDUP_ORDER = [("volume", "desc"), ("close", "asc"), ("open", "asc"), ("high", "asc"),
               ("low", "asc"), ("adj_close", "asc")]
# Model inputs of the gold feature table.
FEATURE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume", "momentum_12m"]
LABEL_COLUMN = "excess_return_12m"

BENCHMARK = "SPY"
INGEST_START = "2013-01-01"
INGEST_END = "2024-10-31"
HORIZON = 252
HIT_THRESHOLD = 0.02
SIGMA_K = 3.0

BAR_STRUCT = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

PRICE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("requested_start", T.DateType()),
    T.StructField("requested_end", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("bars", T.ArrayType(BAR_STRUCT)),
])

VENDOR_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

UNIVERSE = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("is_benchmark", T.BooleanType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])

LOAD_RUNS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("requested_start", T.DateType()),
    T.StructField("requested_end", T.DateType()),
    T.StructField("ticker_count", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

FILINGS = T.StructType([
    T.StructField("filing_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("form", T.StringType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("filed_at", T.TimestampType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("net_income", T.DoubleType()),
    T.StructField("equity", T.DoubleType()),
])

ANALYST_ESTIMATES = T.StructType([
    T.StructField("estimate_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("analysts", T.IntegerType()),
    T.StructField("expected_growth", T.DoubleType()),
])

MACRO_OBSERVATIONS = T.StructType([
    T.StructField("observation_id", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("released_at", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

SECTOR_MEMBERS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("fund_ticker", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

FUND_RESPONSES = T.StructType([f for f in PRICE_RESPONSES.fields if f.name != "load_id"])

SOURCE_SCHEMAS = {
    "price_responses": PRICE_RESPONSES,
    "vendor_files": VENDOR_FILES,
    "universe": UNIVERSE,
    "load_runs": LOAD_RUNS,
    "filings": FILINGS,
    "analyst_estimates": ANALYST_ESTIMATES,
    "macro_observations": MACRO_OBSERVATIONS,
    "sector_members": SECTOR_MEMBERS,
    "fund_responses": FUND_RESPONSES,
}

RAW_PRICES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("ticker", T.StringType()),
])

SILVER_PRICES = T.StructType(RAW_PRICES.fields + [
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

GOLD_FEATURES = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
    + [f for f in RAW_PRICES.fields if f.name not in ("date", "ticker")]
    + [T.StructField("momentum_12m", T.DoubleType())]
)

GOLD_LABELS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("stock_fwd_ret", T.DoubleType()),
    T.StructField("spy_fwd_ret", T.DoubleType()),
    T.StructField("excess_return_12m", T.DoubleType()),
    T.StructField("hit_2pct", T.LongType()),
])
