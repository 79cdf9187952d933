"""Primary vendor feed: one row per ticker response, bars nested in an array.

Turning responses into raw price rows is a semi-join against the active
universe (applied before the array is exploded, so unwanted responses are never
unnested), an ``inline`` of the bars and a date-range filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions import nan_to_null, round_volume
from marketpanel.schemas import INGEST_END, INGEST_START, PRICE_COLUMNS


def active_tickers(universe: DataFrame) -> DataFrame:
    """Tickers of the current ingest universe, benchmark included, spelled exactly as the feeds."""
    return universe.filter(F.col("active")).select("ticker")


def response_bars(responses: DataFrame, keep: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """One row per delivered bar with the response columns in ``keep``; bars stay as sent."""
    return responses.select(*keep, F.inline("bars"))


def normalize_bars(bars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical raw columns: NaN prices become NULL, volume is rounded half to even."""
    return bars.select(
        "date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        round_volume("volume").alias("volume"),
        "ticker",
        *keep,
    )


def in_range(start: str, end: str):
    """Bars dated in ``[start, end)``; a NULL date is out of range."""
    return (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date"))


def ingest_prices(
    responses: DataFrame,
    universe: DataFrame,
    start: str = INGEST_START,
    end: str = INGEST_END,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Raw price rows: every in-range bar of every response for an active ticker.

    Repeated bars and repeated responses (retries, overlapping windows) are all
    kept; nothing is deduplicated or checked here. ``keep`` carries extra
    response columns such as ``response_id`` along.
    """
    chosen = responses.join(active_tickers(universe), "ticker", "left_semi")
    bars = response_bars(chosen, keep=("ticker", *keep)).filter(in_range(start, end))
    return normalize_bars(bars, keep=keep)
