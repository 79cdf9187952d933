"""Jobs for back-tests without hindsight; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import history
from marketpanel.plans.panel import PricePanel
from marketpanel.session import ensure_checkpoint_dir


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which values of each bar were known from when until when."""
    raw = PricePanel(spark, data_dir).raw_with("response_id", "received_at")
    return history.price_versions(history.delivered_bars(raw))


def rebased_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted closes of every ticker in the units of its latest delivery, free of split and dividend jumps."""
    ensure_checkpoint_dir(spark)
    raw = PricePanel(spark, data_dir).raw_with("response_id", "received_at").filter("adj_close > 0")
    bars = history.delivered_bars(raw).select("ticker", "date", "response_id", "received_at", "adj_close")
    return history.rebased_history(bars.checkpoint(eager=True))


def fundamental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Momentum next to the company figures and growth estimates that were public on each date."""
    panel = PricePanel(spark, data_dir)
    return history.fundamental_features(panel.gold_features(), panel.source("filings"),
                                        panel.source("analyst_estimates"))
