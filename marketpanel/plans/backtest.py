"""Back-test jobs of the baseline model's signal; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import price_targets, walk_forward
from marketpanel.plans.models import ALPHAS, L1_RATIOS
from marketpanel.plans.panel import PricePanel
from marketpanel.session import ensure_checkpoint_dir

INFORMATION_RATIO_TARGET = 0.60


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month: fit on outcomes known by then, hold what the model favours, compare with the benchmark."""
    ensure_checkpoint_dir(spark)
    panel = walk_forward.outcome_panel(PricePanel(spark, data_dir).silver).checkpoint()
    return walk_forward.walk_forward(panel, ALPHAS, L1_RATIOS)


def information_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information ratio of the walk-forward portfolio, from its monthly returns over the benchmark's."""
    return walk_forward.information_ratio(walk_forward_backtest(spark, data_dir), INFORMATION_RATIO_TARGET)


def price_target_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month price targets of every security and month, in bands that are to hold 80% of later prices."""
    ensure_checkpoint_dir(spark)
    panel = walk_forward.outcome_panel(PricePanel(spark, data_dir).silver).checkpoint()
    return price_targets.price_target_ranges(panel, ALPHAS, L1_RATIOS)
