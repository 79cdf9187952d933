"""Sector-relative returns, grades, the holdings they imply, and the monitoring report; jobs take ``(spark, data_dir)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import grades, monitoring, sectors
from marketpanel.plans import backtest, history, reports
from marketpanel.plans.panel import PricePanel
from marketpanel.session import ensure_checkpoint_dir

TURNOVER_TARGET = 2.5


def sector_relative_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month excess return of each security over its own sector's fund, for every gold row."""
    panel = PricePanel(spark, data_dir)
    return sectors.sector_alpha(panel.gold_labels(), panel.source("sector_members"),
                                sectors.fund_forward_returns(panel.source("fund_responses")))


def security_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade from 0 to 5 of every security on every date, from what was public by then."""
    panel = PricePanel(spark, data_dir)
    known = history.fundamental_features(spark, data_dir)
    return grades.security_grades(grades.graded_figures(known, panel.source("universe"), panel.source("macro_observations")))


def annual_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly turnover of a portfolio that holds the best-graded fifth of securities from month to month."""
    ensure_checkpoint_dir(spark)
    return grades.annual_turnover(security_grades(spark, data_dir), PricePanel(spark, data_dir).silver, TURNOVER_TARGET)


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six indicators against their targets; NULL where there is nothing to measure."""
    panel = PricePanel(spark, data_dir)
    labelled = panel.gold_labels().where("excess_return_12m IS NOT NULL")
    rows = [
        ("sector_alpha", sector_relative_alpha(spark, data_dir).agg(F.avg("sector_alpha").alias("value")), 0.02, ">="),
        ("hit_rate", labelled.agg(F.avg("hit_2pct").alias("value")), 0.55, ">="),
        ("information_ratio", backtest.information_ratio(spark, data_dir).select(F.col("information_ratio").alias("value")),
         backtest.INFORMATION_RATIO_TARGET, ">="),
        ("annual_turnover", annual_turnover(spark, data_dir).agg(F.max("turnover").alias("value")), TURNOVER_TARGET, "<="),
        ("ready_by_six", monitoring.ready_share(panel.source("load_runs")), 1.0, ">="),
        ("feature_drift", reports.feature_drift_psi(spark, data_dir).agg(F.max("psi").alias("value")), 0.25, "<"),
    ]
    return reduce(DataFrame.unionByName, (monitoring.indicator(value, kpi, target, rule) for kpi, value, target, rule in rows))
