"""Report jobs over the derived layers; each takes ``(spark, data_dir)``.

Reports read the stored layers of the landed feeds, which the first report builds
(see ``PricePanel``), and publish no tables of their own, except where a report is
itself a quarantine or summary file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import analytics, audit
from marketpanel.operators import returns as rets
from marketpanel.operators.clean import enforce_types, reject_reason
from marketpanel.operators.winsorize import collect_bounds, silver_prices as winsorized
from marketpanel.plans.panel import PricePanel
from marketpanel.session import dataset_root
from marketpanel.sources.tables import TableStore


def latest_bar_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent clean bar of every ticker, benchmark included."""
    return audit.latest_bar(PricePanel(spark, data_dir).bronze)


def ticker_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security: how often it beat the benchmark by 2% and the mean and spread of its excess return."""
    return analytics.ticker_label_summary(PricePanel(spark, data_dir).gold_labels())


def hit_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate of labelled rows by calendar year of the signal date."""
    return analytics.hit_rate_by_year(PricePanel(spark, data_dir).gold_labels())


def daily_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signal date: labelled securities, hits, hit share and mean excess return."""
    return analytics.daily_breadth(PricePanel(spark, data_dir).gold_labels())


def momentum_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward excess return and hit rate by cross-sectional momentum decile."""
    pairs = analytics.signal_pairs(PricePanel(spark, data_dir).gold_panel())
    return analytics.momentum_decile_returns(pairs)


def momentum_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: rank correlation between momentum and the forward excess return."""
    pairs = analytics.signal_pairs(PricePanel(spark, data_dir).gold_panel())
    return analytics.momentum_rank_ic(pairs)


def top_momentum_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten securities with the highest momentum on the latest date with momentum values."""
    return analytics.top_momentum_screen(PricePanel(spark, data_dir).gold_features())


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-session returns of adjusted close for every ticker, benchmark included."""
    return rets.daily_returns(PricePanel(spark, data_dir).silver)


def approx_return_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each ticker's one-session returns."""
    return analytics.approx_return_percentiles(rets.daily_returns(PricePanel(spark, data_dir).silver))


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each model feature, 2024 against 2023."""
    return analytics.feature_drift_psi(PricePanel(spark, data_dir).gold_features())


def benchmark_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark's own forward-return series."""
    return rets.benchmark_forward_returns(PricePanel(spark, data_dir).silver)


def benchmark_gap_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates with security rows but no benchmark bar."""
    return audit.benchmark_gap_dates(PricePanel(spark, data_dir).silver)


def price_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security: missing adjusted closes in silver and how many the forward fill covers."""
    return audit.price_gap_report(PricePanel(spark, data_dir).silver)


def multi_horizon_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing momentum at 21, 63, 126 and 252 sessions for every security."""
    return rets.multi_horizon_momentum(PricePanel(spark, data_dir).silver)


def relative_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each security's trailing momentum against the benchmark's on the same date."""
    return rets.relative_momentum(PricePanel(spark, data_dir).silver)


def gold_labels_21d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold labels for a 21-session horizon, for both the security and the benchmark."""
    return PricePanel(spark, data_dir).gold_labels(periods=21)


def sigma_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winsorizing bounds of each price column."""
    return PricePanel(spark, data_dir).bounds


def clipped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price column: bronze values clipped at the lower and at the upper bound."""
    panel = PricePanel(spark, data_dir)
    return audit.clipped_rows_report(panel.bronze, collect_bounds(panel.bounds))


def winsorize_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with clipping bounds computed per ticker."""
    return winsorized(PricePanel(spark, data_dir).bronze, by="ticker")[0]


def silver_closed_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with each bar valid until the ticker's next bar date."""
    panel = PricePanel(spark, data_dir)
    return winsorized(panel.bronze, close_validity=True)[0]


def ticker_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: raw rows, valid rows, bronze rows and duplicates removed."""
    return audit.ticker_row_counts(enforce_types(PricePanel(spark, data_dir).raw))


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every universe ticker with its delivered bars and clean history span."""
    panel = PricePanel(spark, data_dir)
    return audit.universe_coverage(panel.source("universe"), panel.source("price_responses"), panel.bronze)


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars dropped by the positivity filter, per ticker and first failing column.

    The rejected rows themselves are written to ``quarantine.rejected_bars``.
    """
    panel = PricePanel(spark, data_dir)
    rejected = reject_reason(enforce_types(panel.raw)).filter(F.col("reason").isNotNull())
    store = TableStore(spark, dataset_root(spark, data_dir))
    stored = store.replace(rejected, "quarantine.rejected_bars")
    return audit.rejected_summary(stored)


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days whose deliveries disagree."""
    return audit.bar_revisions(PricePanel(spark, data_dir).raw)


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor load: requested tickers, landed responses or files, and the shortfall."""
    panel = PricePanel(spark, data_dir)
    return audit.load_completeness(panel.source("load_runs"), panel.source("price_responses"),
                                   panel.source("vendor_files"))


def label_summary_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate and mean excess return by listing exchange and quote currency."""
    panel = PricePanel(spark, data_dir)
    return analytics.label_summary_by_exchange(panel.gold_labels(), panel.source("universe"))


def stale_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active tickers whose clean history stops more than five benchmark sessions early."""
    panel = PricePanel(spark, data_dir)
    return audit.stale_tickers(panel.source("universe"), panel.bronze)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held by each layer, as recorded by a run of the nightly job."""
    from marketpanel.plans.layers import NightlyJob

    return NightlyJob(spark, data_dir).stored_counts()
