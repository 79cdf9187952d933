"""The nightly data job: landed responses → raw → bronze → silver → gold, every layer written.

Each stage reads the stored output of the stage before, so every layer is a
lineage cut on shared storage: a lost executor only re-runs the current stage.
Every table is replaced whole, which makes a rerun on the same input leave the
tables exactly as after one run. Row counts are recorded with ``observe`` as
the rows are written, without another scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators.clean import bronze_prices as clean_bars
from marketpanel.operators.quality import raw_checks, require
from marketpanel.operators.returns import FEATURE_OUTPUT, LABEL_OUTPUT, gold_panel
from marketpanel.operators.winsorize import silver_prices as winsorized
from marketpanel.plans.panel import PricePanel
from marketpanel.schemas import BENCHMARK, HORIZON, INGEST_END, INGEST_START, RAW_PRICES
from marketpanel.session import dataset_root
from marketpanel.sources.feeds import read_source
from marketpanel.sources.responses import ingest_prices
from marketpanel.sources.tables import TableStore

STAGES = ["raw", "bronze", "silver", "gold_features", "gold_labels"]


class NightlyJob:
    """Runs the layers in order against one table store and records what it wrote."""

    def __init__(self, spark: SparkSession, data_dir: str, store: TableStore | None = None,
                 benchmark: str = BENCHMARK, start: str = INGEST_START, end: str = INGEST_END,
                 horizon: int = HORIZON):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store or TableStore(spark, dataset_root(spark, data_dir))
        self.benchmark = benchmark
        self.start = start
        self.end = end
        self.horizon = horizon
        self.counts: dict[str, int] = {}

    @cached_property
    def version(self) -> str:
        """A name for the landed files that the layers come from."""
        return PricePanel(self.spark, self.data_dir, self.benchmark, self.start, self.end).version

    def _write(self, df: DataFrame, name: str, stage: str) -> DataFrame:
        obs = Observation(stage)
        stored = self.store.replace(df.observe(obs, F.count(F.lit(1)).alias("rows")), name)
        self.counts[stage] = obs.get["rows"]
        return stored

    def ingest(self) -> DataFrame:
        raw = ingest_prices(read_source(self.spark, self.data_dir, "price_responses"),
                            read_source(self.spark, self.data_dir, "universe"), self.start, self.end)
        stored = self._write(raw.select(*RAW_PRICES.fieldNames()), "raw.prices", "raw")
        # Per-ticker counts at ingest; reads only the ticker column of the stored table.
        self.store.replace(stored.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows")),
                           "audit.ingest_counts")
        self.store.commit(f"raw.prices_{self.version}", self.store.parts("raw.prices"))
        return stored

    def check_raw(self, raw: DataFrame) -> DataFrame:
        checks = raw_checks(raw)
        stored = self.store.replace(checks, "audit.raw_checks")
        require(stored)
        return stored

    def bronze(self, raw: DataFrame) -> DataFrame:
        return self._write(clean_bars(raw), "bronze.prices", "bronze")

    def silver(self, bronze: DataFrame) -> DataFrame:
        silver, bounds = winsorized(bronze)
        self.store.replace(bounds, "audit.sigma_bounds")
        return self._write(silver, "silver.prices", "silver")

    def gold(self, silver: DataFrame) -> tuple[DataFrame, DataFrame]:
        panel = gold_panel(silver, self.benchmark, self.horizon, self.horizon)
        # Both gold tables come from one windowed pass over the silver series.
        panel = panel.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            features = self._write(panel.select(*FEATURE_OUTPUT), "gold.features", "gold_features")
            labels = self._write(panel.select(*LABEL_OUTPUT), "gold.labels", "gold_labels")
        finally:
            panel.unpersist()
        return features, labels

    def record_counts(self) -> DataFrame:
        rows = [(s, int(self.counts[s])) for s in STAGES if s in self.counts]
        df = self.spark.createDataFrame(rows, "stage string, rows bigint")
        stored = self.store.replace(df, "audit.stage_counts")
        if len(rows) == len(STAGES):
            self.store.commit(f"audit.stage_counts_{self.version}", self.store.parts("audit.stage_counts"))
        return stored

    def stored_raw(self) -> DataFrame:
        """The raw table of these landed files; ingested first where there is none yet."""
        name = f"raw.prices_{self.version}"
        return self.store.read(name) if self.store.exists(name) else self.ingest()

    def stored_counts(self) -> DataFrame:
        """Row counts that the last whole run over these landed files recorded; without one, the job runs."""
        name = f"audit.stage_counts_{self.version}"
        return self.store.read(name) if self.store.exists(name) else self.run()["stage_counts"]

    def run(self, upto: str = "gold_labels") -> dict[str, DataFrame]:
        out: dict[str, DataFrame] = {}
        out["raw"] = self.ingest()
        if upto == "raw":
            return out
        out["checks"] = self.check_raw(out["raw"])
        out["bronze"] = self.bronze(out["raw"])
        if upto != "bronze":
            out["silver"] = self.silver(out["bronze"])
            if upto != "silver":
                out["gold_features"], out["gold_labels"] = self.gold(out["silver"])
        out["stage_counts"] = self.record_counts()
        return out


def ingest_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``raw.prices`` from the landed responses of the active universe and return it."""
    return NightlyJob(spark, data_dir).run(upto="raw")["raw"]


def bronze_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw and ``bronze.prices`` (typed, positive, one bar per ticker-day); return bronze."""
    return NightlyJob(spark, data_dir).run(upto="bronze")["bronze"]


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the layers through ``silver.prices`` (validity stamps, 3σ clipping); return silver."""
    return NightlyJob(spark, data_dir).run(upto="silver")["silver"]


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all layers and return ``gold.features``."""
    return NightlyJob(spark, data_dir).run()["gold_features"]


def gold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all layers and return ``gold.labels``."""
    return NightlyJob(spark, data_dir).run()["gold_labels"]


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole nightly job, gated on the raw quality checks; returns the stored labels."""
    return NightlyJob(spark, data_dir).run()["gold_labels"]


def raw_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check rows for the stored raw table; raises when any check fails."""
    rows = require(raw_checks(NightlyJob(spark, data_dir).stored_raw()))
    return spark.createDataFrame(rows, "check string, observed string, expected string, passed boolean")
