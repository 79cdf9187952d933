"""Derived layers of the price panel for one folder of landed tables, kept for the next report."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators.clean import bronze_prices
from marketpanel.operators.returns import gold_features, gold_labels, gold_panel
from marketpanel.operators.winsorize import collect_bounds, sigma_bounds, stamp_validity, winsorize
from marketpanel.schemas import BENCHMARK, HORIZON, INGEST_END, INGEST_START
from marketpanel.session import dataset_root
from marketpanel.sources.feeds import read_source
from marketpanel.sources.responses import ingest_prices
from marketpanel.sources.tables import TableStore

#: Part of every stored layer's name; raise it when the rules of a layer change.
RULES = 1


class PricePanel:
    """raw → bronze → silver → gold from the landed feeds.

    Bronze and the bounds of silver are written to the warehouse the first time a report
    needs them, under a name made from the landed files. Later reports read the stored
    columns they need; new or changed files give a new name and so a new build.
    """

    def __init__(self, spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK,
                 start: str = INGEST_START, end: str = INGEST_END):
        self.spark = spark
        self.data_dir = data_dir
        self.benchmark = benchmark
        self.start = start
        self.end = end
        self.store = TableStore(spark, dataset_root(spark, data_dir))

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    def raw_with(self, *keep: str) -> DataFrame:
        return ingest_prices(self.source("price_responses"), self.source("universe"),
                             self.start, self.end, keep=keep)

    @cached_property
    def raw(self) -> DataFrame:
        return self.raw_with()

    @property
    def dealt_raw(self) -> DataFrame:
        """``raw`` for steps that sort it: a landed file is often read by a single task, so responses are dealt out first."""
        return ingest_prices(self.source("price_responses").repartition("response_id"), self.source("universe"),
                             self.start, self.end)

    @cached_property
    def version(self) -> str:
        """A name for the landed files, by path, size and time, and for how they are read."""
        file = [f"_metadata.file_{part}" for part in ("path", "size", "modification_time")]
        digest = F.xxhash64(*file, *map(F.lit, (RULES, self.start, self.end))).alias("digest")
        files = self.source("price_responses").select(digest).union(self.source("universe").select(digest)).distinct()
        mixed = files.agg(F.hex(F.bit_xor("digest"))).first()[0]
        return f"files-{mixed or 'none'}".lower()

    def stored(self, layer: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A derived layer of these landed files, built and written if the warehouse has none yet."""
        name = f"{layer}.{self.version}"
        return self.store.read(name) if self.store.exists(name) else self.store.replace(build(), name)

    @cached_property
    def bronze(self) -> DataFrame:
        return self.stored("panel_bronze", lambda: bronze_prices(self.dealt_raw))

    @cached_property
    def silver(self) -> DataFrame:
        """Bronze, stamped and clipped as it is read; a second copy of the bars would only differ where they are clipped."""
        return winsorize(stamp_validity(self.bronze), collect_bounds(self.bounds))

    @cached_property
    def bounds(self) -> DataFrame:
        return self.stored("panel_bounds", lambda: sigma_bounds(self.bronze))

    def gold_features(self, periods: int = HORIZON) -> DataFrame:
        return gold_features(self.silver, self.benchmark, periods)

    def gold_labels(self, periods: int = HORIZON) -> DataFrame:
        return gold_labels(self.silver, self.benchmark, periods)

    def gold_panel(self, momentum_periods: int = HORIZON, label_periods: int = HORIZON) -> DataFrame:
        return gold_panel(self.silver, self.benchmark, momentum_periods, label_periods)
