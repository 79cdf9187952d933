"""Names of all jobs, each a function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketpanel.plans import backtest, boosting, feeds, history, incremental, layers, models, portfolio, reports
from marketpanel.streaming import jobs as streams

_MODULES = [layers, reports, feeds, models, boosting, backtest, incremental, history, portfolio, streams]


def find(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name``."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(f"no job named {name!r}")
