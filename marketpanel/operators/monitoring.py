"""Indicators of the nightly service, each against its target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READY_HOUR = 6
READY_ZONE = "America/New_York"
_HOUR = 3_600_000_000


def next_deadline(time: str, hour: int = READY_HOUR, zone: str = READY_ZONE) -> Column:
    """The first time after ``time`` at which clocks in ``zone`` show ``hour``, daylight saving observed."""
    shown = F.unix_micros(F.from_utc_timestamp(time, zone)) - hour * _HOUR
    following = (F.floor(shown / (24 * _HOUR)) + 1) * 24 * _HOUR + hour * _HOUR
    return F.to_utc_timestamp(F.timestamp_micros(following), zone)


def ready_share(load_runs: DataFrame) -> DataFrame:
    """One row, ``value``: share of the successful loads that finished by the next deadline; unfinished ones are late."""
    in_time = F.coalesce(F.col("finished_at") <= next_deadline("started_at"), F.lit(False))
    return load_runs.where("status = 'succeeded'").agg(F.avg(in_time.cast("double")).alias("value"))


def indicator(value: DataFrame, kpi: str, target: float, rule: str) -> DataFrame:
    """``kpi, value, target, met`` from a one-row frame with ``value``; ``rule`` compares it with the target."""
    return value.select(F.lit(kpi).alias("kpi"), F.col("value").cast("double").alias("value"),
                        F.lit(float(target)).alias("target"), F.expr(f"value {rule} {float(target)}D").alias("met"))
