"""What was known when: bar versions, restated price histories and published company figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions import nan_to_null
from marketpanel.operators.clean import dedup_bars, filter_positive

BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
FILED_FIGURES = ["revenue", "net_income", "equity"]


def delivered_bars(raw: DataFrame) -> DataFrame:
    """Valid bars with their response; where a response repeats a date, the preferred bar.

    ``raw`` carries ``response_id`` and ``received_at``. Rows are dealt out by
    ticker and date, which also serves windows and groups on those two keys.
    """
    dealt = filter_positive(raw).repartition("ticker", "date")
    return dedup_bars(dealt, keys=("ticker", "date", "response_id"))


def price_versions(bars: DataFrame) -> DataFrame:
    """One row per version of a bar, with the time from and until which its values were the latest.

    A delivery whose values differ from the one just before it starts a new
    version, also when it brings earlier values back. ``known_to`` is NULL for
    the version that still holds.
    """
    values = F.struct(*BAR_VALUES)
    bar = Window.partitionBy("ticker", "date")
    arrival = bar.orderBy("received_at", "response_id")
    # A version is the delivery that starts it and those up to the next one that does. All windows share one
    # sort, and nothing is grouped, so a task holds its bars once for each of the two orders they are read in.
    placed = bars.select("ticker", "date", *BAR_VALUES, "received_at", "response_id",
                         (~F.lag(values).over(arrival).eqNullSafe(values)).alias("_changed"),
                         F.row_number().over(arrival).alias("_turn"), F.count(F.lit(1)).over(bar).alias("_all"))
    starts = placed.where("_changed")
    until = F.coalesce(F.lead("_turn").over(arrival), F.col("_all") + 1)
    return starts.select("ticker", "date", F.row_number().over(arrival).cast("bigint").alias("version"), *BAR_VALUES,
                         F.col("received_at").alias("known_from"), F.lead("received_at").over(arrival).alias("known_to"),
                         (until - F.col("_turn")).alias("deliveries"))


def delivery_factors(bars: DataFrame) -> DataFrame:
    """Per response: the factor that restates its adjusted closes in the units of the ticker's last response.

    The step from one response to the next is the median ratio of the adjusted
    closes on the dates that both hold (of two middle ratios the one nearer to
    1), or 1 without a common date. A factor is the product of all later steps.
    """
    arrival = Window.partitionBy("ticker").orderBy("received_at", "response_id")
    responses = (bars.select("ticker", "response_id", "received_at").distinct()
                     .withColumn("_next", F.lead("response_id").over(arrival)))
    earlier = (bars.select("ticker", "response_id", "date", F.col("adj_close").alias("_old"))
                   .join(responses.select("ticker", "response_id", "_next"), ["ticker", "response_id"]))
    later = bars.select("ticker", F.col("response_id").alias("_next"), "date", F.col("adj_close").alias("_new"))
    ratios = (earlier.join(later, ["ticker", "date", "_next"])
                     .select("ticker", "response_id", (F.col("_new") / F.col("_old")).alias("_ratio")))
    middle = ratios.groupBy("ticker", "response_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _ratio)").alias("_low"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _ratio DESC)").alias("_high"))
    step = F.when(F.abs(F.col("_low") - 1) <= F.abs(F.col("_high") - 1), F.col("_low")).otherwise(F.col("_high"))
    backwards = (Window.partitionBy("ticker").orderBy(F.desc("received_at"), F.desc("response_id"))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (responses.join(middle.withColumn("_step", step), ["ticker", "response_id"], "left")
                     .select("ticker", "response_id",
                             F.product(F.coalesce("_step", F.lit(1.0))).over(backwards).alias("factor")))


def rebased_history(bars: DataFrame) -> DataFrame:
    """Each ticker's adjusted closes, latest delivery of each date, in the units of the last response.

    ``bars`` is read several times and should be stored or checkpointed.
    """
    latest = (bars.groupBy("ticker", "date")
                  .agg(F.max(F.struct("received_at", "response_id", "adj_close")).alias("_last"))
                  .select("ticker", "date", "_last.response_id", F.col("_last.adj_close").alias("delivered_adj_close")))
    return latest.join(delivery_factors(bars), ["ticker", "response_id"]).select(
        "ticker", "date", "response_id", "delivered_adj_close", "factor",
        (F.col("delivered_adj_close") * F.col("factor")).alias("adj_close"))


def utc_date(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(F.col(time)) / 86400).cast("int"))


def fundamental_features(features: DataFrame, filings: DataFrame, estimates: DataFrame) -> DataFrame:
    """Company figures and growth estimates that were public on each feature row's date.

    Of the known filings the one with the latest period counts, so a late
    amendment of an old period displaces nothing; of the known estimates the
    one published last. Publications and feature rows share one window per
    ticker instead of a range join.
    """
    filing = F.struct("period_end", "filed_at", "filing_id", *[nan_to_null(c).alias(c) for c in FILED_FIGURES])
    estimate = F.struct("published_at", "estimate_id", nan_to_null("expected_growth").alias("expected_growth"))
    rows = (features.select("ticker", "date", "momentum_12m", F.lit(True).alias("_row"))
            .unionByName(filings.select("ticker", utc_date("filed_at").alias("date"), filing.alias("_filing")),
                         allowMissingColumns=True)
            .unionByName(estimates.select("ticker", utc_date("published_at").alias("date"),
                                          estimate.alias("_estimate")), allowMissingColumns=True))
    known = (Window.partitionBy("ticker").orderBy("date")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    latest = (rows.withColumn("_filing", F.max("_filing").over(known))
                  .withColumn("_estimate", F.max("_estimate").over(known))
                  .filter("_row"))
    equity = F.col("_filing.equity")
    return latest.select("ticker", "date", "momentum_12m", "_filing.period_end",
                         *[f"_filing.{c}" for c in FILED_FIGURES],
                         F.when(equity > 0, F.col("_filing.net_income") / equity).alias("return_on_equity"),
                         "_estimate.expected_growth")
