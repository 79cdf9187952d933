"""Grades from 0 to 5 per security and date, and the turnover of a portfolio that follows them.

Four figures are ranked among the securities of the same date, each from what was
public by then:

* fundamentals (half of the grade): return on equity of the latest quarter filed;
* technicals (15%): trailing twelve-month momentum;
* outlook (20%): expected earnings growth of the latest consensus;
* macro (15%): the leading index of the security's currency area.

A score is 5 times the share of the other securities that rank below, ties counted
half; a security alone on its date scores 2.5. The grade is the weighted mean of
the scores that exist, so a missing one leaves its weight to the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions import nan_to_null, ratio_return
from marketpanel.operators.history import utc_date
from marketpanel.operators.partitioning import by_series
from marketpanel.operators.returns import join_small, with_filled
from marketpanel.operators.walk_forward import month_ends, with_turn
from marketpanel.schemas import BENCHMARK

WEIGHTS = {"fundamentals": 0.50, "technicals": 0.15, "outlook": 0.20, "macro": 0.15}
BEST = 5.0
MACRO_SERIES = "leading_index"
#: Share of the graded securities that the portfolio holds.
HELD_SHARE = 0.2


def known_macro(days: DataFrame, observations: DataFrame, series: str = MACRO_SERIES) -> DataFrame:
    """``currency, date, macro`` for each row of ``days``: the value of the latest period that was released by then.

    Of several releases of that period the last one counts.
    """
    release = F.struct("period", "released_at", "observation_id", nan_to_null("value").alias("value"))
    released = observations.where(F.col("series") == series).select(
        "currency", utc_date("released_at").alias("date"), release.alias("_release"))
    known = Window.partitionBy("currency").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = days.select("currency", "date", F.lit(True).alias("_day")).unionByName(released, allowMissingColumns=True)
    return rows.withColumn("_release", F.max("_release").over(known)).where("_day").select(
        "currency", "date", F.col("_release.value").alias("macro"))


def graded_figures(known: DataFrame, universe: DataFrame, observations: DataFrame) -> DataFrame:
    """``date, ticker`` and the four figures; ``known`` has momentum, return on equity and expected growth by date."""
    placed = join_small(known, universe.select("ticker", "currency"), "ticker")
    macro = known_macro(placed.select("currency", "date").distinct(), observations)
    return join_small(placed, macro, ["currency", "date"]).select(
        "date", "ticker", F.col("return_on_equity").alias("fundamentals"), F.col("momentum_12m").alias("technicals"),
        F.col("expected_growth").alias("outlook"), "macro")


def security_grades(figures: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """``date, ticker``, a score for each figure and ``grade``; NULL where there is nothing to grade."""
    # One shuffle by date serves all figures; each then takes a sort of its own, with missing values last.
    day, scores = Window.partitionBy("date"), {}
    for name in weights:
        order = day.orderBy(F.asc_nulls_last(name))
        others, below = F.count(name).over(day) - 1, F.rank().over(order) - 1
        ties = F.count(name).over(order.rangeBetween(Window.currentRow, Window.currentRow)) - 1
        share = F.when(others == 0, 0.5).otherwise(F.try_divide(below + ties / 2, others))
        scores[name] = F.when(F.col(name).isNotNull(), BEST * share)
    scored = by_series(figures.select("date", "ticker", *weights), "date").select(
        "date", "ticker", *(score.alias(name) for name, score in scores.items()))
    gained = sum(F.coalesce(F.col(name) * weight, F.lit(0.0)) for name, weight in weights.items())
    known = sum(F.when(F.col(name).isNotNull(), weight).otherwise(0.0) for name, weight in weights.items())
    return scored.groupBy("date", "ticker").agg(
        *(F.max(name).alias(name) for name in weights),
        F.try_divide(F.sum(gained), F.sum(known)).alias("grade"))


def holdings(grades: DataFrame, ends: DataFrame, share: float = HELD_SHARE) -> DataFrame:
    """``turn, ticker, weight``: at each month-end the best-graded ``share`` of securities, in equal parts.

    Equal grades are taken in order of ticker; at least one security is held.
    """
    graded = join_small(grades.where(F.col("grade").isNotNull()), ends.select("date", "turn"), "date", "inner")
    rank = F.row_number().over(Window.partitionBy("turn").orderBy(F.desc("grade"), "ticker"))
    wanted = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("turn")) * share)
    return graded.select("turn", "ticker", rank.alias("rank"), wanted.alias("wanted")).where("rank <= wanted").select(
        "turn", "ticker", (1 / F.col("wanted")).alias("weight"))


def monthly_trades(held: DataFrame, prices: DataFrame) -> DataFrame:
    """``turn, turnover, entries, exits`` of every month that has holdings before and after it.

    Old weights first drift with the prices ``(turn, ticker, price)``; a security
    without a newer price keeps its last one. Turnover is half the sum of all
    changes in weight, so replacing everything is 1.
    """
    later = prices.select((F.col("turn") - 1).alias("turn"), "ticker", F.col("price").alias("later"))
    grown = held.join(prices, ["turn", "ticker"], "left").join(later, ["turn", "ticker"], "left").withColumn(
        "grown", F.col("weight") * (1 + F.coalesce(ratio_return(F.col("later"), F.col("price")), F.lit(0.0))))
    drifted = grown.select((F.col("turn") + 1).alias("turn"), "ticker",
                           (F.col("grown") / F.sum("grown").over(Window.partitionBy("turn"))).alias("old"))
    both = held.withColumnRenamed("weight", "new").join(drifted, ["turn", "ticker"], "full")
    change = F.abs(F.coalesce("new", F.lit(0.0)) - F.coalesce("old", F.lit(0.0)))
    return both.groupBy("turn").agg(
        (F.sum(change) / 2).alias("turnover"), F.count_if(F.col("old").isNull()).alias("entries"),
        F.count_if(F.col("new").isNull()).alias("exits"), F.count("new").alias("_new"), F.count("old").alias("_old")
    ).where("_new > 0 AND _old > 0").drop("_new", "_old")


def annual_turnover(grades: DataFrame, silver: DataFrame, target: float, benchmark: str = BENCHMARK) -> DataFrame:
    """Per calendar year: rebalanced months, securities bought and sold, turnover, and whether it is within the target."""
    ends = month_ends(silver, benchmark).checkpoint()
    prices = with_turn(with_filled(silver.select("ticker", "date", "adj_close")), ends, "date").groupBy("turn", "ticker").agg(
        F.max_by("_filled", "date").alias("price"))
    trades = monthly_trades(holdings(grades, ends).checkpoint(), prices)
    years = trades.join(ends.select("turn", F.year("date").alias("year")), "turn").groupBy("year").agg(
        F.count(F.lit(1)).alias("months"), F.sum("entries").alias("entries"), F.sum("exits").alias("exits"),
        F.sum("turnover").alias("turnover"))
    return years.withColumns({"target": F.lit(target), "met": F.col("turnover") <= target})
