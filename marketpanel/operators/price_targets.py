"""Twelve-month price targets with bands from the errors of earlier forecasts.

At each month-end the back-test's model of that month scores every security. The
error of a forecast is its later return less the score, in units of the
security's own volatility, and counts from the day that return is known. The
lower and upper target leave out the same share of all errors known by then
(split conformal prediction), and the middle one is their median. So the bands
need no assumption about how returns are spread, and a model that is off, or a
market that drifts, moves or widens them by itself.

Errors are counted in steps of a hundredth and bands are rounded outwards, so
what a month needs from all earlier ones is a small table of counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.returns import forward_return, join_small, series_window
from marketpanel.operators.walk_forward import MIN_KNOWN, model_score, month_ends, turn_models, with_turn
from marketpanel.schemas import BENCHMARK, FEATURE_COLUMNS, HORIZON

#: Percent of later prices that the band is to hold.
COVERAGE = 80
#: Steps in which errors are counted, per unit of volatility.
STEPS = 100
#: Smaller daily moves are rounding of the price.
LEAST_MOVE = 1e-6


def forecasts(panel: DataFrame, ends: DataFrame, models: DataFrame, benchmark: str = BENCHMARK,
              periods: int = HORIZON) -> DataFrame:
    """Score, volatility and later return of every security at each month-end that has a model.

    ``volatility`` is the geometric mean of the daily moves over the last
    ``periods`` sessions, scaled to ``periods`` sessions. A price that is off by a
    factor of 100 for a day hardly changes it, and would rule a standard
    deviation. ``outcome`` is NULL while unknown.
    """
    past = series_window().rowsBetween(1 - periods, Window.currentRow)
    move = F.abs(F.ln(F.try_divide(F.col("filled"), F.lag("filled").over(series_window()))))
    daily = panel.where(F.col("ticker") != benchmark).withColumn("_move", F.when(move > LEAST_MOVE, F.ln(move)))
    series = daily.withColumns({
        "volatility": F.exp(F.avg("_move").over(past)) * periods ** 0.5,
        "outcome": forward_return("filled", periods),
        "outcome_on": F.lead("date", periods).over(series_window())})
    today = join_small(series, ends.join(models, "turn").select("date", "turn", "weights"), "date", "inner")
    return (today.where("adj_close > 0").dropna(subset=FEATURE_COLUMNS)
            .select("ticker", "date", "turn", F.col("filled").alias("price"), model_score().alias("score"),
                    "volatility", "outcome", "outcome_on"))


def error_bands(errors: DataFrame, last_turn: int, coverage: int = COVERAGE) -> DataFrame:
    """Rows ``(turn, errors, low, middle, high)`` from rows ``(turn, error)``, each error known from its turn on.

    With n errors and a tail of t percent, ``low`` is the k-th smallest and
    ``high`` the k-th largest for k = floor((n + 1) * t / 100). Both are NULL
    while k is 0.
    """
    counts = errors.groupBy("turn", F.floor(F.col("error") * STEPS).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    by_step = Window.partitionBy("step").orderBy("turn")
    known = counts.select("step", "turn", F.sum("n").over(by_step).alias("n"),
                          F.coalesce(F.lead("turn").over(by_step), F.lit(last_turn + 1)).alias("until"))
    each = known.where("turn < until").select("step", "n", F.explode(F.sequence("turn", F.col("until") - 1)).alias("turn"))
    turn = Window.partitionBy("turn")
    ranked = each.select("turn", "step", F.sum("n").over(turn.orderBy("step")).alias("upto"), F.sum("n").over(turn).alias("n"))
    ranked = ranked.withColumn("k", F.floor((F.col("n") + 1) * (100 - coverage) / 200))

    def at(rank: Column) -> Column:
        return F.min(F.when((F.col("k") > 0) & (F.col("upto") >= rank), F.col("step")))

    return ranked.groupBy("turn").agg(
        F.first("n").alias("errors"), (at(F.col("k")) / STEPS).alias("low"),
        ((F.min(F.when(F.col("upto") * 2 >= F.col("n"), F.col("step"))) + 0.5) / STEPS).alias("middle"),
        ((at(F.col("n") + 1 - F.col("k")) + 1) / STEPS).alias("high"))


def price_target_ranges(panel: DataFrame, alphas, l1_ratios, benchmark: str = BENCHMARK, coverage: int = COVERAGE,
                        min_known: int = MIN_KNOWN, periods: int = HORIZON) -> DataFrame:
    """Low, middle and high price target of every security at each month-end that has a model.

    Prices are adjusted closes in the listing's currency. Targets are NULL for a
    security that has not moved and until enough forecasts have come due.
    ``later_price`` and ``inside`` say how a forecast ended; they are NULL until
    then. ``panel`` comes from ``outcome_panel`` and should be stored.
    """
    ends = month_ends(panel, benchmark).checkpoint()
    models = turn_models(panel, ends, alphas, l1_ratios, benchmark, min_known)
    made = forecasts(panel, ends, models, benchmark, periods).checkpoint()
    last_turn = ends.count()
    due = made.where("outcome IS NOT NULL AND volatility > 0").select(
        "outcome_on", ((F.col("outcome") - F.col("score")) / F.col("volatility")).alias("error"))
    errors = with_turn(due, ends, "outcome_on").where(F.col("turn") <= last_turn)
    ranged = join_small(made, error_bands(errors, last_turn, coverage), "turn")

    def target(band: str) -> Column:
        moved = F.when(F.col("volatility") > 0, F.col("score") + F.col(band) * F.col("volatility"))
        return F.when(moved.isNotNull(), F.greatest(F.col("price") * (1 + moved), F.lit(0.0)))

    targets = ranged.select("ticker", "date", "price", target("low").alias("low_target"), target("middle").alias("target"),
                            target("high").alias("high_target"), F.coalesce("errors", F.lit(0)).alias("past_errors"),
                            (F.col("price") * (1 + F.col("outcome"))).alias("later_price"))
    return targets.withColumn("inside", F.col("later_price").between(F.col("low_target"), F.col("high_target")))
