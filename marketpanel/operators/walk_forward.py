"""Walk-forward back-test: at each month-end, fit on outcomes known by then and hold what the model favours.

Month-ends are numbered in turn. A training row joins the known rows at the
turn when its forward return, and the benchmark's, have both ended. Within a
ticker outcomes become known in date order, so the known rows of a turn are a
prefix of every ticker's history, and a block of them is a stretch of such
prefixes. Running sums of the regression moments per ticker therefore give the
moments of every block of every turn from two rows a ticker, instead of adding
up all known rows again each month.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions import excess_return, ratio_return
from marketpanel.operators.linear import (column_means, least_error, moments_of, products, solve_elastic_net,
                                          squared_error, total)
from marketpanel.operators.partitioning import by_series
from marketpanel.operators.returns import (forward_return, join_benchmark, join_small, momentum, series_window,
                                           split_benchmark, with_filled)
from marketpanel.schemas import BENCHMARK, FEATURE_COLUMNS, HORIZON, LABEL_COLUMN

#: Known rows from which a month is traded, and its folds.
MIN_KNOWN = 500
N_SPLITS = 5


def outcome_panel(silver: DataFrame, benchmark: str = BENCHMARK, periods: int = HORIZON) -> DataFrame:
    """Every row of every ticker with its features, filled price, excess return and the date that return is known."""
    prices = [c for c in FEATURE_COLUMNS if c != "momentum_12m"]
    series = with_filled(silver.select("ticker", "date", *prices), name="filled").select(
        "ticker", "date", *prices, "filled", momentum("filled", periods).alias("momentum_12m"),
        forward_return("filled", periods).alias("_ret"), F.lead("date", periods).over(series_window()).alias("_end"))
    bench, _ = split_benchmark(series, benchmark)
    joined = join_benchmark(series, bench.select("date", F.col("_ret").alias("_bench"), F.col("_end").alias("_bench_end")))
    return joined.select("ticker", "date", *FEATURE_COLUMNS, "filled",
                         excess_return(F.col("_ret"), F.col("_bench")).alias(LABEL_COLUMN),
                         F.greatest("_end", "_bench_end").alias("known_on"))


def month_ends(panel: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """The benchmark's last date in each calendar month, numbered by ``turn``; one row a month."""
    months = panel.where(F.col("ticker") == benchmark).groupBy(F.trunc("date", "month").alias("month")).agg(
        F.max("date").alias("date"))
    order = Window.orderBy("month")
    return months.select("month", "date", F.lead("date").over(order).alias("next_date"),
                         F.row_number().over(order).alias("turn"))


def with_turn(df: DataFrame, ends: DataFrame, day: str, name: str = "turn") -> DataFrame:
    """Add the first turn whose month-end is not before ``day``; days after the last one get the turn after it."""
    # Each month-end serves the days since the one before, which lie in the months from that one's to its own.
    order = Window.orderBy("month")
    since = F.lag("month").over(order)
    last = F.max("turn").over(Window.partitionBy())
    spans = ends.select("month", "date", "turn", F.coalesce(F.add_months(since, 1), F.lit("1900-01-01").cast("date")).alias("from"),
                        last.alias("last"))
    slots = spans.select(F.explode(F.sequence("from", "month", F.expr("interval 1 month"))).alias("_month"),
                         F.col("date").alias("_end"), F.col("turn").alias("_turn"))
    placed = join_small(df.withColumn("_month", F.trunc(day, "month")), slots, "_month")
    after = F.lit(ends.count() + 1)
    turn = F.when(F.col("_turn").isNull(), after).otherwise(F.col("_turn") + (F.col(day) > F.col("_end")).cast("int"))
    return placed.withColumn(name, turn).drop("_month", "_end", "_turn")


def known_moments(training: DataFrame, ends: DataFrame, shift_x, shift_y: float, min_known: int = MIN_KNOWN,
                  n_splits: int = N_SPLITS) -> DataFrame:
    """Regression moments of each turn's known rows per expanding-window block: one row per ``(turn, block)``.

    ``training`` holds complete rows with ``known_on``. Blocks are those of
    ``with_blocks`` in ticker-major order over the known rows alone.
    """
    placed_rows = with_turn(training, ends, "known_on").select("ticker", "date", "turn", *FEATURE_COLUMNS, LABEL_COLUMN)

    # Known rows of each ticker at every turn from its first known row on.
    by_turn = Window.partitionBy("ticker").orderBy("turn")
    steps = placed_rows.groupBy("ticker", "turn").agg(F.count(F.lit(1)).alias("new")).select(
        "ticker", "turn", F.sum("new").over(by_turn).alias("known"),
        F.coalesce(F.lead("turn").over(by_turn), F.lit(ends.count() + 1)).alias("until")).where("turn < until")
    counts = steps.select("ticker", "known", F.explode(F.sequence("turn", F.col("until") - 1)).alias("turn"))

    turn = Window.partitionBy("turn")
    before = F.sum("known").over(turn.orderBy("ticker")) - F.col("known")
    placed = counts.withColumns({"before": before, "rows": F.sum("known").over(turn)}).where(F.col("rows") >= min_known)
    size = F.floor(F.col("rows") / (n_splits + 1))
    stop = F.col("rows") - size * (n_splits - F.col("block"))
    start = F.when(F.col("block") == 0, F.lit(0)).otherwise(stop - size)
    parts = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_splits)))).select(
        "ticker", "turn", "block", "known", F.greatest(start - F.col("before"), F.lit(0)).alias("lo"),
        F.least(stop - F.col("before"), F.col("known")).alias("hi")).where("lo < hi")
    edges = parts.select("ticker", "turn", "block", "known", F.inline(F.array(
        F.struct(F.col("hi").alias("row"), F.lit(1.0).alias("sign")),
        F.struct(F.col("lo").alias("row"), F.lit(-1.0).alias("sign"))))).where("row > 0").checkpoint()

    # Rows are dealt out and sorted before their products are made, which are many times as wide. Of the running
    # sums only those go on that a block can end at: each ticker's last row of a turn, and the few rows, a handful
    # a turn, where one block ends and the next begins within a ticker.
    cuts = edges.where("row <> known").select("ticker", "row", F.lit(True).alias("cut")).distinct()
    series = series_window()
    running = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    terms = products(FEATURE_COLUMNS, LABEL_COLUMN, shift_x, shift_y)
    sums = by_series(placed_rows).sortWithinPartitions("ticker", "date").select(
        "ticker", F.lead("turn").over(series).eqNullSafe(F.col("turn")).alias("goes_on"),
        *[F.sum(c).over(running).alias(name) for name, c in terms.items()]).withColumn("row", F.col("n").cast("long"))
    ends_of_blocks = join_small(sums, cuts, ["ticker", "row"]).where("cut OR NOT goes_on").drop("cut", "goes_on")
    return edges.drop("known").join(ends_of_blocks, ["ticker", "row"]).groupBy("turn", "block").agg(
        *[F.sum(F.col("sign") * F.col(name)).alias(name) for name in terms])


def fit_turns(moments: DataFrame, shift_x, shift_y: float, alphas, l1_ratios, n_splits: int = N_SPLITS) -> DataFrame:
    """For each turn the penalties with the least mean fold error, refitted on all of its known rows."""
    def fit(blocks: pd.DataFrame) -> pd.DataFrame:
        found = {int(r["block"]): moments_of(r, shift_x, shift_y) for r in blocks.to_dict("records")}
        grid = []
        for alpha in alphas:
            for l1_ratio in l1_ratios:
                errors = [squared_error(found[k], *solve_elastic_net(total(found, range(k)), alpha, l1_ratio))
                          for k in range(1, n_splits + 1)]
                grid.append({"alpha": alpha, "l1_ratio": l1_ratio, "mean_mse": sum(errors) / n_splits})
        best, known = least_error(grid), total(found, found)
        _, weights = solve_elastic_net(known, best["alpha"], best["l1_ratio"])
        return pd.DataFrame({"turn": [int(blocks["turn"].iloc[0])], "train_rows": [round(known.n)],
                             "alpha": [best["alpha"]], "l1_ratio": [best["l1_ratio"]], "weights": [weights.tolist()]})

    # One small group a month; spread by turn, since the work is in the fits and not in the rows.
    spread = moments.repartition(64, "turn")
    return spread.groupBy("turn").applyInPandas(
        fit, "turn int, train_rows long, alpha double, l1_ratio double, weights array<double>")


def turn_models(panel: DataFrame, ends: DataFrame, alphas, l1_ratios, benchmark: str = BENCHMARK,
                min_known: int = MIN_KNOWN) -> DataFrame:
    """The model of each month-end with at least ``min_known`` known rows; columns as in ``fit_turns``."""
    training = panel.where(F.col("ticker") != benchmark).dropna(subset=[*FEATURE_COLUMNS, LABEL_COLUMN])
    if training.isEmpty():
        return panel.sparkSession.createDataFrame(
            [], "turn int, train_rows long, alpha double, l1_ratio double, weights array<double>")
    shift_x, shift_y = column_means(training)
    return fit_turns(known_moments(training, ends, shift_x, shift_y, min_known), shift_x, shift_y,
                     alphas, l1_ratios).checkpoint()


def model_score() -> Column:
    """Prediction of a row's ``weights`` without the intercept, which is the same for all rows of a turn."""
    return sum((F.get("weights", F.lit(i)) * F.col(c) for i, c in enumerate(FEATURE_COLUMNS)), F.lit(0.0))


def walk_forward(panel: DataFrame, alphas, l1_ratios, benchmark: str = BENCHMARK,
                 min_known: int = MIN_KNOWN) -> DataFrame:
    """One row per month-end that has a next one and at least ``min_known`` known rows.

    Each month holds the securities predicted above the mean prediction,
    weighted by their distance above it, until the next month-end. A security
    without a bar by then keeps its last price. Returns are NULL when nothing is
    held. ``panel`` comes from ``outcome_panel`` and is read several times, so it
    should be stored.
    """
    ends = month_ends(panel, benchmark).checkpoint()
    models = turn_models(panel, ends, alphas, l1_ratios, benchmark, min_known)
    months = ends.where(F.col("next_date").isNotNull()).join(models, "turn").drop("month")

    # The last price of each ticker in every turn; a turn's own month-end is its last day.
    lasts = with_turn(panel.select("ticker", "date", "filled"), ends, "date").groupBy("ticker", "turn").agg(
        F.max_by("filled", "date").alias("later"))
    later = lasts.withColumn("turn", F.col("turn") - 1)
    today = join_small(panel, months, "date", "inner").join(later, ["ticker", "turn"], "left")
    held = today.withColumn("ret", ratio_return(F.coalesce("later", "filled"), F.col("filled")))

    scored = (held.where((F.col("ticker") != benchmark) & (F.col("adj_close") > 0)).dropna(subset=FEATURE_COLUMNS)
              .withColumn("score", model_score()))
    above = F.greatest(F.col("score") - F.avg("score").over(Window.partitionBy("turn")), F.lit(0.0))
    portfolio = scored.withColumn("above", above).groupBy("turn").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.try_divide(F.sum(F.col("above") * F.col("ret")), F.sum("above")).alias("portfolio_return"))
    bench = held.where(F.col("ticker") == benchmark).select("turn", F.col("ret").alias("benchmark_return"))
    return months.join(bench, "turn", "left").join(portfolio, "turn", "left").select(
        "date", "next_date", "train_rows", "alpha", "l1_ratio", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "portfolio_return", "benchmark_return",
        (F.col("portfolio_return") - F.col("benchmark_return")).alias("active_return"))


def information_ratio(returns: DataFrame, target: float, periods: int = 12) -> DataFrame:
    """Mean active return over its sample deviation, both a year, against a target; one row.

    The ratio is NULL with fewer than two months or without any deviation.
    """
    mean, spread = F.avg("active_return"), F.stddev_samp("active_return")
    summed = returns.agg(F.count("active_return").alias("months"), (mean * periods).alias("active_return"),
                         (spread * periods ** 0.5).alias("tracking_error"))
    ratio = F.try_divide("active_return", "tracking_error")
    return summed.withColumns({"information_ratio": ratio, "target": F.lit(target), "met": ratio >= target})
