"""Grades, turnover and monitoring on hand-computed rows, made up for the test."""

import datetime

import pytest
from pyspark.sql import functions as F

from marketpanel.operators import grades, monitoring, sectors

D = datetime.date


def test_grades_rank_within_each_date_and_share_missing_weights(spark):
    rows = [
        (D(2024, 1, 2), "A", 0.10, 0.5, 0.01, 99.0),
        (D(2024, 1, 2), "B", 0.20, 0.4, None, 99.0),
        (D(2024, 1, 2), "C", 0.30, None, None, 101.0),
        (D(2024, 1, 2), "D", None, None, None, None),
        (D(2024, 1, 3), "A", 0.10, None, None, None),
    ]
    figures = spark.createDataFrame(rows, "date date, ticker string, fundamentals double, technicals double, outlook double, macro double")
    found = {(r.date.day, r.ticker): tuple(r)[2:] for r in grades.security_grades(figures).collect()}
    a = (0.0, 5.0, 2.5, 1.25)
    b = (2.5, 0.0, None, 1.25)
    assert found[2, "A"] == pytest.approx((*a, 0.5 * 0 + 0.15 * 5 + 0.2 * 2.5 + 0.15 * 1.25))
    assert found[2, "B"][:4] == b and found[2, "B"][4] == pytest.approx((0.5 * 2.5 + 0.15 * 1.25) / 0.8)
    assert found[2, "C"] == pytest.approx((5.0, None, None, 5.0, 5.0))
    assert found[2, "D"] == (None,) * 5
    assert found[3, "A"] == (2.5, None, None, None, 2.5)


def test_grades_take_one_shuffle(spark):
    """All figures are ranked where the securities of a date lie."""
    figures = spark.createDataFrame([(D(2024, 1, 2), "A", 0.1, 0.5, 0.01, 99.0)], "date date, ticker string, " + ", ".join(
        f"{name} double" for name in grades.WEIGHTS))
    plan = grades.security_grades(figures)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Generate" not in plan


def test_macro_figures_count_from_their_release(spark):
    days = spark.createDataFrame([("EUR", D(2024, 3, d)) for d in (1, 10, 11, 20, 25)] + [(None, D(2024, 3, 1))], "currency string, date date")

    def release(i, period, day, value, series="leading_index"):
        return i, "EUR", series, period, datetime.datetime(2024, 3, day, 12, tzinfo=datetime.timezone.utc), value

    observations = spark.createDataFrame(
        [release(1, D(2024, 1, 31), 10, 99.0), release(2, D(2024, 2, 29), 20, 101.0), release(3, D(2024, 1, 31), 24, 50.0),
         release(4, D(2024, 2, 29), 9, 1.0, "inflation")],
        "observation_id long, currency string, series string, period date, released_at timestamp, value double")
    found = {(r.currency, r.date.day): r.macro for r in grades.known_macro(days, observations).collect()}
    assert found == {("EUR", 1): None, ("EUR", 10): 99.0, ("EUR", 11): 99.0, ("EUR", 20): 101.0, ("EUR", 25): 101.0, (None, 1): None}


def test_turnover_compares_new_weights_with_drifted_ones(spark):
    held = spark.createDataFrame([(1, "A", 0.5), (1, "B", 0.5), (2, "A", 0.5), (2, "C", 0.5), (3, "A", 0.5), (3, "C", 0.5)],
                                 "turn int, ticker string, weight double")
    prices = spark.createDataFrame([(1, "A", 10.0), (2, "A", 30.0), (3, "A", 30.0), (1, "B", 5.0), (2, "C", 8.0), (3, "C", 8.0)],
                                   "turn int, ticker string, price double")
    found = {r.turn: r for r in grades.monthly_trades(held, prices).collect()}
    # A tripled and B has no newer price: 0.75 and 0.25 before the trade, 0.5 of A and 0.5 of C after it.
    assert set(found) == {2, 3}
    assert (found[2].turnover, found[2].entries, found[2].exits) == (pytest.approx(0.5), 1, 1)
    assert (found[3].turnover, found[3].entries, found[3].exits) == (pytest.approx(0.0), 0, 0)


def test_holdings_are_the_best_graded_share(spark):
    rows = [(D(2024, 1, 31), t, g) for t, g in [("A", 1.0), ("B", 4.0), ("C", 4.0), ("D", 2.0), ("E", None), ("F", 3.0)]]
    ends = spark.createDataFrame([(D(2024, 1, 31), 7)], "date date, turn int")
    found = grades.holdings(spark.createDataFrame(rows, "date date, ticker string, grade double"), ends, 0.4).collect()
    assert sorted(map(tuple, found)) == [(7, "B", 0.5), (7, "C", 0.5)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_deadlines_follow_new_york_clocks(spark, zone):
    """Clocks went forward on 2024-03-10 and back on 2024-11-03."""
    cases = {"2024-03-09T23:00": "2024-03-10T10:00", "2024-03-09T03:00": "2024-03-09T11:00", "2024-11-02T23:00": "2024-11-03T11:00",
             "2024-11-02T03:00": "2024-11-02T10:00", "2024-07-01T10:00": "2024-07-02T10:00", "2024-07-01T09:59": "2024-07-01T10:00"}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(f"{k}:00Z", f"{v}:00Z") for k, v in cases.items()], "a string, b string").select(
            F.col("a").cast("timestamp").alias("a"), F.col("b").cast("timestamp").alias("b"))
        assert rows.where(monitoring.next_deadline("a") != F.col("b")).count() == 0
        runs = rows.select(F.col("a").alias("started_at"), F.col("b").alias("finished_at"), F.lit("succeeded").alias("status"))
        late = runs.withColumn("finished_at", F.expr("finished_at + INTERVAL 1 SECOND"))
        open_ended = runs.withColumn("finished_at", F.lit(None).cast("timestamp"))
        assert monitoring.ready_share(runs.union(late).union(open_ended)).first().value == pytest.approx(1 / 3)
        assert monitoring.ready_share(runs.limit(0)).first().value is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_indicators_without_a_value_are_neither_met_nor_missed(spark):
    rows = spark.createDataFrame([(None,), (0.25,), (0.2,)], "value double")
    assert [r.met for r in monitoring.indicator(rows, "drift", 0.25, "<").collect()] == [None, False, True]


def test_sector_alpha_uses_the_own_fund(spark):
    labels = spark.createDataFrame([(D(2024, 1, d), t, 0.1) for d in (2, 3) for t in ("A", "B", "N", "X")],
                                   "date date, ticker string, stock_fwd_ret double")
    members = spark.createDataFrame([("A", "s", "F"), ("B", "t", "G"), ("N", None, None)], "ticker string, sector string, fund_ticker string")
    funds = spark.createDataFrame([("F", D(2024, 1, 2), 0.04), ("F", D(2024, 1, 3), None), ("G", D(2024, 1, 3), 0.3)],
                                  "fund_ticker string, date date, fund_fwd_ret double")
    found = {(r.ticker, r.date.day): r.sector_alpha for r in sectors.sector_alpha(labels, members, funds).collect()}
    assert len(found) == 8
    assert {k: pytest.approx(v) for k, v in found.items() if v is not None} == {("A", 2): 0.06, ("B", 3): -0.2}
