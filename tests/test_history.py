"""Price versions, restated histories and company figures as they were known."""

import statistics
from collections import defaultdict

import pytest

from marketpanel.operators import history
from marketpanel.plans.history import rebased_price_history
from marketpanel.plans.panel import PricePanel


def restated(bars):
    """The restated history of (ticker, response, received, date, price) rows, in plain Python."""
    held = defaultdict(lambda: defaultdict(dict))
    for ticker, response, received, date, price in bars:
        held[ticker][received, response][date] = price
    out = {}
    for ticker, deliveries in held.items():
        factor, newer = 1.0, None
        for key in sorted(deliveries, reverse=True):
            prices = deliveries[key]
            ratios = sorted(newer[d] / prices[d] for d in prices if newer and d in newer)
            if ratios:
                middle = [statistics.median_low(ratios), statistics.median_high(ratios)]
                factor *= min(middle, key=lambda r: (abs(r - 1), r))
            for date, price in prices.items():
                out.setdefault((ticker, date), (key[1], price, factor, price * factor))
            newer = prices
    return out


def test_rebased_history_matches_plain_python(spark, small_dir):
    raw = PricePanel(spark, small_dir).raw_with("response_id", "received_at").filter("adj_close > 0")
    bars = history.delivered_bars(raw).select("ticker", "response_id", "received_at", "date", "adj_close")
    expected = restated(map(tuple, bars.collect()))
    got = {(r.ticker, r.date): tuple(r)[2:] for r in rebased_price_history(spark, small_dir).collect()}
    assert got.keys() == expected.keys()
    for key, row in got.items():
        assert row == pytest.approx(expected[key], rel=1e-9)


def test_rebased_history_takes_the_middle_ratio_nearer_to_one(spark):
    rows = [("A", 1, 1, 1, 10.0), ("A", 1, 1, 2, 10.0), ("A", 1, 1, 3, 8.0),
            ("A", 2, 2, 2, 5.0), ("A", 2, 2, 3, 7.2), ("A", 3, 3, 9, 4.0)]
    bars = spark.createDataFrame(rows, "ticker string, response_id long, received_at long, date int, adj_close double")
    got = {r.date: r.adj_close for r in history.rebased_history(bars).collect()}
    assert got == pytest.approx({1: 9.0, 2: 5.0, 3: 7.2, 9: 4.0})


def test_returning_values_start_a_new_version(spark):
    rows = [("A", 1, k, k, p, p, p, p, None, 5) for k, p in enumerate([1.0, 1.0, 2.0, 1.0], start=1)]
    bars = spark.createDataFrame(rows, "ticker string, date int, response_id long, received_at long, open double, "
                                       "high double, low double, close double, adj_close double, volume long")
    got = history.price_versions(bars).orderBy("version").collect()
    assert [(r.version, r.close, r.known_from, r.known_to, r.deliveries) for r in got] == [
        (1, 1.0, 1, 3, 2), (2, 2.0, 3, 4, 1), (3, 1.0, 4, None, 1)]


def test_versions_sort_the_bars_twice_at_most(spark, small_dir):
    """Once to choose among repeated bars and once by arrival; a task holds what it sorts."""
    bars = history.delivered_bars(PricePanel(spark, small_dir).raw_with("response_id", "received_at"))
    assert history.price_versions(bars)._jdf.queryExecution().executedPlan().toString().count("Sort [") <= 2
