"""Price-target bands against plain Python and on made-up random walks."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketpanel.operators.price_targets import error_bands, forecasts, price_target_ranges
from marketpanel.operators.walk_forward import month_ends, outcome_panel


def test_bands_use_the_errors_known_by_each_turn(spark):
    draws = np.random.default_rng(5)
    rows = [(int(t), float(e)) for t, e in zip(draws.choice([2, 3, 5], 60), draws.normal(size=60))]
    rows += [(1, 0.5), (1, 0.5)]
    got = {r.turn: r for r in error_bands(spark.createDataFrame(rows, "turn int, error double"), 6).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6}
    assert got[1].low is None and got[1].high is None and got[1].middle == pytest.approx(0.505)
    for turn in range(2, 7):
        steps = sorted(int(np.floor(e * 100)) for t, e in rows if t <= turn)
        k = (len(steps) + 1) // 10
        wanted = (len(steps), steps[k - 1] / 100, (steps[(len(steps) + 1) // 2 - 1] + 0.5) / 100, (steps[-k] + 1) / 100)
        assert tuple(got[turn])[1:] == pytest.approx(wanted)


@pytest.fixture(scope="module")
def walks(spark):
    """Made-up prices: 40 independent random walks of differing volatility, a benchmark, and a price that never moves."""
    draws = np.random.default_rng(11)
    days = pd.bdate_range("2018-01-01", periods=1500).date
    parts = []
    for k in range(42):
        ticker = "SPY" if k == 40 else "STILL" if k == 41 else f"T{k:02}"
        size = 0.0 if ticker == "STILL" else 0.005 + 0.0004 * k
        price = 50 * np.exp(np.cumsum(draws.normal(0, size, len(days))))
        parts.append(pd.DataFrame({"ticker": ticker, "date": days, "adj_close": price, "volume": 1000.0}))
    silver = spark.createDataFrame(pd.concat(parts), "ticker string, date date, adj_close double, volume double")
    return silver.withColumns({c: F.col("adj_close") for c in ("open", "high", "low", "close")})


def test_bands_hold_four_fifths_of_later_prices(spark, walks):
    panel = outcome_panel(walks).checkpoint()
    found = price_target_ranges(panel, [0.1], [0.5]).toPandas()
    ended = found[found.inside.notna() & (found.past_errors >= 400)]
    assert len(ended) > 500
    assert 0.7 <= ended.inside.astype(bool).mean() <= 0.9
    ranged = found[found.low_target.notna()]
    assert ((ranged.low_target <= ranged.target) & (ranged.target <= ranged.high_target)).all()
    assert found[found.ticker == "STILL"].low_target.isna().all() and "SPY" not in set(found.ticker)
    assert found.date.max() == datetime.date(2023, 9, 29)  # the latest month has targets, though no outcome


def test_one_wrong_price_hardly_moves_the_band(spark, walks):
    """One made-up price is off by a factor of 100 for a day."""
    wrong = (F.col("ticker") == "T05") & (F.col("date") == F.lit(datetime.date(2023, 6, 14)))
    off = walks.withColumn("adj_close", F.when(wrong, F.col("adj_close") * 100).otherwise(F.col("adj_close")))
    ends = month_ends(walks).where("month = '2023-09-01'")
    models = ends.select("turn", F.array(*[F.lit(0.0)] * 7).alias("weights"))
    before, after = (forecasts(outcome_panel(silver), ends, models).where("ticker = 'T05'").first().volatility
                     for silver in (walks, off))
    assert after == pytest.approx(before, rel=0.1)


def test_later_prices_do_not_change_earlier_targets(spark, walks):
    cut = datetime.date(2022, 6, 30)
    day = F.col("date") == F.lit(cut)
    columns = ["ticker", "low_target", "target", "high_target"]
    full = price_target_ranges(outcome_panel(walks).checkpoint(), [0.1], [0.5]).where(day).select(columns)
    known = price_target_ranges(outcome_panel(walks.where(F.col("date") <= F.lit(cut))).checkpoint(), [0.1], [0.5])
    a, b = (sorted(map(tuple, df.dropna().collect())) for df in (full, known.where(day).select(columns)))
    assert len(a) == len(b) == 40
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[1:] == pytest.approx(y[1:], rel=1e-6)
