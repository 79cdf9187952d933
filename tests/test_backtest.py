"""The walk-forward back-test and its information ratio against plain Python on the same silver rows."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from marketpanel.operators.walk_forward import (information_ratio, known_moments, month_ends, outcome_panel, walk_forward,
                                                with_turn)
from marketpanel.plans import backtest
from marketpanel.plans.panel import PricePanel
from marketpanel.schemas import FEATURE_COLUMNS, LABEL_COLUMN
from marketpanel.session import ensure_checkpoint_dir
from tests.test_model_jobs import GRID, SPLITS, errors, fit

YEAR = 252


def expected_months(silver):
    """The back-test, month by month, from all rows that are known by then."""
    series = defaultdict(list)
    for row in sorted(silver, key=lambda r: (r.ticker, r.date)):
        filled = row.adj_close if row.adj_close is not None else (series[row.ticker][-1][1] if series[row.ticker] else None)
        series[row.ticker].append((row, filled))

    def step(ticker, i, j):
        rows = series[ticker]
        if not (0 <= i < len(rows) and 0 <= j < len(rows)) or not rows[i][1] or rows[j][1] is None:
            return None
        return rows[j][1] / rows[i][1] - 1

    spy = {row.date: i for i, (row, _) in enumerate(series["SPY"])}
    known, latest = [], {}
    for ticker in sorted(series):
        for i, (row, _) in enumerate(series[ticker]):
            x = [*(getattr(row, c) for c in FEATURE_COLUMNS[:-1]), step(ticker, i - YEAR, i)]
            if ticker == "SPY" or None in x:
                continue
            latest[ticker, row.date] = i, x
            own, market = step(ticker, i, i + YEAR), step("SPY", spy[row.date], spy[row.date] + YEAR) if row.date in spy else None
            if own is not None and market is not None:
                ends = series[ticker][i + YEAR][0].date, series["SPY"][spy[row.date] + YEAR][0].date
                known.append((max(ends), x, own - market))
    ends = sorted({(d.year, d.month): d for d in sorted(spy)}.values())
    out = []
    for day, after in zip(ends, ends[1:]):
        rows = [(x, y) for end, x, y in known if end <= day]
        if len(rows) < 500:
            continue
        x, y = np.array([r[0] for r in rows], float), np.array([r[1] for r in rows])
        size = len(y) // (SPLITS + 1)
        starts = [len(y) - size * k for k in range(SPLITS, 0, -1)]
        cv = {c: np.mean([errors(x[s:s + size], y[s:s + size], fit(x[:s], y[:s], *c))[0] for s in starts]) for c in GRID}
        best = min(GRID, key=lambda c: (cv[c], c[1], -c[0]))
        weights = fit(x, y, *best)[1]

        def later(ticker, i):
            return step(ticker, i, max(j for j, (r, _) in enumerate(series[ticker]) if r.date <= after))

        picks = {t: v for (t, d), v in latest.items() if d == day and v[1][4] > 0}
        scores = {t: float(np.dot(weights, v[1])) for t, v in picks.items()}
        above = {t: max(0.0, s - np.mean(list(scores.values()))) for t, s in scores.items()}
        gained = sum(above[t] * later(t, picks[t][0]) for t in picks) / sum(above.values())
        market = later("SPY", spy[day])
        out.append((day, after, len(y), *best, len(picks), gained, market, gained - market))
    return out


def test_months_match_plain_python(spark, small_dir):
    wanted = expected_months(PricePanel(spark, small_dir).silver.collect())
    got = sorted(map(tuple, backtest.walk_forward_backtest(spark, small_dir).collect()))
    assert len(got) == len(wanted) > 2
    for a, b in zip(got, wanted):
        assert a[:6] == b[:6]
        assert a[6:] == pytest.approx(b[6:], abs=1e-6)


def test_nothing_known_gives_no_months(spark, small_dir):
    silver = PricePanel(spark, small_dir).silver.where("date < '2023-06-01'")
    assert walk_forward(outcome_panel(silver), [1.0], [0.5]).count() == 0


def test_days_belong_to_the_next_month_end(spark):
    """Made-up sessions; the benchmark has none in March."""
    panel = spark.sql("""SELECT 'SPY' AS ticker, CAST(d AS DATE) AS date FROM VALUES
                         ('2024-01-30'), ('2024-02-01'), ('2024-02-27'), ('2024-04-29') AS t(d)""")
    days = spark.sql("""SELECT CAST(d AS DATE) AS day FROM VALUES ('2023-12-01'), ('2024-01-30'), ('2024-01-31'),
                        ('2024-02-28'), ('2024-03-15'), ('2024-04-29'), ('2024-04-30'), ('2024-07-01') AS t(d)""")
    got = with_turn(days, month_ends(panel), "day").orderBy("day").collect()
    assert [r.turn for r in got] == [1, 1, 2, 3, 3, 3, 4, 4]


def test_information_ratio(spark):
    """Made-up monthly returns: mean 0.01, sample deviation 0.02."""
    months = spark.createDataFrame([(-0.01,), (0.01,), (0.03,), (None,)], "active_return double")
    got = information_ratio(months, 0.6).first()
    assert got.months == 3 and got.met
    assert got.information_ratio == pytest.approx(0.5 * 12 ** 0.5)
    assert information_ratio(months.limit(1), 0.6).first().information_ratio is None


def test_running_sums_of_every_row_are_not_kept(spark, small_dir):
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    panel = outcome_panel(PricePanel(spark, small_dir).silver)
    training = panel.where("ticker <> 'SPY'").dropna(subset=[*FEATURE_COLUMNS, LABEL_COLUMN]).checkpoint()
    ends = month_ends(panel).checkpoint()
    before = set(folder.rglob("part-*"))
    moments = known_moments(training, ends, [0.0] * len(FEATURE_COLUMNS), 0.0)
    assert moments.count() > 0
    assert sum(f.stat().st_size for f in set(folder.rglob("part-*")) - before) < 100 * training.count()


def test_rows_are_sorted_before_their_products_are_made(spark, small_dir):
    """The products are many times as wide as the rows."""
    panel = outcome_panel(PricePanel(spark, small_dir).silver)
    training = panel.where("ticker <> 'SPY'").dropna(subset=[*FEATURE_COLUMNS, LABEL_COLUMN]).checkpoint()
    moments = known_moments(training, month_ends(panel).checkpoint(), [0.0] * len(FEATURE_COLUMNS), 0.0)
    lines = moments._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [after for line, after in zip(lines, lines[1:]) if "Sort [ticker" in line and "date" in line.partition("]")[0]]
    assert below and all("Exchange" in line for line in below)
