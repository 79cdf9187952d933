"""Model jobs against numpy on the same training rows: folds, penalties, errors and explanations."""

import numpy as np
import pytest

from marketpanel.operators.linear import Moments, solve_elastic_net
from marketpanel.plans import models
from marketpanel.schemas import FEATURE_COLUMNS, LABEL_COLUMN

SPLITS = 5
GRID = [(a, r) for a in (0.01, 0.1, 1.0) for r in (0.1, 0.5, 0.9)]


def fit(x, y, alpha, l1_ratio):
    """Intercept and weights from moments that numpy computes about the means."""
    mx, my = x.mean(0), y.mean()
    cx, cy = x - mx, y - my
    moments = Moments(len(y), cx.sum(0), cy.sum(), cx.T @ cx, cx.T @ cy, cy @ cy, mx, my)
    return solve_elastic_net(moments, alpha, l1_ratio)


def errors(x, y, model):
    intercept, weights = model
    mse = np.mean((y - intercept - x @ weights) ** 2)
    return mse, 1 - mse / y.var()


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    rows = sorted(models.training_set(spark, small_dir).collect(), key=lambda r: (r.ticker, r.date))
    x = np.array([[float(r[c]) for c in FEATURE_COLUMNS] for r in rows])
    y = np.array([r[LABEL_COLUMN] for r in rows])
    size = len(y) // (SPLITS + 1)
    starts = [len(y) - size * k for k in range(SPLITS, 0, -1)]
    folds = {c: [errors(x[s:s + size], y[s:s + size], fit(x[:s], y[:s], *c)) for s in starts] for c in GRID}
    means = {c: np.mean([mse for mse, _ in folds[c]]) for c in GRID}
    best = min(GRID, key=lambda c: (means[c], c[1], -c[0]))
    return {"rows": rows, "x": x, "y": y, "size": size, "starts": starts, "folds": folds, "means": means,
            "best": best, "model": fit(x, y, *best)}


def test_penalty_grid(spark, small_dir, expected):
    got = {(r.alpha, r.l1_ratio): r for r in models.elastic_net_cv_grid(spark, small_dir).collect()}
    assert got.keys() == set(GRID)
    for c, r in got.items():
        assert r.mean_mse == pytest.approx(expected["means"][c], rel=1e-5)
    assert [c for c, r in got.items() if r.chosen] == [expected["best"]]


def test_fold_metrics(spark, small_dir, expected):
    got = sorted(models.fold_metrics(spark, small_dir).collect())
    assert [(r.fold, r.train_rows, r.test_rows) for r in got] == [
        (k, s, expected["size"]) for k, s in enumerate(expected["starts"], start=1)]
    for r, (mse, r2) in zip(got, expected["folds"][expected["best"]]):
        assert (r.mse, r.rmse, r.r2) == pytest.approx((mse, mse ** 0.5, r2), rel=1e-5)


def test_baseline_report_and_scores(spark, small_dir, expected):
    report = models.baseline_report(spark, small_dir).first()
    last = expected["starts"][-1]
    mse, r2 = errors(expected["x"][last:], expected["y"][last:], expected["model"])
    best = expected["best"]
    assert tuple(report) == pytest.approx((len(expected["y"]), *best, expected["means"][best],
                                           expected["folds"][best][-1][0], mse, r2), rel=1e-5)
    intercept, weights = expected["model"]
    features = {(r.ticker, r.date): r for r in models.ModelData(spark, small_dir).features
                .dropna(subset=FEATURE_COLUMNS).collect()}
    latest = {}
    for ticker, date in features:
        latest[ticker] = max(date, latest.get(ticker, date))
    scores = models.score_latest_features(spark, small_dir).collect()
    assert {r.ticker: r.date for r in scores} == latest
    for r in scores:
        row = np.array([float(features[r.ticker, r.date][c]) for c in FEATURE_COLUMNS])
        assert r.predicted_excess_return == pytest.approx(intercept + row @ weights, rel=1e-5, abs=1e-7)


def test_errors_by_ticker(spark, small_dir, expected):
    tickers = np.array([r.ticker for r in expected["rows"]])
    got = {r.ticker: r for r in models.prediction_error_by_ticker(spark, small_dir).collect()}
    assert got.keys() == set(tickers)
    for ticker, r in got.items():
        own = tickers == ticker
        assert r.rows == own.sum()
        assert r.mse == pytest.approx(errors(expected["x"][own], expected["y"][own], expected["model"])[0], rel=1e-5)


def test_importance(spark, small_dir, expected):
    x = expected["x"][expected["starts"][-1]:]
    sizes = np.abs((x - x.mean(0)) * expected["model"][1]).mean(0)
    models.baseline_report(spark, small_dir)
    got = {r.feature: r.mean_abs_shap for r in models.shap_importance_report(spark, small_dir).collect()}
    assert got == pytest.approx(dict(zip(FEATURE_COLUMNS, sizes)), rel=1e-4, abs=1e-9)


def test_one_elastic_net(spark, small_dir, expected):
    intercept, weights = fit(expected["x"], expected["y"], 1.0, 0.5)
    got = {r.term: r.coefficient for r in models.elastic_net_fit(spark, small_dir).collect()}
    assert got == pytest.approx({"intercept": intercept, **dict(zip(FEATURE_COLUMNS, weights))}, rel=1e-4, abs=1e-12)
