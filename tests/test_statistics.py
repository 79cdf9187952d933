"""Percentiles, drift and contributions against numpy on the same rows."""

import math
from collections import defaultdict

import numpy as np
import pytest

from marketpanel.plans import models, reports
from marketpanel.plans.panel import PricePanel
from marketpanel.schemas import FEATURE_COLUMNS


def nearest_rank(values, share):
    return sorted(values)[max(0, math.ceil(share * len(values)) - 1)]


def test_return_percentiles(spark, small_dir):
    series = defaultdict(list)
    for r in reports.daily_returns(spark, small_dir).where("ret_1d IS NOT NULL").collect():
        series[r.ticker].append(r.ret_1d)
    got = {r.ticker: r for r in reports.approx_return_percentiles(spark, small_dir).collect()}
    assert got.keys() == series.keys()
    for ticker, r in got.items():
        assert r.n == len(series[ticker])
        assert (r.p05, r.p50, r.p95) == tuple(nearest_rank(series[ticker], p) for p in (0.05, 0.5, 0.95))


def test_feature_drift(spark, small_dir):
    rows = PricePanel(spark, small_dir).gold_features().collect()
    for r in reports.feature_drift_psi(spark, small_dir).collect():
        old, new = ([float(x[r.feature]) for x in rows if x.date.year == year and x[r.feature] is not None]
                    for year in (2023, 2024))
        assert (r.ref_rows, r.cur_rows) == (len(old), len(new))
        if not old or not new:
            assert r.psi is None
            continue
        cuts = [nearest_rank(old, k / 10) for k in range(1, 10)]
        shares = [np.maximum(np.bincount(np.searchsorted(cuts, x), minlength=10) / len(x), 1e-4) for x in (old, new)]
        psi = float(((shares[1] - shares[0]) * np.log(shares[1] / shares[0])).sum())
        assert r.psi == pytest.approx(psi, rel=1e-6)
        assert r.drifted == (psi >= 0.25)


def test_contributions(spark, small_dir):
    rows = [r for r in models.ModelData(spark, small_dir).blocks.collect() if r.block == 5]
    x = np.array([[float(r[c]) for c in FEATURE_COLUMNS] for r in rows])
    weights = models.ModelData(spark, small_dir).refit.coefficients
    parts = {(r.ticker, r.date): row for r, row in zip(rows, (x - x.mean(0)) * weights)}
    got = models.linear_shap_values(spark, small_dir).collect()
    assert {(r.ticker, r.date) for r in got} == parts.keys()
    for r in got:
        assert [r[f"phi_{c}"] for c in FEATURE_COLUMNS] == pytest.approx(parts[r.ticker, r.date], abs=1e-9)
    sizes = defaultdict(list)
    for (ticker, _), row in parts.items():
        sizes[ticker].append(np.abs(row))
    by_ticker = {(r.ticker, r.feature): r.mean_abs_shap for r in models.shap_importance_by_ticker(spark, small_dir).collect()}
    wanted = {(t, c): v for t, found in sizes.items() for c, v in zip(FEATURE_COLUMNS, np.mean(found, axis=0))}
    assert by_ticker == pytest.approx(wanted, abs=1e-9)
