"""Hand-computed cases for the operators, on small rows built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpanel.operators import  linear, partitioning, quality, returns, winsorize
from marketpanel.operators.clean import bronze_prices, reject_reason
from marketpanel.operators.explain import linear_shap, shap_importance
from marketpanel.operators.metrics import regression_metrics
from marketpanel.schemas import RAW_PRICES

DAY0 = dt.date(2024, 1, 1)


def day(i):
    return DAY0 + dt.timedelta(days=i)


def bars(spark, rows):
    """rows: (day, close, adj_close, volume); other prices are 10."""
    data = [(day(d), 10.0, 10.0, 10.0, c, a, v, "AAA") for d, c, a, v in rows]
    return spark.createDataFrame(data, RAW_PRICES)


def test_cleaning_filters_before_dedup(spark):
    raw = bars(spark, [(1, 10.0, 10.0, 100), (1, 11.0, 11.0, 200), (2, 0.0, 10.0, 900), (2, 10.0, 10.0, 100),
                       (3, 10.0, 10.0, 0), (4, None, 10.0, 100), (5, float("nan"), 10.0, 100),
                       (6, 10.0, None, 100)])
    out = {r["date"]: r for r in bronze_prices(raw).collect()}
    assert sorted(out) == [day(1), day(2), day(6)]
    assert out[day(1)]["close"] == 11.0 and out[day(1)]["volume"] == 200
    assert out[day(2)]["volume"] == 100
    assert out[day(6)]["adj_close"] is None


def test_long_tables_of_series_are_sorted_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "SORTED_ROWS", 5)
    prices = spark.range(500).selectExpr("CAST(id % 50 AS STRING) AS ticker", "date_add('2024-01-01', CAST(id AS INT)) AS date",
                                         "CAST(id AS DOUBLE) AS adj_close")
    filled = returns.with_filled(prices)
    assert filled.rdd.getNumPartitions() == 100 and filled.where("_filled = adj_close").count() == 500


def test_cleaning_ignores_partitioning(spark):
    raw = bars(spark, [(d % 7, float(d % 5 + 1), float(d % 3 + 1), (d * 37) % 11 + 1) for d in range(200)])
    a = sorted(bronze_prices(raw.repartition(7)).collect())
    b = sorted(bronze_prices(raw.coalesce(1).orderBy(F.rand(1))).collect())
    assert a == b


def test_reject_reason_takes_first_failing_column(spark):
    raw = bars(spark, [(1, 0.0, 1.0, 0), (2, 0.0, 1.0, 5), (3, 1.0, 1.0, 5)])
    reasons = {r["date"]: r["reason"] for r in reject_reason(raw).collect()}
    assert reasons == {day(1): "volume", day(2): "close", day(3): None}


def test_winsorize_pooled_bounds(spark):
    rows = [(i, 10.0, 10.0, 100) for i in range(15)] + [(15, 170.0, 170.0, 100), (16, None, None, 100)]
    df = bars(spark, rows)
    b = winsorize.collect_bounds(winsorize.sigma_bounds(df, ["close"]))
    assert b["close"][0] == pytest.approx(-100.0) and b["close"][1] == pytest.approx(140.0)
    out = {r["date"]: r["close"] for r in winsorize.winsorize(df, b).collect()}
    assert out[day(15)] == pytest.approx(140.0)
    assert out[day(16)] is None and out[day(0)] == 10.0


def test_winsorize_single_value_is_unchanged(spark):
    df = bars(spark, [(1, 50.0, 50.0, 1)])
    silver, _ = winsorize.silver_prices(df)
    row = silver.first()
    assert row["close"] == 50.0 and row["valid_from"] == day(1) and row["valid_to"] is None


def test_closed_validity_tiles_each_ticker(spark):
    df = bars(spark, [(1, 1.0, 1.0, 1), (3, 1.0, 1.0, 1), (4, 1.0, 1.0, 1)])
    out = sorted((r["valid_from"], r["valid_to"]) for r in winsorize.stamp_validity(df, close=True).collect())
    assert out == [(day(1), day(3)), (day(3), day(4)), (day(4), None)]


def test_returns_and_labels_with_two_period_horizon(spark):
    stock = [(1, 100.0), (2, 110.0), (3, None), (4, 132.0), (5, 165.0)]
    bench = [(1, 200.0), (3, 200.0), (4, 210.0), (5, 298.0)]
    rows = [(day(d), 1.0, 1.0, 1.0, 1.0, a, 1, "AAA") for d, a in stock]
    rows += [(day(d), 1.0, 1.0, 1.0, 1.0, a, 1, "SPY") for d, a in bench]
    silver = spark.createDataFrame(rows, RAW_PRICES)
    out = {r["date"]: r for r in returns.gold_panel(silver, "SPY", 2, 2).collect()}
    expect = {1: (None, 0.10, 0.05, 0.05, 1), 2: (None, 0.20, None, None, 0), 3: (0.10, 0.50, 0.49, 0.01, 0),
              4: (0.20, None, None, None, 0), 5: (0.50, None, None, None, 0)}
    for d, (mom, fwd, spy, exc, hit) in expect.items():
        r = out[day(d)]
        for got, want in [(r["momentum_12m"], mom), (r["stock_fwd_ret"], fwd), (r["spy_fwd_ret"], spy),
                          (r["excess_return_12m"], exc)]:
            assert (got is None and want is None) or got == pytest.approx(want)
        assert r["hit_2pct"] == hit


def test_zero_divisor_gives_null(spark):
    rows = [(day(1), 1.0, 1.0, 1.0, 1.0, 0.0, 1, "AAA"), (day(2), 1.0, 1.0, 1.0, 1.0, 5.0, 1, "AAA")]
    out = returns.daily_returns(spark.createDataFrame(rows, RAW_PRICES)).orderBy("date").collect()
    assert out[0]["ret_1d"] is None and out[1]["ret_1d"] is None


def test_forward_return_equals_later_momentum(spark, small_dir):
    from marketpanel.plans.panel import PricePanel

    g = PricePanel(spark, small_dir).gold_panel()
    ahead = F.lead("momentum_12m", 252).over(returns.series_window())
    bad = g.select("stock_fwd_ret", ahead.alias("m")).filter(
        ~F.col("stock_fwd_ret").eqNullSafe(F.col("m")) & (F.abs(F.col("stock_fwd_ret") - F.col("m")) > 1e-12))
    assert bad.count() == 0


def test_elastic_net_closed_form_and_shap(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x) for x in range(1, 6)], "x double, y double")
    model = linear.fit_elastic_net(df, 1.0, 0.5, features=["x"], label="y")
    assert model.coefficients[0] == pytest.approx(1.4) and model.intercept == pytest.approx(1.8)
    m = regression_metrics(model.transform(df), "y", "prediction").first()
    assert m["mse"] == pytest.approx(0.72) and m["r2"] == pytest.approx(0.91)
    shap = linear_shap(model, df.withColumn("ticker", F.lit("AAA")).withColumn("date", F.lit(DAY0)))
    rows = shap.orderBy("phi_x").collect()
    assert [r["phi_x"] for r in rows] == pytest.approx([-2.8, -1.4, 0.0, 1.4, 2.8])
    assert all(r["base_value"] == pytest.approx(6.0) for r in rows)
    assert all(r["base_value"] + r["phi_x"] == pytest.approx(r["prediction"]) for r in rows)
    imp = shap_importance(shap, ["x"]).first()
    assert imp["mean_abs_shap"] == pytest.approx(1.68) and imp["rank"] == 1


def _coordinate_descent(x, y, alpha, l1_ratio, sweeps=200000):
    n, p = x.shape
    mx, my = x.mean(0), y.mean()
    xc, yc = x - mx, y - my
    sd = xc.std(0)
    z = xc / sd
    w = np.zeros(p)
    lam1, lam2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    gram = z.T @ z / n
    corr = z.T @ yc / n
    for _ in range(sweeps):
        old = w.copy()
        for j in range(p):
            rho = corr[j] - gram[j] @ w + gram[j, j] * w[j]
            w[j] = np.sign(rho) * max(abs(rho) - lam1 / sd[j], 0) / (gram[j, j] + lam2 / sd[j] ** 2)
        if np.max(np.abs(w - old)) < 1e-15:
            break
    coef = w / sd
    return my - mx @ coef, coef


def test_elastic_net_reaches_the_minimum_on_collinear_columns(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(100, 20, 400)
    x = np.column_stack([base + rng.normal(0, 0.5, 400), base + rng.normal(0, 0.5, 400),
                         rng.normal(1e6, 3e5, 400), rng.normal(0, 1, 400)])
    y = 0.01 * x[:, 0] - 0.004 * x[:, 1] + 1e-7 * x[:, 2] + 0.3 * x[:, 3] + rng.normal(0, 0.5, 400)
    cols = ["a", "b", "v", "m"]
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], ", ".join(
        f"{c} double" for c in cols) + ", y double")
    for alpha, l1 in [(0.01, 0.1), (0.1, 0.5), (1.0, 0.9)]:
        model = linear.fit_elastic_net(df, alpha, l1, features=cols, label="y")
        moments = linear.block_moments(df, cols, "y", block=None)[0]
        got = linear.objective(moments, model.intercept, model.coefficients, alpha, l1)
        b, w = _coordinate_descent(x, y, alpha, l1)
        want = linear.objective(moments, b, w, alpha, l1)
        assert got <= want * (1 + 1e-6) + 1e-12


def test_quality_checks(spark):
    ok = bars(spark, [(i, 1.0, 1.0, 1) for i in range(500)])
    checks = {r["check"]: r["passed"] for r in quality.raw_checks(ok).collect()}
    assert checks == {"min_rows": True, "ticker_not_null": True, "columns": True}
    short = bars(spark, [(i, 1.0, 1.0, 1) for i in range(499)])
    assert not {r["check"]: r["passed"] for r in quality.raw_checks(short).collect()}["min_rows"]
    nulls = ok.withColumn("ticker", F.when(F.col("date") == day(3), None).otherwise(F.col("ticker")))
    row = {r["check"]: r for r in quality.raw_checks(nulls).collect()}["ticker_not_null"]
    assert not row["passed"] and row["observed"] == "1"
    swapped = ok.select("date", "high", "open", "low", "close", "adj_close", "volume", "ticker")
    assert not {r["check"]: r["passed"] for r in quality.raw_checks(swapped).collect()}["columns"]
    quality.expect_has_column(swapped, "date")
    with pytest.raises(quality.QualityCheckError):
        quality.require(quality.raw_checks(short))
