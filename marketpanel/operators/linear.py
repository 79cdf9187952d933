"""Elastic-net linear regression from distributed sufficient statistics.

The objective, with ``n`` training rows, penalty ``alpha`` and mix ``l1_ratio``,
is ``|y - b - Xw|² / (2n) + alpha l1_ratio |w|₁ + alpha (1 - l1_ratio) |w|² / 2``
with an unpenalised intercept ``b``; features are used unscaled.

Spark does the only work that grows with the data: one aggregate of the
cross-product moments of features and label per CV block (partial
aggregation on every partition, one small row per block). The driver then
solves the ``p × p`` problem exactly for any union of blocks. Iterative
solvers stop early on near-collinear price columns; this one does not.
Scoring is a Column expression, so predictions stay inside whole-stage codegen.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.schemas import FEATURE_COLUMNS, LABEL_COLUMN


@dataclass
class Moments:
    """Sums over a set of rows, about a fixed shift of each column."""

    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float
    shift_x: np.ndarray
    shift_y: float

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.sx + other.sx, self.sy + other.sy, self.sxx + other.sxx,
                       self.sxy + other.sxy, self.syy + other.syy, self.shift_x, self.shift_y)


def block_moments(df: DataFrame, features=FEATURE_COLUMNS, label: str = LABEL_COLUMN,
                  block: str | None = "block") -> dict[int, Moments]:
    """Cross-product moments per block (or of all rows when ``block`` is None).

    Columns are shifted by their overall means first (one small aggregate), so
    the sums of squares do not lose precision to large levels such as volume.
    """
    shift_x, shift_y = column_means(df, features, label)
    sums = [F.sum(c).alias(name) for name, c in products(features, label, shift_x, shift_y).items()]
    grouped = df.groupBy(block).agg(*sums) if block else df.agg(*sums)
    return {int(r[block]) if block else 0: moments_of(r.asDict(), shift_x, shift_y) for r in grouped.collect()}


def column_means(df: DataFrame, features=FEATURE_COLUMNS, label: str = LABEL_COLUMN) -> tuple[np.ndarray, float]:
    """Means of the features and of the label."""
    means = df.agg(*[F.avg(c).alias(c) for c in features], F.avg(label).alias(label)).first()
    if means is None or means[label] is None:
        raise ValueError("cannot fit a linear model on zero rows")
    return np.array([float(means[c]) for c in features]), float(means[label])


def products(features, label: str, shift_x: np.ndarray, shift_y: float) -> dict[str, Column]:
    """What each row adds to the moments, by name."""
    xs = [F.col(c).cast("double") - F.lit(float(m)) for c, m in zip(features, shift_x)]
    y = F.col(label) - F.lit(shift_y)
    out = {"n": F.lit(1.0), "sy": y, "syy": y * y}
    out |= {f"sx{i}": x for i, x in enumerate(xs)} | {f"sxy{i}": x * y for i, x in enumerate(xs)}
    return out | {f"sxx{i}_{j}": xs[i] * xs[j] for i in range(len(xs)) for j in range(i, len(xs))}


def moments_of(sums: dict, shift_x: np.ndarray, shift_y: float) -> Moments:
    """Moments from the summed ``products``."""
    p = len(shift_x)
    sxx = np.array([[sums[f"sxx{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)], dtype=float)
    return Moments(float(sums["n"]), np.array([sums[f"sx{i}"] for i in range(p)], dtype=float), float(sums["sy"]),
                   sxx, np.array([sums[f"sxy{i}"] for i in range(p)], dtype=float), float(sums["syy"]), shift_x, shift_y)


def total(moments: dict[int, Moments], blocks) -> Moments:
    acc = None
    for b in blocks:
        if b in moments:
            acc = moments[b] if acc is None else acc + moments[b]
    if acc is None:
        raise ValueError(f"no rows in blocks {list(blocks)}")
    return acc


@dataclass
class LinearModel:
    """``prediction = intercept + Σ coefficient_j · feature_j``."""

    features: list[str]
    intercept: float
    coefficients: np.ndarray
    params: dict = field(default_factory=dict)

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for c, w in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(w)) * F.col(c).cast("double")
        return expr

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.prediction())

    def terms(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", float(self.intercept))]
        rows += [(c, float(w)) for c, w in zip(self.features, self.coefficients)]
        return spark.createDataFrame(rows, "term string, coefficient double")

    @classmethod
    def from_terms(cls, terms: DataFrame) -> "LinearModel":
        rows = {r["term"]: r["coefficient"] for r in terms.collect()}
        features = [t for t in rows if t != "intercept"]
        order = [c for c in FEATURE_COLUMNS if c in features] + [c for c in features if c not in FEATURE_COLUMNS]
        return cls(order, rows["intercept"], np.array([rows[c] for c in order]))


def squared_error(m: Moments, intercept: float, w: np.ndarray) -> float:
    """Mean squared error of ``(intercept, w)`` on the rows summarised by ``m``."""
    mx, my = m.sx / m.n, m.sy / m.n
    g = m.sxx - m.n * np.outer(mx, mx)
    c = m.sxy - m.n * mx * my
    yy = m.syy - m.n * my * my
    b_c = intercept - (m.shift_y + my - (m.shift_x + mx) @ w)
    return (yy - 2 * c @ w + w @ g @ w) / m.n + b_c * b_c


def objective(m: Moments, intercept: float, w: np.ndarray, alpha: float, l1_ratio: float) -> float:
    """Elastic-net objective of ``(intercept, w)`` on the rows summarised by ``m``."""
    return (squared_error(m, intercept, w) / 2 + alpha * l1_ratio * np.abs(w).sum()
            + 0.5 * alpha * (1 - l1_ratio) * w @ w)


def solve_elastic_net(m: Moments, alpha: float, l1_ratio: float) -> tuple[float, np.ndarray]:
    """Exact minimiser ``(intercept, w)`` of the elastic-net objective on the rows of ``m``.

    After centring (which fixes the intercept) and scaling each feature to unit
    deviation, the minimiser solves a linear system for its own active set and
    signs. Every (active set, sign) pattern is solved, and among the solutions
    whose signs agree with their pattern the lowest objective is the global
    minimum. A constant feature gets weight 0.
    """
    if m.n <= 0:
        raise ValueError("cannot fit a linear model on zero rows")
    n = m.n
    mx, my = m.sx / n, m.sy / n
    g = m.sxx - n * np.outer(mx, mx)
    c = m.sxy - n * mx * my
    p = len(c)
    lam1, lam2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    scale = np.sqrt(np.clip(np.diag(g), 0, None) / n)
    live = np.where(scale > 1e-12 * max(1.0, scale.max()))[0]
    w = np.zeros(p)
    if len(live):
        s = scale[live]
        gs = g[np.ix_(live, live)] / np.outer(s, s) / n
        cs = c[live] / s / n
        q = len(live)

        def scaled_objective(v: np.ndarray) -> np.ndarray:
            """Objective (less its constant) of each column of ``v``."""
            return (-cs @ v + 0.5 * np.einsum("ik,ij,jk->k", v, gs, v)
                    + lam1 * (np.abs(v) / s[:, None]).sum(0) + 0.5 * lam2 * ((v / s[:, None]) ** 2).sum(0))

        best_v = np.zeros(q)
        best = float(scaled_objective(best_v[:, None])[0])
        for size in range(1, q + 1):
            signs = np.array(list(itertools.product((-1.0, 1.0), repeat=size))).T
            for active in itertools.combinations(range(q), size):
                a = list(active)
                mat = gs[np.ix_(a, a)] + lam2 * np.diag(1.0 / (s[a] ** 2))
                try:
                    va = np.linalg.solve(mat, cs[a][:, None] - lam1 * signs / s[a][:, None])
                except np.linalg.LinAlgError:
                    continue
                ok = np.all(signs * va > 0, axis=0)
                if not ok.any():
                    continue
                v = np.zeros((q, int(ok.sum())))
                v[a, :] = va[:, ok]
                vals = scaled_objective(v)
                k = int(np.argmin(vals))
                if vals[k] < best:
                    best, best_v = float(vals[k]), v[:, k].copy()
        w[live] = best_v / s
    intercept = (m.shift_y + my) - (m.shift_x + mx) @ w
    return float(intercept), w


def fit_elastic_net(df: DataFrame, alpha: float = 1.0, l1_ratio: float = 0.5,
                    features=FEATURE_COLUMNS, label: str = LABEL_COLUMN) -> LinearModel:
    """Fit one elastic-net model on all rows of ``df``."""
    m = block_moments(df, features, label, block=None)[0]
    b, w = solve_elastic_net(m, alpha, l1_ratio)
    return LinearModel(list(features), b, w, {"alpha": alpha, "l1_ratio": l1_ratio})


def squared_errors_by_block(df: DataFrame, models: dict, label: str = LABEL_COLUMN,
                            block: str = "block") -> dict:
    """Mean squared error of each ``models[key] = (model, test_block)`` on its test block.

    All models are scored in one pass over ``df``: one conditional average per model.
    """
    keys = list(models)
    aggs = []
    for i, key in enumerate(keys):
        model, test_block = models[key]
        err = F.col(label) - model.prediction()
        aggs.append(F.avg(F.when(F.col(block) == test_block, err * err)).alias(f"e{i}"))
    row = df.agg(*aggs).first()
    return {key: row[f"e{i}"] for i, key in enumerate(keys)}


def least_error(grid: list[dict]) -> dict:
    """The candidate with the least mean error; ties go to the smaller ``l1_ratio``, then the larger ``alpha``."""
    return min(grid, key=lambda g: (g["mean_mse"], g["l1_ratio"], -g["alpha"]))


def elastic_net_cv(df: DataFrame, alphas=(0.01, 0.1, 1.0), l1_ratios=(0.1, 0.5, 0.9), n_splits: int = 5,
                   features=FEATURE_COLUMNS, label: str = LABEL_COLUMN):
    """Score the penalty grid on expanding-window folds of ``df`` (which carries ``block``).

    Returns ``(grid, fold_models, moments)``: ``grid`` has one dict per candidate
    with ``alpha, l1_ratio, fold_mse`` (list) ``, mean_mse, chosen``. Ties on
    the mean error go to the smaller ``l1_ratio``, then the larger ``alpha``.
    """
    moments = block_moments(df, features, label, "block")
    fold_models = {}
    for a in alphas:
        for r in l1_ratios:
            for f in range(1, n_splits + 1):
                b, w = solve_elastic_net(total(moments, range(f)), a, r)
                fold_models[(a, r, f)] = (LinearModel(list(features), b, w), f)
    mse = squared_errors_by_block(df, fold_models, label)
    grid = []
    for a in alphas:
        for r in l1_ratios:
            folds = [mse[(a, r, f)] for f in range(1, n_splits + 1)]
            grid.append({"alpha": float(a), "l1_ratio": float(r), "fold_mse": folds,
                         "mean_mse": float(np.mean(folds))})
    best = least_error(grid)
    for g in grid:
        g["chosen"] = g is best
    return grid, fold_models, moments
