"""Additive explanations of a linear model (interventional SHAP values) and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.linear import LinearModel


def background_means(df: DataFrame, features: list[str]) -> dict[str, float]:
    """Mean of each feature over the background rows (one aggregate row)."""
    row = df.agg(*[F.avg(c).alias(c) for c in features]).first()
    return {c: row[c] for c in features}


def linear_shap(model: LinearModel, df: DataFrame, background: DataFrame | None = None,
                keys=("ticker", "date")) -> DataFrame:
    """Per row: ``phi_j = w_j (x_j - mu_j)``, ``base_value = b + Σ w_j mu_j`` and the prediction.

    ``mu`` is the background mean, by default over the explained rows
    themselves. ``base_value + Σ phi`` equals the prediction on every row.
    """
    mu = background_means(background if background is not None else df, model.features)
    base = float(model.intercept) + sum(float(w) * float(mu[c])
                                        for c, w in zip(model.features, model.coefficients))
    phis = [(F.lit(float(w)) * (F.col(c).cast("double") - F.lit(float(mu[c])))).alias(f"phi_{c}")
            for c, w in zip(model.features, model.coefficients)]
    return df.select(*keys, *phis, F.lit(base).alias("base_value"), model.prediction().alias("prediction"))


def _abs_means(shap: DataFrame, features: list[str]):
    return [F.avg(F.abs(F.col(f"phi_{c}"))).alias(c) for c in features]


def shap_importance(shap: DataFrame, features: list[str]) -> DataFrame:
    """Mean absolute contribution per feature with its rank (1 = largest)."""
    wide = shap.agg(*_abs_means(shap, features))
    stack = ", ".join(f"'{c}', `{c}`" for c in features)
    long = wide.selectExpr(f"stack({len(features)}, {stack}) as (feature, mean_abs_shap)")
    # One row per feature: the ranking window sees a handful of rows.
    rank = F.row_number().over(Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature")))
    return long.withColumn("rank", rank.cast("int"))


def shap_importance_by(shap: DataFrame, features: list[str], by: str = "ticker") -> DataFrame:
    """Per group and feature: rows explained and mean absolute contribution."""
    wide = shap.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), *_abs_means(shap, features))
    stack = ", ".join(f"'{c}', `{c}`" for c in features)
    return wide.selectExpr(by, f"stack({len(features)}, {stack}) as (feature, mean_abs_shap)", "rows") \
               .select(by, "feature", "rows", "mean_abs_shap")
