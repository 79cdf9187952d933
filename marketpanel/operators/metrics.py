"""Regression error metrics as aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def error_aggs(label: str, prediction: Column | str) -> list[Column]:
    """``rows, mse, rmse, r2`` with ``r2 = 1 - SSE/SST`` about the rows' own label mean (NULL when SST = 0)."""
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    err = F.col(label) - pred
    n = F.count(F.lit(1))
    mse = F.avg(err * err)
    sst = F.var_pop(label) * n
    r2 = F.when(sst > 0, F.lit(1.0) - (mse * n) / sst)
    return [n.alias("rows"), mse.alias("mse"), F.sqrt(mse).alias("rmse"), r2.alias("r2")]


def regression_metrics(df: DataFrame, label: str, prediction: Column | str, by: str | None = None) -> DataFrame:
    """MSE, RMSE and R² of ``prediction`` against ``label``, overall or per ``by`` group."""
    aggs = error_aggs(label, prediction)
    return df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)
