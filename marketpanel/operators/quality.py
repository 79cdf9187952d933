"""Data-quality checks reported as rows ``(check, observed, expected, passed)``.

Checks that need a scan share one aggregate pass; schema checks read only the
DataFrame's column list. ``require`` turns failed rows into an error so that a
pipeline can gate on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.schemas import BAR_COLUMNS


def _check(name: str, observed: Column, expected: str, passed: Column) -> Column:
    return F.struct(F.lit(name).alias("check"), observed.cast("string").alias("observed"),
                    F.lit(expected).alias("expected"), passed.alias("passed"))


def expect_min_rows(n: int = 500) -> Column:
    """Check row: row count ≥ ``n`` (an aggregate; combine several checks in one ``agg`` pass)."""
    rows = F.count(F.lit(1))
    return _check("min_rows", rows, str(n), rows >= F.lit(n))


def expect_not_null(col: str = "ticker") -> Column:
    """Check row: number of NULLs in ``col`` is zero."""
    nulls = F.count_if(F.col(col).isNull())
    return _check(f"{col}_not_null", nulls, "0", nulls == F.lit(0))


def expect_columns(df: DataFrame, names: list[str] = BAR_COLUMNS) -> Column:
    """Check row: column names equal ``names`` in order (types not checked; no scan)."""
    observed, expected = ",".join(df.columns), ",".join(names)
    return _check("columns", F.lit(observed), expected, F.lit(observed == expected))


def raw_checks(df: DataFrame, min_rows: int = 500, not_null: str = "ticker",
               columns: list[str] = BAR_COLUMNS) -> DataFrame:
    """Row count ≥ ``min_rows``, no NULL in ``not_null``, exact column list in order; one pass."""
    checks = F.array(expect_min_rows(min_rows), expect_not_null(not_null), expect_columns(df, columns))
    return df.agg(checks.alias("_checks")).select(F.inline("_checks"))


def expect_has_column(df: DataFrame, name: str = "date") -> None:
    """Fail before any work when a required column is absent."""
    if name not in df.columns:
        raise ValueError(f"expected column {name!r} in {df.columns}")


class QualityCheckError(RuntimeError):
    """Raised when a gate finds failed checks."""


def require(checks: DataFrame) -> list:
    """Collect the (few) check rows and raise if any failed; returns them otherwise."""
    rows = checks.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = "; ".join(f"{r['check']}: observed {r['observed']}, expected {r['expected']}"
                           for r in failed)
        raise QualityCheckError(f"quality checks failed: {detail}")
    return rows
