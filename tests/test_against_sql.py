"""Every job with expected-result SQL returns the same rows as DuckDB running that SQL."""

import pytest

from marketpanel.jobs import find
from marketpanel.plans import expected_sql
from tests.helpers import assert_same_rows, duck

NAMES = sorted(expected_sql.oracle_queries())


def check(spark, data_dir, name):
    df = find(name)(spark, data_dir)
    con = duck(data_dir)
    result = con.execute(expected_sql.oracle_sql(name))
    assert df.columns == [c[0] for c in result.description]
    assert_same_rows(df.collect(), result.fetchall())


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, small_dir, name):
    check(spark, small_dir, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, data_root, name):
    """The same on the copy of the tables with nulls, repeated rows and repeated keys."""
    check(spark, f"{data_root}/odd", name)
