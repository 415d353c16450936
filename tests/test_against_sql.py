"""Every query that has an SQL statement returns the same rows as that statement."""

import pytest

from emporium import queries
from emporium.plans import sql
from tests.compare import diff, rows_of_sql

NAMES = [n for n in sql.names() if hasattr(queries, n)]


def _check(spark, folder, name):
    df = getattr(queries, name)(spark, folder)
    got = df.collect()
    want = rows_of_sql(folder, sql.statement(name))
    only_spark, only_sql, n_a, n_b = diff(got, want)
    assert not n_a and not n_b, f"{name}: {n_a} rows only in Spark {only_spark}; {n_b} only in SQL {only_sql}"


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd, name):
    _check(spark, odd, name)
