"""Every query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from orderlens.jobs import batch
from orderlens.jobs.reference_sql import reference_sql_by_query
from orderlens.sources.tables import INPUT_TABLES, table_path

from helpers import diff, same_rows

QUERIES = sorted(reference_sql_by_query())


def _duck(tables: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables, name)}')")
    return con


@pytest.fixture(scope="module")
def duck_small(tables_small):
    return _duck(tables_small)


@pytest.fixture(scope="module")
def duck_odd(tables_odd):
    return _duck(tables_odd)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, tables_small, duck_small, name):
    expected = duck_small.sql(reference_sql_by_query()[name]).fetchall()
    actual = getattr(batch, name)(spark, tables_small).collect()
    assert same_rows(actual, expected), diff(actual, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_on_odd_rows(spark, tables_odd, duck_odd, name):
    expected = duck_odd.sql(reference_sql_by_query()[name]).fetchall()
    actual = getattr(batch, name)(spark, tables_odd).collect()
    assert same_rows(actual, expected), diff(actual, expected)
