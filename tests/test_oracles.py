"""Queries against independent DuckDB SQL kept beside the library code."""

from pathlib import Path

import pytest

import helioguard
from helioguard.plans import queries

from .oracle import differences, duckdb_result

SQL_FILES = sorted(Path(helioguard.__file__).parent.rglob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_sql(spark, sf001, sql_file):
    query = getattr(queries, sql_file.stem)
    got = query(spark, sf001).toPandas()
    expected = duckdb_result(sf001, sql_file.read_text())
    assert len(got) == len(expected)
    diff = differences(got, expected)
    assert diff.empty, diff.head(10).to_string()
