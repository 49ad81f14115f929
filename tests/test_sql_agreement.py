"""Tests for parity between queries and their SQL specs on sample, malformed and empty feeds."""

import pytest

from stintwise.catalog import QUERIES
from stintwise.sql_specs import load_specs, build_standalone_sql

QUERIES_WITH_SQL_SPECS = sorted(QUERIES.keys() & load_specs().keys())


@pytest.fixture(scope="module", params=["odd", "sample", "empty"])
def expected(request):
    return request.getfixturevalue(request.param)


def test_standalone_sql_includes_ctes_in_dependency_order():
    specs = {
        "c": "FROM b JOIN a",
        "b": "SELECT * FROM a",
        "a": "SELECT 1",
        "d": "SELECT 2",
    }
    cte_headers = [
        line
        for line in build_standalone_sql("c", specs).splitlines()
        if line.endswith("AS (")
    ]
    assert cte_headers == ["WITH a AS (", "b AS (", "c AS ("]
