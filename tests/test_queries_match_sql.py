"""Test that every query with a reference SQL statement returns the same schema and rows."""

import importlib.util
from contextlib import nullcontext
from functools import partial

import pytest

from farelens.cli import QUERIES
from tests.compare import assert_same_rows, run_sql
from tests.harness import run_actions_concurrently, small_chunks


def _get_sql_statement(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), query_name.upper(), None)
    return None


QUERIES_WITH_SQL = [name for name in QUERIES if _get_sql_statement(name)]


def test_every_sql_statement_has_matching_query():
    modules = {
        importlib.import_module(f"{QUERIES[name].__module__}_sql")
        for name in QUERIES_WITH_SQL
    }
    statement_names = {
        name.lower()
        for module in modules
        for name, value in vars(module).items()
        if not name.startswith("_")
        and str(value).lstrip().startswith(("SELECT", "WITH"))
    }
    assert statement_names == set(QUERIES_WITH_SQL)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def warehouse(request):
    return request.getfixturevalue(f"{request.param}_warehouse")


@pytest.fixture(scope="module")
def results(request, spark, warehouse, odd_warehouse):
    """Collect each selected query's schema and rows, using small chunks for the edge-case data."""

    def run_query(name):
        df = QUERIES[name](spark, warehouse)
        return df.dtypes, df.collect()

    tests = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with small_chunks(spark) if warehouse == odd_warehouse else nullcontext():
        return run_actions_concurrently(
            {name: partial(run_query, name) for name in query_names}
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(warehouse, results, name):
    schema, rows = results[name].result()
    expected_schema, expected_rows = run_sql(_get_sql_statement(name), warehouse)
    assert schema == expected_schema
    assert_same_rows(rows, expected_rows)
