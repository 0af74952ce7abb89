"""Tests that each query with a SQL equivalent returns the same columns and rows as that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from quintet.catalog import QUERY_PACKAGES, discover_queries
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for package in QUERY_PACKAGES
    if find_spec(f"{package}.sql")
    for name in QUERIES
    if (
        statement := getattr(
            import_module(f"{package}.sql"), f"{name.upper()}_SQL", None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since each small job leaves most cores idle."""

    def run_comparison(name: str, input_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, input_dir), SQL_STATEMENTS[name], input_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_comparison, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
