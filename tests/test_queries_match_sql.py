"""Check that every query expressible in plain SQL exactly matches its reference SQL result."""

import pytest

from skyledger.catalog import discover_queries, plain_sql
from skyledger.session import run_concurrently
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
SQL_QUERIES = plain_sql()


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_reference_sql(spark, awkward_dir, sample_dir, empty_dir, name):
    def check_query(data_dir: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), SQL_QUERIES[name], data_dir)

    # Running concurrently is faster and verifies that queries sharing a session don't interfere.
    run_concurrently(
        spark,
        lambda: check_query(awkward_dir),
        lambda: check_query(sample_dir),
        lambda: check_query(empty_dir),
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL_QUERIES])
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == (
        3 if name == "model_scorecard" else 0
    )
