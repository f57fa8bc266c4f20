"""Test that corpus queries with a plain SQL equivalent return exactly the same results as the SQL."""

import duckdb
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from tests.comparing import assert_same_table
from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_documents, random_text

EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "ONE!"),
    (9, random_text(7, 12)),
    (10, random_text(7, 12)),
]

# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "org/",
    "://",
    "x://ORG",
    "x://a.Example.org/es/?q#f",
    "x://com/de/",
]

EDGE_CASE_TABLES = {
    "documents": (edge_case_documents(), DOCUMENTS_SCHEMA),
    "benchmark": (EDGE_CASE_ITEMS, "item_id long, text string"),
    "pages": (list(enumerate(EDGE_CASE_URLS)), "page_id long, url string"),
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, (rows, schema) in EDGE_CASE_TABLES.items():
        pq.write_table(
            spark.createDataFrame(rows, schema).toArrow(), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["larger_sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "substring_dedup", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for table in EDGE_CASE_TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(queries.plain_sql(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)
