"""Tests for k-d tree sharding: balance, locality, slot assignment and determinism."""

import zlib
from collections import Counter, defaultdict

import pytest

from skyledger.llm import queries
from skyledger.llm.sharding import fit_sharding
from tests.llm.corpus import (
    collect_multiset,
    edge_case_documents,
    read_table_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string, age double"


def expected_manifest_entries(rows):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    return Counter((doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts)


def validate_and_get_shard_sizes(manifest, rows):
    """Assert that every row has a unique slot and return the size of each shard in bytes."""
    assert Counter(
        (row.doc_id, row.size, row.text_crc32) for row in manifest
    ) == expected_manifest_entries(rows)
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_query_balances_forty_shards_to_within_one_document(spark, larger_sample_dir):
    manifest = queries.shard_manifest(spark, larger_sample_dir).collect()
    sizes = validate_and_get_shard_sizes(
        manifest,
        read_table_rows(spark, larger_sample_dir, "documents", "doc_id", "text"),
    )
    assert sorted(sizes) == list(range(40))
    max_doc_size = max(row.size for row in manifest)
    assert all(
        abs(size - sizes.total() / 40) <= max_doc_size for size in sizes.values()
    )


def test_skewed_source_with_identical_texts_is_split_to_target_size(spark, folder):
    rows = [(n, "same", "hot", 1.0) for n in range(2_000)]
    rows += [(n, "x" * (n % 9), f"s{n % 7}", n % 100.0) for n in range(2_000, 6_000)]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    sharding = fit_sharding(docs_df, ["source", "age"], target_bytes=24_100)
    manifest = sharding.manifest().collect()
    sizes = validate_and_get_shard_sizes(manifest, rows)
    assert sorted(sizes) == list(range(5))
    assert all(23_900 <= size <= 24_100 for size in sizes.values())

    sharding.write(docs_df.repartition(5), folder / "shards")
    written_df = spark.read.parquet((folder / "shards").path)
    assert set(written_df.columns) == set(docs_df.columns)
    assert collect_multiset(written_df, "doc_id", "shard") == Counter(
        (row.doc_id, row.shard) for row in manifest
    )


def test_deep_tree_balances_thousands_of_shards(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'' AS text", "id % 1000 AS age"
    )
    manifest_df = fit_sharding(docs_df, ["age", "doc_id"], shards=3_000).manifest()
    assert collect_multiset(manifest_df.groupBy("shard").count(), "count") == {
        (10,): 3_000
    }


def test_splits_on_widest_dimension(spark):
    rows = [(n, "", f"s{n % 2}", float(n // 2)) for n in range(400)]
    sharding = fit_sharding(
        spark.createDataFrame(rows, SCHEMA), ["age", "source"], shards=4
    )
    cells = {
        (row.shard, row.doc_id % 2, row.doc_id < 200)
        for row in sharding.manifest().collect()
    }
    assert len(cells) == len({shard for shard, _, _ in cells}) == 4


@pytest.mark.parametrize("documents", [edge_case_documents(), []], ids=["odd", "none"])
def test_edge_case_rows_are_assigned_to_valid_shards(spark, documents):
    ages = [None, float("nan"), float("inf"), -1.7e308, 1.7e308]
    rows = [
        (*doc, [None, "a"][n % 2], ages[n % 5]) for n, doc in enumerate(documents)
    ] * 2
    sharding = fit_sharding(
        spark.createDataFrame(rows, SCHEMA), ["source", "age"], shards=4
    )
    assert set(
        validate_and_get_shard_sizes(sharding.manifest().collect(), rows)
    ) <= set(range(4))


def test_requires_shard_count_or_target_bytes(spark):
    with pytest.raises(ValueError, match="either"):
        fit_sharding(spark.createDataFrame([], SCHEMA), ["age"])
