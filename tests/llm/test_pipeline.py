"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from skyledger.llm import bpe, queries
from skyledger.storage.workspace import materialize
from tests.llm.corpus import (
    collect_multiset,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(folder, rows, trusted_ids, benchmark_texts):
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [(n, text, None, "web", len(text or "")) for n, text in rows],
        ),
        "labels": ("doc_id long, quality int", [(doc_id, 1) for doc_id in trusted_ids]),
        "benchmark": ("item_id long, text string", list(enumerate(benchmark_texts))),
    }
    for name, (schema, table_rows) in tables.items():
        df = with_conflicting_columns(
            folder.spark.createDataFrame(table_rows, schema).coalesce(1)
        )
        (folder / f"{name}.parquet").write_parquet(df)


def test_removes_injected_defects_and_preserves_clean_documents(spark, folder):
    clean_docs = {n: random_text(n, 300) for n in range(200)}
    passage = random_text(-1_000, 60)
    benchmark_text = random_text(-1_001, 25)
    long_text = random_text(-1_002, 300)
    injected_docs = {
        **{200 + n: "BUY!!! NOW!!! " * (100 + n) + str(n) for n in range(30)},
        300: clean_docs[0],
        301: long_text,
        302: long_text.replace(" ", "\t", 1),
        303: f"{random_text(303, 240)} {passage}",
        304: f"{passage} {random_text(304, 240)}",
        305: f"{random_text(305, 275)} {benchmark_text}",
    }
    write_tables(
        folder,
        {**clean_docs, **injected_docs}.items(),
        range(0, 200, 2),
        [benchmark_text],
    )
    tokens_df = corpus_pipeline.run(spark, folder.path)
    texts = dict(bpe.decode_documents(tokens_df, queries.load_vocabulary()).collect())
    assert texts == {
        **clean_docs,
        301: long_text,
        303: f"{random_text(303, 240)} ",
        304: random_text(304, 240),
    }


def test_passage_removal_updates_n_chars_and_drops_emptied_documents(spark):
    passage = random_text(0, 40)
    rows = [
        (1, f"{passage} é", 0),
        (2, passage, 0),
        (3, None, None),
        (4, "as it was", 99),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert collect_multiset(deduplicated_df) == Counter([(1, "é", 1), *rows[2:]])


@pytest.mark.parametrize(
    "rows, left", [(edge_case_documents(), 11), ([], 0)], ids=["odd", "none"]
)
def test_schema_is_preserved_between_stages_for_edge_case_rows(
    spark, folder, rows, left
):
    write_tables(folder, rows, [None], [None])
    docs_df = spark.read.parquet((folder / "documents.parquet").path)
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, folder.path), "stage")
    assert docs_df.count() == left
