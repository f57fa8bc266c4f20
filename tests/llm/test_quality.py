"""Test the positive-unlabelled classifier on held-out labels and mixtures with a known prior."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import pu_learning, quality, queries
from skyledger.llm.tables import load_table
from tests.llm.corpus import (
    collect_multiset,
    documents,
    edge_case_documents,
    read_table_rows,
)


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return load_table(spark, sample_dir, "documents"), load_table(
        spark, sample_dir, "labels"
    )


@pytest.fixture(scope="module")
def model(tables):
    docs_df, labels_df = tables
    return queries.fit_to_labels(quality.extract_document_features(docs_df), labels_df)


def test_held_out_accuracy(spark, larger_sample_dir):
    labels = dict(
        read_table_rows(spark, larger_sample_dir, "labels", "doc_id", "quality")
    )
    rows = queries.quality_scores(spark, larger_sample_dir).collect()
    assert len(rows) == len(
        read_table_rows(spark, larger_sample_dir, "documents", "doc_id")
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_model_is_independent_of_held_out_labels_and_row_order(tables, model):
    docs_df, labels_df = tables
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    shuffled_features_df = quality.extract_document_features(docs_df.repartition(5))
    refitted_model = queries.fit_to_labels(
        shuffled_features_df, labels_df.withColumn("quality", flipped_label)
    )
    assert np.array_equal(refitted_model.weights, model.weights)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_recovers_mixture_prior_and_classes(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4_000) < prior
    mixture = rng.normal(size=(4_000, 6))
    mixture[~is_positive, rng.integers(2, size=(~is_positive).sum())] += 7
    model = pu_learning.fit(
        rng.normal(size=(1_000, 6)), mixture[:500], lambda f: f(mixture)
    )
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert ((model.score(mixture) >= 0.7) == is_positive).mean() > 0.98


def test_prior_reflects_full_dataset_despite_biased_pilot_sample():
    rng = np.random.default_rng(0)
    mixture = rng.normal(size=(10_000, 3))
    mixture[:2_000, 0] += 9
    half_negative_sample = mixture[1_700:2_300]
    model = pu_learning.fit(
        rng.normal(size=(1_000, 3)), half_negative_sample, lambda f: f(mixture)
    )
    assert model.prior == pytest.approx(0.8, abs=0.02)


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs_df = documents(spark, edge_case_documents())
    scores = quality.score_documents(
        quality.extract_document_features(docs_df), model
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in edge_case_documents()
    )
    assert all(0 <= row.score <= 1 for row in scores)
    null_score, empty_score, spam_score = (
        dict(scores)[doc_id] for doc_id in (1, 2, 2**63 - 1)
    )
    assert null_score == empty_score and spam_score < 0.7
    assert len({row.score for row in scores if row.doc_id == 6}) == 1

    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.count() == sum(row.score >= 0.7 for row in scores)


def test_fit_on_small_edge_case_sample_produces_finite_weights(spark):
    docs_df = documents(spark, edge_case_documents())
    fitted_model = quality.fit_quality_model(
        quality.extract_document_features(docs_df), docs_df, sample_rows=6
    )
    assert np.isfinite(fitted_model.weights).all()


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_keeps_all_rows_when_no_documents_are_trusted(spark, rows):
    docs_df = documents(spark, rows)
    fitted_model = quality.fit_quality_model(
        quality.extract_document_features(docs_df), docs_df.limit(0)
    )
    assert collect_multiset(
        quality.drop_low_quality(docs_df, fitted_model)
    ) == collect_multiset(docs_df)
