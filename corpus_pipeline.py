"""Convert raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared
checkpoint directory and read back, so losing an executor recomputes at most the current stage.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import build_session
from skyledger.llm import bpe, decontamination, quality, simhash, substrings
from skyledger.llm.queries import fit_to_labels, load_vocabulary
from skyledger.llm.tables import load_documents, load_table
from skyledger.storage.workspace import new_workspace, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on `docs` and the `labels` table, and drop rejected documents.

    Null text is treated as empty. If there are no usable labels, all documents are kept.
    """
    model = fit_to_labels(
        quality.extract_document_features(docs), load_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, model)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and deduplicate identical rows.

    All texts with no words, including nulls, form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute `n_chars`, and drop documents with all words removed.

    Documents with nothing to remove, including null and empty ones, pass through unchanged.
    """
    deduped_df = substrings.remove_repeated_passages(docs).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    row = F.col("row")
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("row.text")).otherwise(
            row["n_chars"]
        )
        row = row.withField("n_chars", n_chars)
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with the `benchmark` table. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` per document. Null or empty text has no tokens."""
    return bpe.encode_documents(docs, load_vocabulary())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, deleting scratch files after each stage."""
    docs = load_documents(spark, sf_dir)
    workspace = new_workspace(spark, "corpus-pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark):
            (workspace / name).write_parquet(stage(spark, docs, sf_dir))
        docs = spark.read.parquet((workspace / name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token ids."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("out", help="a new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.out)
