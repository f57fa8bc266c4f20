"""Queries that run the corpus operators on a data directory, reporting output text as digests."""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    bpe,
    decontamination,
    licenses,
    quality,
    sharding,
    simhash,
    substrings,
    urls,
)
from skyledger.llm.bpe_vocabulary import Vocabulary
from skyledger.llm.license_texts import BASE_PHRASES
from skyledger.llm.pu_learning import PUModel
from skyledger.llm.tables import load_documents, load_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 40

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = [
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
]


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size by language, source and length."""
    docs = load_table(spark, data_dir, "documents")
    dimensions = ["lang", "source", F.log1p("n_chars")]
    manifest = sharding.fit_sharding(docs, dimensions, shards=SHARDS).manifest()
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = load_documents(spark, data_dir)
    return bpe.encode_documents(
        docs, load_vocabulary(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(load_documents(spark, data_dir)).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base phrase positions and all detected licences for each document."""

    def concat_distinct(labels: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_findings = F.filter(
        "findings", lambda finding: finding["label"].isin(*BASE_PHRASES.values())
    )
    scanned_df = licenses.scan_licenses(load_documents(spark, data_dir)).withColumn(
        "base", base_findings
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        concat_distinct("base.label").alias("base_labels"),
        concat_distinct("findings.label").alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark n-grams, and which items match."""
    index = decontamination.build_index(load_documents(spark, data_dir))
    report = decontamination.contamination_report(
        index, load_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    features_df = quality.extract_document_features(load_documents(spark, data_dir))
    model = fit_to_labels(features_df, load_table(spark, data_dir, "labels"))
    return quality.score_documents(features_df, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied URL rule and verdict."""
    rule_literals = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_literals))
        .toDF("host", "path", "verdict")
    )
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.classify_urls(pages, rules).select(
        "row.page_id", "host", "path", "rule", "verdict"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of the rest.

    Null text has no words, so it gets the digest of the empty string.
    """
    deduped_df = substrings.remove_repeated_passages(load_documents(spark, data_dir))
    deduped_text = F.coalesce("row.text", F.lit(""))
    normalised_text = F.trim(F.regexp_replace(deduped_text, r"\s{2,}|[\t-\r]", " "))
    return deduped_df.select(
        "row.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def plain_sql(name: str) -> str:
    """Load the reference DuckDB SQL for a query. It expects the tables to be available as views."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(os.path.join(directory, TOKENIZER_FILE))


def fit_to_labels(features_df: DataFrame, labels: DataFrame) -> PUModel:
    """Fit a quality model using documents labelled 1 as positives, excluding a 25% holdout."""
    trusted_df = labels.filter((F.col("quality") == 1) & ~_is_held_out())
    return quality.fit_quality_model(features_df, trusted_df)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
