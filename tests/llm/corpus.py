"""Small test corpora. All texts are synthetic, including the corrupted ones."""

import hashlib
import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "score",
        "spans",
        "kept",
        "n_words",
        "n_removed",
        "fingerprint",
        "leader",
    ),
    *(
        "lot",
        "trusted",
        "shard",
        "slot",
        "size",
        "host",
        "path",
        "rule",
        "verdict",
        "a.b",
    ),
)


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate text by sampling words uniformly from a numbered vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows that cover edge cases.

    Includes null, empty and very long texts, null and duplicate IDs, duplicate rows and unusual
    characters.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, "Ünï\u00a0code İSTANBUL 中文 😀 nul\x00byte \x1c\x85 e\u0301"),
        (6, random_text(6, 60)),
        (6, random_text(6, 60)),
        (7, random_text(7, 50)),
        (7, random_text(70, 50)),
        (None, random_text(8, 45)),
        (None, random_text(9, 45)),
        (None, None),
        (-(2**63), random_text(10, 40)),
        (2**63 - 1, "spam " * 300),
        (8, "x" * 70_000),
        (9, random_text(11, 450_000, vocabulary=200_000)),
    ]


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that test for name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def read_table_rows(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> list[tuple]:
    df = spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns)
    return [tuple(row) for row in df.collect()]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
