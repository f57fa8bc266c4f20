"""Loaders for the corpus tables, each stored as `<name>.parquet` in a data directory.

| Table | Columns |
| --- | --- |
| `documents` | doc_id, text, lang, source, n_chars |
| `labels` | doc_id, quality (1 for good text) |
| `benchmark` | item_id, text |
| `pages` | page_id, url |
| `conversations` | conv_id, turn, role, text |
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import repartition_to_cores


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table, including any additional columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it has too few files to use all cores."""
    return repartition_to_cores(load_table(spark, data_dir, "documents"))
