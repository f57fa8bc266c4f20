"""A text quality classifier that requires no negative examples.

It is trained on trusted documents and the full unlabelled corpus (see `pu_learning`). Features are
extracted once per document, and training makes a few passes over them. Text is never shuffled.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import pu_learning
from skyledger.llm.arrays import pack_strings, unpack_strings
from skyledger.llm.batches import map_columns, map_partitions
from skyledger.llm.pu_learning import PUModel
from skyledger.llm.text_features import FEATURES, text_features
from skyledger.storage.workspace import materialize

SAMPLE_ROWS = 10_000
MIN_QUALITY_SCORE = 0.7

_FEATURE_DTYPE = np.dtype("<f4")


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return a materialized table of `doc_id` and packed text `features` for each input row.

    Null text is treated as empty. Null ids and duplicate rows are preserved.
    """
    features_df = map_columns(
        docs.select("doc_id", "text"),
        ["text"],
        _extract_packed_features,
        "features binary",
    )
    return materialize(features_df, "text-features")


def fit_quality_model(
    features_df: DataFrame,
    trusted_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    prior: float | None = None,
) -> PUModel:
    """Fit a model on `features_df`, using documents whose `doc_id` is in `trusted_df` as positives.

    The trusted sample and the pilot sample each have at most `sample_rows` rows. Sampling is
    hash-based, so the model does not depend on row order or partitioning. `prior` is the fraction
    of good documents in the corpus, and is estimated from the full corpus unless given. Null,
    duplicate and unknown ids in `trusted_df` are ignored. With fewer than two trusted documents,
    every text gets the same score, which passes the quality filter by default.
    """

    def sample_features(df: DataFrame, salt: str) -> np.ndarray:
        row_hash = F.xxhash64(F.lit(salt), "doc_id", "features")
        # Without this prefilter, every partition would send its own top rows to a single task.
        is_candidate = row_hash / 2.0**64 + 0.5 <= (2 * sample_rows + 100) / max(
            df.count(), 1
        )
        sample_df = df.filter(is_candidate).orderBy(row_hash).limit(sample_rows)
        return _table(sample_df.toArrow()["features"].combine_chunks())

    def aggregate(batch_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def compute_partial_sums(batches):
            for batch in batches:
                sums = batch_fn(_table(batch["features"]))
                yield np.arange(len(sums)), sums

        partials_df = map_partitions(
            features_df.select("features"),
            compute_partial_sums,
            "place long, part long",
        )
        return np.array(
            [
                total
                for _, total in sorted(
                    partials_df.groupBy("place").sum("part").collect()
                )
            ]
        )

    positives_df = features_df.join(
        trusted_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return pu_learning.fit(
        sample_features(positives_df, "trusted"),
        sample_features(features_df, "pilot"),
        aggregate,
        prior,
    )


def score_documents(features_df: DataFrame, model: PUModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each row. Scores depend only on the text."""
    return map_columns(
        features_df,
        ["features"],
        lambda features: [model.score(_table(features))],
        "score double",
    )


def drop_low_quality(
    docs: DataFrame, model: PUModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged. Null text is scored as empty.

    Features are recomputed on the fly, which is cheaper than shuffling the text to join it with
    the materialized features.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.score(_table(*_extract_packed_features(texts)))]

    wrapped_df = docs.select(F.struct("*").alias("row"), "text")
    scored_df = map_columns(wrapped_df, ["text"], score_batch, "score double")
    return scored_df.filter(F.col("score") >= min_score).select("row.*")


def _extract_packed_features(texts: pa.Array) -> list[pa.Array]:
    offsets = np.arange(len(texts) + 1) * len(FEATURES) * _FEATURE_DTYPE.itemsize
    return [
        pack_strings(text_features(texts).astype(_FEATURE_DTYPE).tobytes(), offsets)
    ]


def _table(features: pa.Array) -> np.ndarray:
    return (
        unpack_strings(features)[0]
        .view(_FEATURE_DTYPE)
        .reshape(-1, len(FEATURES))
        .astype(float)
    )
