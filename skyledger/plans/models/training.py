"""What the predictive models share: fitting before a cutoff, and scoring on what follows it."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.storage.workspace import materialize

log = logging.getLogger(__name__)

# Unless told otherwise, models learn from what was observed before this and are scored on the rest.
TRAINING_CUTOFF = datetime(2024, 11, 6, tzinfo=timezone.utc)


@dataclass(frozen=True)
class ScoringResult:
    """A model's stored predictions, and a stored one-row report on how good they are.

    The report has `model`, `scored_rows`, and the held-out `model_error` beside the `naive_error`
    of a simple rule. The errors are null if no row could be scored.
    """

    predictions: DataFrame
    report: DataFrame


def score(
    name: str, predictions: DataFrame, model_loss: Column, naive_loss: Column
) -> ScoringResult:
    """Store the predictions, and report both mean losses over the rows that have them."""
    stored = materialize(predictions, name)
    losses = stored.select(
        model_loss.alias("model"), naive_loss.alias("naive")
    ).dropna()
    report = losses.agg(
        F.lit(name).alias("model"),
        F.count("*").alias("scored_rows"),
        F.avg("model").alias("model_error"),
        F.avg("naive").alias("naive_error"),
    )
    report = materialize(report, f"{name}-report")
    log.info("held-out accuracy: %s", report.first().asDict())
    return ScoringResult(stored, report)


def fit_least_squares(
    training: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a linear model and return its prediction as an expression; 0 without training rows.

    One aggregate gathers the normal equations, so the rows are read once and never leave generated
    code. Features that never vary, or that repeat each other, do no harm.
    """
    terms = ["1D", *features]
    products = [
        F.expr(f"coalesce(avg({a} * {b}), 0)") for a in terms for b in [*terms, label]
    ]
    equations = np.reshape(training.agg(*products).first(), (len(terms), -1))
    weights, *_ = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-12)
    return sum(float(weight) * F.expr(term) for weight, term in zip(weights, terms))


def clip(value: Column, low: float, high: float) -> Column:
    """A value limited to [low, high]. Null stays null."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
