"""Train a classifier from positive and unlabelled examples only (PU learning).

Unlabelled examples are a mixture of positives, in proportion `prior`, and negatives. The risk on
negatives is therefore the risk of classifying the unlabelled examples as negative, minus `prior`
times the risk of classifying the positives as negative. This estimate is unbiased but can fall
below zero, which leads to overfitting, so it is clamped at zero as in Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017.

The prior and the risk are computed over *all* unlabelled rows. A full pass for each of hundreds of
steps would be too slow, so the optimiser runs on a pilot sample and a few full passes correct its
risk and gradient (Shamir, Srebro and Zhang's approximate Newton method, 2014).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

# Applies a function to feature matrices covering all unlabelled rows and sums its integer outputs.
SumAggregator = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]

PASSES = 3
PILOT_STEPS, PILOT_RATE = 400, 0.1
CORRECTED_STEPS, CORRECTED_RATE = 100, 0.02
# Fewer positives need stronger decay, as more good rows fall outside their range by chance.
WEIGHT_DECAY, WEIGHT_DECAY_PER_EXAMPLE = 1e-3, 2.0
# Proximal penalty: a correction is only valid near the weights at which it was computed.
REGULARISATION_STRENGTH = 1e-2

# A feature contributes only beyond this many multiples of `spread` from the positives' median.
INLIER_RANGE_SCALES = 2.0
MIN_SCALE = 0.01

# Clip the prior away from 0 and 1 so there is always a training signal for negatives.
PRIOR_RANGE = (0.01, 0.99)
PRIOR_THRESHOLDS = 200

# Sums use fixed-point arithmetic at this resolution, making them independent of row order.
_UNIT = 2.0**-20


@dataclass(frozen=True)
class PUModel:
    """A logistic model on each feature's distance above or below the positives' inlier range."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return a score from 0 to 1 per row; higher means more likely to be positive."""
        return _sigmoid(
            _rowwise_dot(
                _transform_features(features, self.centre, self.spread), self.weights
            )
        )


def fit(
    positives: np.ndarray,
    pilot: np.ndarray,
    aggregate: SumAggregator,
    prior: float | None = None,
) -> PUModel:
    """Fit a model to `positives` and the unlabelled rows that `aggregate` sums over.

    `prior` is estimated unless given. `pilot` is a sample of the unlabelled rows, and both matrices
    must be in random order. If either has fewer than two examples, the model gives every input the
    same score: the prior if given, otherwise the upper bound of `PRIOR_RANGE`.
    """
    n_features = positives.shape[1]
    if min(len(positives), len(pilot)) < 2:
        prior = float(np.clip(1.0 if prior is None else prior, *PRIOR_RANGE))
        weights = np.append(np.zeros(2 * n_features), np.log(prior / (1 - prior)))
        return PUModel(np.zeros(n_features), np.ones(n_features), weights, prior)
    low, centre, high = np.quantile(positives, [0.16, 0.5, 0.84], axis=0)
    spread = np.maximum((high - low) / 2, MIN_SCALE)
    transform = partial(_transform_features, centre=centre, spread=spread)
    positives = transform(positives)
    pilot = transform(pilot)

    def compute_global_mean(row_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def sum_fixed_point(features: np.ndarray) -> np.ndarray:
            quantised = np.rint(row_fn(transform(features)) / _UNIT).astype(np.int64)
            return np.append(quantised.sum(axis=0), len(features))

        sums = aggregate(sum_fixed_point)
        return sums[:-1] * _UNIT / sums[-1]

    prior = (
        _estimate_prior(positives, pilot, compute_global_mean)
        if prior is None
        else prior
    )
    weights = _minimise_risk(positives, pilot, prior)
    for _ in range(PASSES):
        global_loss = compute_global_mean(partial(_losses, weights=weights))
        weights = _minimise_risk(positives, pilot, prior, (weights, global_loss))
    return PUModel(centre, spread, weights, prior)


def _estimate_prior(
    positives: np.ndarray, pilot: np.ndarray, compute_global_mean: Callable
) -> float:
    """Estimate the class prior by best-bin estimation (Garg et al., 2021).

    Positives are scored out of fold. Above a threshold that only positives reach, the fraction of
    unlabelled rows is `prior` times the fraction of positives. The threshold that minimises the
    upper confidence bound on that ratio is used.
    """
    folds = slice(0, None, 2), slice(1, None, 2)
    models = [
        _minimise_risk(positives[fold], pilot[fold], 0.5) for fold in reversed(folds)
    ]
    models = [np.append(weights[:-1], 0) for weights in models]
    oof_scores = np.concatenate(
        [_rowwise_dot(positives[fold], w) for fold, w in zip(folds, models)]
    )
    thresholds = np.quantile(
        oof_scores, np.linspace(0, 1, PRIOR_THRESHOLDS), method="lower"
    )

    def apply_thresholds(inputs: np.ndarray) -> np.ndarray:
        return np.mean(
            [_rowwise_dot(inputs, w)[:, None] >= thresholds for w in models], axis=0
        )

    positive_frac = (oof_scores[:, None] >= thresholds).mean(axis=0)
    unlabelled_frac = compute_global_mean(apply_thresholds)
    confidence_margin = 2 * np.sqrt(np.log(40) / (2 * len(oof_scores)))
    best_bin = np.argmin((unlabelled_frac + confidence_margin) / positive_frac)
    return float(
        np.clip(unlabelled_frac[best_bin] / positive_frac[best_bin], *PRIOR_RANGE)
    )


def _minimise_risk(
    positives: np.ndarray,
    pilot: np.ndarray,
    prior: float,
    warm_start: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Minimise the non-negative risk with Adam, using the sigmoid loss to tolerate label noise.

    `warm_start` holds the initial weights and the mean of `_losses` at those weights over all
    unlabelled rows. All weights except the bias are constrained to be non-positive, so deviating
    from the positives never increases a score.
    """
    init_weights, momentum, second_moment = np.zeros((3, positives.shape[1]))
    steps = PILOT_STEPS
    lr = PILOT_RATE
    prox_strength = 0.0
    correction = np.zeros(1 + len(init_weights))
    if warm_start:
        steps = CORRECTED_STEPS
        lr = CORRECTED_RATE
        prox_strength = REGULARISATION_STRENGTH
        init_weights = warm_start[0]
        correction = warm_start[1] - _mean_loss(pilot, init_weights)
    weights = init_weights.copy()
    decay = WEIGHT_DECAY + WEIGHT_DECAY_PER_EXAMPLE / len(positives)
    for step in range(1, steps + 1):
        positive_term = prior * _mean_loss(positives, weights)
        negative_risk = _mean_loss(pilot, weights) + correction - positive_term
        if negative_risk[0] + correction[1:] @ (weights - init_weights) >= 0:
            gradient = negative_risk[1:] - positive_term[1:]
        else:
            gradient = -negative_risk[1:]
        gradient += prox_strength * (weights - init_weights) + decay * np.append(
            weights[:-1], 0
        )
        momentum += 0.1 * (gradient - momentum)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = (
            lr * (1 - step / steps) / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= step_size * momentum / (1 - 0.9**step)
        weights[:-1] = np.minimum(weights[:-1], 0)
    return weights


def _losses(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's sigmoid loss against the negative label, followed by its gradient."""
    scores = _sigmoid(_rowwise_dot(inputs, weights))[:, None]
    return np.hstack([scores, scores * (1 - scores) * inputs])


def _mean_loss(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the mean of `_losses` without allocating the per-row matrix."""
    scores = _sigmoid(inputs @ weights)
    return np.append(scores.sum(), (scores * (1 - scores)) @ inputs) / len(inputs)


def _transform_features(
    features: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    z_scores = (features - centre) / spread
    excess = np.maximum(np.hstack([z_scores, -z_scores]) - INLIER_RANGE_SCALES, 0)
    return np.column_stack([np.log1p(excess), np.ones(len(features))])


def _rowwise_dot(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute `inputs @ weights` with rounding that is independent of other rows in the batch."""
    return (inputs * weights).sum(axis=1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
