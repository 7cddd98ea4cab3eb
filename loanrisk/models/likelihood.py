"""Maximum likelihood estimation for multinomial regression, using Newton's method with distributed aggregation.

Loan amount features are nearly collinear, unexpected classes are rare, and a single mistyped value can dominate the
scale of a column. Each of these slows or stalls first-order optimizers. Newton's method is scale-invariant and needs
about ten passes over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Optimization stops when another step would reduce the mean loss by less than the tolerance.
MAX_ITERATIONS = 100
TOLERANCE = 1e-6

_STEP_LENGTHS = 0.5 ** np.arange(0.5, 30, 0.5)
_ROUNDING_TOLERANCE = 1e-13
_ROWS_PER_BATCH = 2048

# A value is an outlier if it exceeds its feature's geometric mean by this factor.
_OUTLIER_THRESHOLD = 1000

BatchAggregator = Callable[[np.ndarray, np.ndarray], np.ndarray]


def fit_max_likelihood(
    rows: DataFrame,
    n_rows: int,
    n_classes: int,
    n_features: int,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[np.ndarray, bool]:
    """Fit on ``label`` and ``features``, returning the weights of each class after the first and a convergence flag.

    A single outlier can keep its feature's weights near zero for many iterations with negligible improvement, even if
    larger weights would fit its row better. Before declaring convergence, the solver therefore tries perturbations
    that saturate the prediction for such a row, and resumes from any that does not increase the loss.
    """
    abs_features = [
        F.abs(F.col("features")[feature_idx]) for feature_idx in range(n_features)
    ]
    feature_stats = rows.agg(
        *map(F.max, abs_features), *(F.avg(F.log1p(value)) for value in abs_features)
    ).first()
    max_abs, mean_logs = np.reshape(feature_stats, (2, n_features))
    # Scale features so that squaring neither overflows the largest values nor underflows typical ones.
    scales = np.sqrt(np.maximum(max_abs, 1.0))
    compute_mean = partial(_mean_over_rows, rows, n_rows, scales)

    weights = _compute_initial_weights(
        compute_mean(partial(_compute_moments, n_classes)),
        n_rows,
        n_classes,
        n_features,
    )
    outlier_steps = list(
        _generate_outlier_steps(np.log1p(max_abs) - mean_logs, scales, n_classes)
    )
    loss_and_derivatives = compute_mean(partial(_compute_loss_and_derivatives, weights))
    for _ in range(max_iterations):
        loss, step, expected_decrease = _newton_step(
            loss_and_derivatives, weights.shape
        )
        if expected_decrease > TOLERANCE:
            loss_and_derivatives = compute_mean(
                partial(_compute_loss_and_derivatives, weights + step)
            )
            if loss_and_derivatives[0] < loss:
                weights = weights + step
                continue
            candidates = [weights + delta for delta in _generate_candidate_steps(step)]
            losses = compute_mean(partial(_compute_losses, candidates))
            if not losses.min() < loss:
                break
            weights = candidates[losses.argmin()]
        else:
            *losses, loss_after_step = compute_mean(
                partial(
                    _compute_losses,
                    [weights + delta for delta in [*outlier_steps, step]],
                )
            )
            if not min(losses, default=np.inf) <= loss + _ROUNDING_TOLERANCE:
                return (
                    weights + step if loss_after_step < loss else weights
                ) / scales, True
            weights = weights + outlier_steps.pop(np.argmin(losses))
        loss_and_derivatives = compute_mean(
            partial(_compute_loss_and_derivatives, weights)
        )
    return weights / scales, False


def _generate_outlier_steps(
    log_ratios: np.ndarray, scales: np.ndarray, n_classes: int
) -> Iterator[np.ndarray]:
    """Yield weight updates that push one class's probability to 0 or 1 for an outlier row, barely affecting others."""
    for feature_idx in np.flatnonzero(log_ratios > np.log(_OUTLIER_THRESHOLD)):
        for class_idx, sign in product(range(n_classes), (1, -1)):
            delta = np.zeros((n_classes, len(scales)))
            delta[class_idx, feature_idx] = (
                sign * 3 * log_ratios[feature_idx] / scales[feature_idx]
            )
            yield delta[1:] - delta[0]


def _generate_candidate_steps(step: np.ndarray) -> list[np.ndarray]:
    """Return backtracking steps and single-class steps, since an outlier may block progress for only one class."""
    return [
        *(step_size * step for step_size in _STEP_LENGTHS),
        *(step * class_mask[:, None] for class_mask in np.eye(len(step))),
    ]


def _compute_initial_weights(
    moments: np.ndarray, n_rows: int, n_classes: int, n_features: int
) -> np.ndarray:
    """Compute the weights that best approximate the class priors for every row without an intercept.

    Starting from zero, each Newton step lowers a rare class's log odds by only about one and costs a full pass.
    """
    priors, means, second_moments = np.split(
        moments, [n_classes, n_classes + n_features]
    )
    log_priors = np.log(priors + 0.5 / n_rows)
    return np.outer(
        log_priors[1:] - log_priors[0], _solve_symmetric(second_moments, means)
    )


def _newton_step(
    loss_and_derivatives: np.ndarray, shape: tuple[int, ...]
) -> tuple[float, np.ndarray, float]:
    """Return the current loss, the Newton step and the loss decrease predicted by the quadratic approximation."""
    (loss,), gradient, hessian = np.split(loss_and_derivatives, [1, 1 + np.prod(shape)])
    step = -_solve_symmetric(hessian, gradient)
    return loss, step.reshape(shape), -gradient @ step / 2


def _solve_symmetric(flat_matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a flattened symmetric linear system that may be singular or badly scaled."""
    matrix = flat_matrix.reshape(len(rhs), -1)
    scales = np.sqrt(np.where(matrix.diagonal() > 0, matrix.diagonal(), 1))
    return (
        np.linalg.lstsq(
            matrix / scales / scales[:, None], rhs / scales, rcond=_ROUNDING_TOLERANCE
        )[0]
        / scales
    )


def _mean_over_rows(
    rows: DataFrame, n_rows: int, scales: np.ndarray, summands: BatchAggregator
) -> np.ndarray:
    """Compute an element-wise mean over rows by summing the ``summands`` vectors within and then across partitions."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        total = sum(
            summands(
                chunk["features"].flatten().to_numpy().reshape(len(chunk), -1) / scales,
                chunk["label"].to_numpy(),
            )
            for chunk in chunks
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"position": np.arange(len(total)), "share": total / n_rows}
            )

    means_df = (
        rows.mapInArrow(aggregate_partition, "position long, share double")
        .groupBy("position")
        .agg(F.sum("share"))
    )
    return np.array([mean for _, mean in sorted(means_df.collect())])


def _compute_moments(
    n_classes: int, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the class counts, feature sums and Gram matrix as one flat vector."""
    counts = np.bincount(labels, minlength=n_classes)
    return np.concatenate(
        [counts, features.sum(axis=0), (features.T @ features).ravel()]
    )


def _compute_log_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return log probabilities with one row per class and one column per loan."""
    margins = np.vstack([np.zeros(len(features)), weights @ features.T])
    margins -= margins.max(axis=0)
    return margins - np.log(np.exp(margins).sum(axis=0))


def _compute_losses(
    candidates: list[np.ndarray], features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    label_indices = labels, np.arange(len(labels))
    return np.array(
        [
            -_compute_log_probabilities(weights, features)[label_indices].sum()
            for weights in candidates
        ]
    )


def _compute_loss_and_derivatives(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the loss, gradient and Hessian as one flat vector."""
    log_probs = _compute_log_probabilities(weights, features)
    n_features = features.shape[1]
    probs = np.exp(log_probs[1:])
    gradient = (probs - (labels == np.arange(1, len(log_probs))[:, None])) @ features
    weighted_features = (probs[:, None] * features.T).reshape(weights.size, -1)
    hessian = -(weighted_features @ weighted_features.T)
    for class_idx, log_prob in enumerate(log_probs[1:]):
        block = slice(class_idx * n_features, (class_idx + 1) * n_features)
        hessian[block, block] = (
            weighted_features[block] * -np.expm1(log_prob)
        ) @ features
    loss = -log_probs[labels, np.arange(len(labels))].sum()
    return np.concatenate([[loss], gradient.ravel(), hessian.ravel()])
