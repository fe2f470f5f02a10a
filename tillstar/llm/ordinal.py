"""Cumulative-link ordinal regression on sparse binary features (McCullagh, JRSS B 1980).

``P(grade <= k) = sigmoid(thresholds[k] - weights . features)``: the thresholds are ordered and
share one weight vector. Weights are non-negative and have an elastic-net penalty; most are zero.
"""

from typing import NamedTuple

import numpy as np

from tillstar.llm.arrays import offsets_to_parent_indices
from tillstar.llm.batches import portions

ROUNDS = 12
STEPS_PER_ROUND = 40
INITIAL_ACTIVE_FEATURES = 8
# Strength of the L2 penalty term, which spreads weight across co-occurring features.
RIDGE = 0.2


class OrdinalFit(NamedTuple):
    """Fitted parameters: one weight per feature and one threshold per pair of adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _cumulative_probabilities(
    latent: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``P(grade < k)`` and ``P(grade <= k)`` for each row's observed grade ``k``."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return sigmoid(bounds[grades] - latent), sigmoid(bounds[grades + 1] - latent)


def _threshold_step(
    latent: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Compute a damped Newton step for the thresholds, clipped to preserve their order."""
    cdf_lower, cdf_upper = _cumulative_probabilities(latent, grades, thresholds)
    gaps = np.diff(thresholds, prepend=-np.inf, append=np.inf)
    gap_gradient = (np.exp(-gaps) / -np.expm1(-gaps))[grades]
    gap_curvature = 2 * gap_gradient * (1 + gap_gradient)
    gradient = (
        np.bincount(grades, cdf_upper - 1 - gap_gradient)[:-1]
        + np.bincount(grades, cdf_lower + gap_gradient)[1:]
    )
    curvature = np.bincount(grades, cdf_upper * (1 - cdf_upper) + gap_curvature)[:-1]
    curvature += np.bincount(grades, cdf_lower * (1 - cdf_lower) + gap_curvature)[1:]
    max_step = np.minimum(gaps / 3, 1)
    return np.clip(-gradient / (curvature + 1e-9), -max_step[:-1], max_step[1:])


def _refine_fit(
    rows: np.ndarray,
    columns: np.ndarray,
    grades: np.ndarray,
    fit: OrdinalFit,
    penalties: np.ndarray,
) -> tuple[OrdinalFit, np.ndarray]:
    """Refine a fit on the given non-zero entries and return it with the per-row loss gradients."""
    weights, thresholds = fit
    max_step = np.full(len(weights), 0.5)
    step = np.zeros(len(weights))
    for _ in range(STEPS_PER_ROUND):
        latent = np.bincount(rows, weights[columns], len(grades))
        thresholds = thresholds + _threshold_step(latent, grades, thresholds)
        cdf_lower, cdf_upper = _cumulative_probabilities(latent, grades, thresholds)
        row_gradients = 1 - cdf_lower - cdf_upper
        penalty_gradient = penalties * (1 + RIDGE * weights)
        gradient = (
            np.bincount(columns, row_gradients[rows], len(weights)) + penalty_gradient
        )
        # Weights are updated simultaneously, so each takes only its share of a row's Newton step.
        n_free_weights = np.bincount(
            rows, ((weights > 0) | (gradient < 0))[columns], len(grades)
        )
        row_curvatures = n_free_weights * (
            cdf_lower * (1 - cdf_lower) + cdf_upper * (1 - cdf_upper)
        )
        curvature = np.bincount(columns, row_curvatures[rows], len(weights))
        # Newton steps overshoot where the loss is nearly flat, so halve the limit on a sign flip.
        max_step = np.where(
            gradient * step < 0, max_step / 2, np.minimum(1.2 * max_step, 0.5)
        )
        step = np.clip(gradient / (curvature + 1e-9), -max_step, max_step)
        weights = np.maximum(weights - step, 0)
    return OrdinalFit(weights, thresholds), row_gradients


def fit_ordinal(
    features: np.ndarray, offsets: np.ndarray, grades: np.ndarray, penalties: np.ndarray
) -> OrdinalFit:
    """Minimise the penalised negative log-likelihood.

    Each round adds the features that would reduce the loss fastest to the active set, then refits
    that set. The limit on new features doubles every round.

    Args:
        features, offsets: Each row's feature indices, as a ragged array.
        grades: Each row's zero-based grade. Every grade up to the highest must occur.
        penalties: The L1 penalty coefficient of each feature.
    """
    empirical_cdf = np.cumsum(np.bincount(grades))[:-1] / max(len(grades), 1)
    weights = np.zeros(len(penalties))
    thresholds = np.log(empirical_cdf / (1 - empirical_cdf))
    row_gradients = 1 - sum(
        _cumulative_probabilities(np.zeros(len(grades)), grades, thresholds)
    )
    for round_index in range(ROUNDS if len(thresholds) else 0):
        gradient = np.zeros(len(penalties))
        for start, end in portions(np.diff(offsets)):
            entry_gradients = np.repeat(
                row_gradients[start:end], np.diff(offsets[start : end + 1])
            )
            np.add.at(
                gradient, features[offsets[start] : offsets[end]], entry_gradients
            )
        candidates = np.flatnonzero((weights == 0) & (-gradient > penalties))
        ranked_candidates = candidates[
            np.argsort(gradient[candidates] / penalties[candidates], kind="stable")
        ]
        is_active = weights > 0
        is_active[ranked_candidates[: INITIAL_ACTIVE_FEATURES << round_index]] = True

        active_entries = np.flatnonzero(is_active[features])
        rows = offsets_to_parent_indices(np.searchsorted(active_entries, offsets))
        columns = (np.cumsum(is_active) - 1)[features[active_entries]]
        initial_fit = OrdinalFit(weights[is_active], thresholds)
        fit, row_gradients = _refine_fit(
            rows, columns, grades, initial_fit, penalties[is_active]
        )
        weights[is_active], thresholds = fit
    return OrdinalFit(weights, thresholds)
