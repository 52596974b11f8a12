"""A logistic classifier chain (Read, Pfahringer, Holmes and Frank, 2011), fitted on an in-memory sample.

Each model takes a text's features and the probabilities predicted by the preceding models. Training uses
out-of-fold predictions, so later models learn how reliable those probabilities are on unseen text.
"""

import logging
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

logger = logging.getLogger(__name__)

_L2_PENALTY = 0.1
_SIGNIFICANCE_THRESHOLD = 4.5
_MAX_ITERATIONS = 100


class Presence(NamedTuple):
    """A sparse binary matrix of texts by ``width`` features in coordinate format, plus dense ``extras`` columns."""

    rows: np.ndarray
    columns: np.ndarray
    width: int
    extras: np.ndarray

    def where(self, row_mask: np.ndarray) -> "Presence":
        entry_mask = row_mask[self.rows]
        return Presence(
            (row_mask.cumsum() - 1)[self.rows[entry_mask]],
            self.columns[entry_mask],
            self.width,
            self.extras[row_mask],
        )

    def with_extra(self, values: np.ndarray) -> "Presence":
        return self._replace(extras=np.column_stack([self.extras, values]))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.rows, weights[self.columns], len(self.extras))
            + self.extras @ weights[self.width :]
        )

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        feature_sums = np.bincount(self.columns, row_weights[self.rows], self.width)
        return np.concatenate([feature_sums, row_weights @ self.extras])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex ``objective``, which returns its value and gradient, by L-BFGS with backtracking."""
    (loss, gradient), history = objective(params), deque(maxlen=8)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        if -(gradient @ direction) <= 1e-5 * loss:
            break
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    else:
        logger.warning(
            "a linear model was still improving after %d steps", _MAX_ITERATIONS
        )
    return params


def _compute_log_count_ratios(features: Presence, labels: np.ndarray) -> np.ndarray:
    """Return each feature's positive-to-negative log-count ratio, or 0 unless it is significantly positive."""
    positives = features.weighted_sum(labels)[: features.width]
    totals = np.bincount(features.columns, minlength=features.width)
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    is_significant = positives - totals * base_rate > _SIGNIFICANCE_THRESHOLD * np.sqrt(
        totals * base_rate * (1 - base_rate)
    )
    return is_significant * np.log(
        (positives / base_rate + 1) / ((totals - positives) / (1 - base_rate) + 1)
    )


def fit_logistic(features: Presence, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression and return the sparse and dense feature weights. Sparse features are scaled by their
    log-count ratios (Wang and Manning, 2012), so the most informative ones are regularized least.
    """
    scale = np.concatenate(
        [
            _compute_log_count_ratios(features, labels),
            np.full(features.extras.shape[1], 5.0),
        ]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margin = features.times(scale * params)
        loss = (
            np.logaddexp(0, margin).sum()
            - margin @ labels
            + _L2_PENALTY * (params @ params) / 2
        )
        return (
            loss,
            scale * features.weighted_sum(_sigmoid(margin) - labels)
            + _L2_PENALTY * params,
        )

    return scale * _minimize_lbfgs(objective, np.zeros(len(scale)))


def _predict(features: Presence, weights: np.ndarray | None) -> np.ndarray:
    return (
        np.zeros(len(features.extras))
        if weights is None
        else _sigmoid(features.times(weights))
    )


def fit_chain(
    features: Presence, labels: np.ndarray, folds: np.ndarray
) -> tuple[list[np.ndarray | None], np.ndarray]:
    """Fit one model per column of ``labels`` (NaN if unlabelled); return the models and out-of-fold probabilities.

    A category with no positive examples gets no model and a probability of 0.
    """

    def fit(targets: np.ndarray, train_mask: np.ndarray) -> np.ndarray | None:
        return (
            fit_logistic(features.where(train_mask), targets[train_mask])
            if targets[train_mask].any()
            else None
        )

    models = []
    for targets in labels.T:
        is_labelled = ~np.isnan(targets)
        oof_probabilities = np.zeros(len(targets))
        models.append(fit(targets, is_labelled))
        for held_out in (folds == fold for fold in np.unique(folds)):
            oof_probabilities[held_out] = _predict(
                features.where(held_out), fit(targets, is_labelled & ~held_out)
            )
        features = features.with_extra(oof_probabilities)
    return models, features.extras[:, -len(models) :]


def find_best_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold, at most 0.5, with the fewest classification errors, taking the median on ties."""
    thresholds = np.geomspace(0.01, 0.5, 25)
    errors = np.nansum(np.abs((probabilities >= thresholds[:, None]) - labels), axis=1)
    return float(np.quantile(thresholds[errors == errors.min()], 0.5, method="higher"))


def predict_chain(features: Presence, models: list[np.ndarray | None]) -> np.ndarray:
    """Predict the probability of each category for each text."""
    for weights in models:
        features = features.with_extra(_predict(features, weights))
    return features.extras[:, -len(models) :]
