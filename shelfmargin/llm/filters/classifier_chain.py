"""A classifier chain of sparse logistic regression models over a document's terms.

Each model takes the term features and the predicted probabilities of the preceding categories
(Read et al., "Classifier Chains for Multi-label Classification", 2011). Training uses out-of-fold
probabilities, so later models weight earlier ones by their performance on unseen documents.

Weights are constrained to be non-negative, so benign words cannot offset abusive content.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_ITERATIONS = 120


class SparseFeatures(NamedTuple):
    """A sparse COO matrix: term ``columns[i]`` has value ``values[i]`` in document ``rows[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


class CategoryModel(NamedTuple):
    """The logistic regression model for one category."""

    bias: float
    earlier_weights: np.ndarray
    term_weights: np.ndarray

    def probabilities(
        self, features: SparseFeatures, previous_probs: np.ndarray
    ) -> np.ndarray:
        logits = (
            self.bias
            + previous_probs @ self.earlier_weights
            + features.times(self.term_weights)
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Chain:
    """A classifier chain. ``links`` holds one model per category, in prediction order."""

    links: tuple[CategoryModel, ...]

    @classmethod
    def fit(
        cls, features: SparseFeatures, labels: np.ndarray, folds: int, penalty: float
    ) -> "Chain":
        """Fit the chain. ``labels`` has one column per category, with 0, 1 or NaN (unlabeled)."""
        fold_ids = np.arange(len(labels)) % folds
        out_of_fold_probs = np.zeros(labels.shape)
        models = []
        for index, label in enumerate(labels.T):
            previous_probs = out_of_fold_probs[:, :index].copy()
            is_labeled = ~np.isnan(label)
            models.append(
                _fit_category_model(
                    features, previous_probs, label, is_labeled, penalty
                )
            )
            has_next_model = index + 1 < labels.shape[1]
            for fold in range(folds if has_next_model else 0):
                held_out = fold_ids == fold
                fold_model = _fit_category_model(
                    features, previous_probs, label, is_labeled & ~held_out, penalty
                )
                out_of_fold_probs[held_out, index] = fold_model.probabilities(
                    features, previous_probs
                )[held_out]
        return cls(tuple(models))

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Predict probabilities, with one row per document and one column per category."""
        probs = np.zeros((features.shape[0], len(self.links)))
        for index, model in enumerate(self.links):
            probs[:, index] = model.probabilities(features, probs[:, :index])
        return probs


def _fit_category_model(
    features: SparseFeatures,
    previous_probs: np.ndarray,
    label: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> CategoryModel:
    """Minimize log loss with an elastic-net penalty using resilient propagation (Rprop).

    Rprop adapts a separate step size for each weight, so rare terms learn as fast as common ones.
    """
    term_offset = 1 + previous_probs.shape[1]
    weights = np.zeros(term_offset + features.shape[1])
    if not label[train_mask].any():
        return CategoryModel(-np.inf, weights[1:term_offset], weights[term_offset:])
    step_sizes = np.full_like(weights, 0.1)
    previous_direction = np.zeros_like(weights)
    for _ in range(_NUM_ITERATIONS):
        model = CategoryModel(weights[0], weights[1:term_offset], weights[term_offset:])
        errors = np.where(
            train_mask, model.probabilities(features, previous_probs) - label, 0
        )
        gradient = np.concatenate(
            [[errors.sum()], errors @ previous_probs, features.transposed_times(errors)]
        )
        gradient[1:] += penalty * (1 + 0.1 * weights[1:])
        direction = -np.sign(gradient)
        direction[1:][(weights[1:] == 0) & (direction[1:] < 0)] = 0
        sign_agreement = direction * previous_direction
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1,
        )
        previous_direction = np.where(sign_agreement < 0, 0, direction)
        weights = weights + step_sizes * previous_direction
        weights[1:] = np.maximum(weights[1:], 0)
    return CategoryModel(weights[0], weights[1:term_offset], weights[term_offset:])
