"""A second-order factorisation machine with a logistic link (Rendle, 2010).

Each pair of features interacts through the inner product of their latent factors. The sum of all
pairwise interactions is half the difference between the squared sum and the sum of squares, so it
can be computed in time linear in the number of non-zero features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.05
_REGULARISATION = 1e-4

# Training stops when an epoch improves the mean log loss by less than this.
_TOLERANCE = 2e-4


class SparseRows(NamedTuple):
    """A sparse matrix of `count` examples in coordinate (COO) format, with no duplicate entries."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row, given one term per non-zero entry."""
        return np.bincount(self.rows, terms, self.count)


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one parameter column per feature: its linear weight, then its latent factors."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[tuple[SparseRows, np.ndarray]], features: int, rank: int
    ) -> "FactorisationMachine":
        """Train on batches of examples and 0/1 labels, minimising the log loss with AdaGrad.

        With no training data, the model always predicts a probability of 0.5.
        """
        model = cls(np.zeros((1 + rank, features)))
        if not batches:
            return model
        model.parameters[1:] = np.random.default_rng(0).normal(
            0, 0.01, (rank, features)
        )
        grad_sq_sum = np.full_like(model.parameters, 1e-3)
        previous_loss = np.inf
        while True:
            loss = np.mean([model._step(*batch, grad_sq_sum) for batch in batches])
            if not loss < previous_loss - _TOLERANCE:
                return model
            previous_loss = loss

    def margins(self, examples: SparseRows) -> np.ndarray:
        """Return the log odds of the positive class."""
        return self._forward(examples)[0]

    def probabilities(self, examples: SparseRows) -> np.ndarray:
        """Return the probability of the positive class."""
        return _sigmoid(self.margins(examples))

    def _forward(self, examples: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        weights = self.parameters[0]
        factors = self.parameters[1:]
        _, _, features, values = examples
        factor_sums = np.array(
            [examples.row_sums(factor[features] * values) for factor in factors]
        )
        squares = np.square(factors).sum(0)[features] * values
        unary_terms = examples.row_sums((weights[features] - squares / 2) * values)
        return unary_terms + np.square(factor_sums).sum(0) / 2, factor_sums

    def _step(
        self, examples: SparseRows, labels: np.ndarray, grad_sq_sum: np.ndarray
    ) -> float:
        """Apply one AdaGrad update and return the batch loss before the update."""
        margins, factor_sums = self._forward(examples)
        errors = (_sigmoid(margins) - labels) / examples.count
        grad_terms = errors[examples.rows] * examples.values

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(examples.features, terms, self.parameters.shape[1])

        gradient = _REGULARISATION * self.parameters
        gradient[0] += sum_by_feature(grad_terms)
        gradient[1:] += [
            sum_by_feature(grad_terms * total[examples.rows]) for total in factor_sums
        ]
        gradient[1:] -= self.parameters[1:] * sum_by_feature(
            grad_terms * examples.values
        )
        grad_sq_sum += np.square(gradient)
        self.parameters[:] -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        return float(np.mean(np.logaddexp(0, margins) - labels * margins))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
