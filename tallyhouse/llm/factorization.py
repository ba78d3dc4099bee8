"""A factorization machine (Rendle, 2010) for binary classification with binary features.

Each feature has a linear weight and a short vector of latent factors. Every pair of active features adds the dot
product of their factors to the score. This captures interactions that a linear model cannot, such as two terms that
are predictive only when they occur together.
"""

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 1_500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model with one entry in `weights` and one row in `factors` per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of binary features. Pairwise terms take linear time."""
        factor_sums = features @ self.factors
        linear_terms = features @ (self.weights - (self.factors**2).sum(axis=1) / 2)
        return (
            1
            + np.tanh((self.bias + linear_terms + (factor_sums**2).sum(axis=1) / 2) / 2)
        ) / 2

    @classmethod
    def fit(
        cls,
        packed_features: np.ndarray,
        labels: np.ndarray,
        weight_scales: np.ndarray,
        factor_scales: np.ndarray,
        rank: int,
    ) -> "FactorizationMachine":
        """Minimise the logistic loss with Adam, under Gaussian priors. Training is deterministic.

        Args:
            packed_features: One row of binary features per example, packed with `numpy.packbits`.
            weight_scales: The prior standard deviation of each feature's weight.
            factor_scales: The prior standard deviation of each feature's `rank` factors.
        """
        rng = np.random.default_rng(0)
        num_features = len(weight_scales)
        # Row 0 holds the bias and column 0 the weights. Parameters are learnt in units of their prior scale.
        scales = np.zeros((num_features + 1, rank + 1), np.float32)
        scales[0, 0], scales[1:, 0], scales[1:, 1:] = (
            4.0,
            weight_scales,
            factor_scales[:, None],
        )
        params = rng.normal(0, 0.1, scales.shape).astype(np.float32)
        params[:, 0] = 0
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)

        def build_model(values: np.ndarray) -> "FactorizationMachine":
            return cls(float(values[0, 0]), values[1:, 0], values[1:, 1:])

        for step in range(1, _TRAINING_STEPS + 1):
            batch = rng.choice(
                len(labels), min(len(labels), _BATCH_SIZE), replace=False
            )
            features = np.unpackbits(
                packed_features[batch], axis=1, count=num_features
            ).astype(np.float32)
            model = build_model(params * scales)
            errors = (
                (model.probabilities(features) - labels[batch]) / len(batch)
            ).astype(np.float32)
            gradient = np.zeros_like(params)
            gradient[0, 0], gradient[1:, 0] = errors.sum(), errors @ features
            weighted_sums = errors[:, None] * (features @ model.factors)
            gradient[1:, 1:] = (
                features.T @ weighted_sums - gradient[1:, :1] * model.factors
            )
            gradient = gradient * scales + params / len(labels)

            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            params -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        return build_model((params * scales).astype(np.float64))
