"""Regression metrics for evaluating models on held-out data."""

from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass

import numpy as np

from storeloss.operators.scaling import CONSTANT_TOLERANCE

Loss = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Metric:
    """An evaluation metric based on a per-row ``loss`` that can be averaged across tasks.

    ``score`` computes the reported value from the mean loss and the variance of the actual values.
    """

    loss: Loss
    score: Callable[[float, float], float] = lambda mean_loss, variance: mean_loss
    higher_is_better: bool = False

    def best(self, scores: Mapping[Hashable, float | None]) -> Hashable:
        """Return the first key with the best score. Missing scores rank last."""
        sign = 1 if self.higher_is_better else -1
        return max(
            scores,
            key=lambda key: -np.inf if scores[key] is None else sign * scores[key],
        )


def _squared_error(predicted: np.ndarray, actual: np.ndarray) -> np.ndarray:
    return np.square(predicted - actual)


def _r_squared(mean_loss: float, variance: float) -> float:
    return 1 - mean_loss / variance if variance >= CONSTANT_TOLERANCE**2 else 0.0


MAE = Metric(lambda predicted, actual: np.abs(predicted - actual))
RMSE = Metric(_squared_error, lambda mean_loss, variance: mean_loss**0.5)
# Defined as 0 when the actual values are constant.
R_SQUARED = Metric(_squared_error, _r_squared, higher_is_better=True)
