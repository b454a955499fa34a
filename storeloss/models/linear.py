"""Linear models fitted from the moments (sufficient statistics) of the training data.

A single pass over the data yields a scatter matrix per segment and fold. Every combination of
penalty, fold and segment is then solved from those matrices without rescanning the data.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from storeloss.models.training import Fit, Learner, TrainingSet
from storeloss.operators.moments import Moments
from storeloss.operators.scaling import CONSTANT_TOLERANCE

_MAX_SWEEPS = 2_000_000
_CONVERGENCE_TOLERANCE = 1e-13


@dataclass(frozen=True, eq=False)
class LinearModel:
    intercept: float
    coefficients: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        return features @ self.coefficients + self.intercept


class LinearLearner(Learner):
    """Base class for regularised least squares. The intercept is not penalised."""

    fits_at_once = 100_000

    @classmethod
    def fit_all(cls, data: TrainingSet, fits: Sequence[Fit]) -> dict[Fit, LinearModel]:
        return {fit: fit.learner.solve(data.moments(fit)) for fit in fits}

    def solve(self, moments: Moments) -> LinearModel:
        """Fit a model from feature and target moments, with the target in the last position."""
        scatter = moments.scatter
        coefficients = self._coefficients(
            scatter[:-1, :-1], scatter[:-1, -1], moments.count
        )
        return LinearModel(
            float(moments.mean[-1] - moments.mean[:-1] @ coefficients), coefficients
        )

    @abstractmethod
    def _coefficients(self, xtx: np.ndarray, xty: np.ndarray, count: int) -> np.ndarray:
        """Solve for the coefficients from the centred cross-products ``X'X`` and ``X'y``."""


@dataclass(frozen=True)
class Mean(LinearLearner):
    """Baseline that always predicts the training mean."""

    def _coefficients(self, xtx, xty, count):
        return np.zeros(len(xty))


@dataclass(frozen=True)
class Ridge(LinearLearner):
    """Minimises the sum of squared errors plus ``alpha`` times the sum of squared coefficients."""

    alpha: float = 1.0

    def _coefficients(self, xtx, xty, count):
        penalised_xtx = xtx + self.alpha * np.eye(len(xtx))
        return np.linalg.lstsq(penalised_xtx, xty)[0]


@dataclass(frozen=True)
class Lasso(LinearLearner):
    """Minimises half the mean squared error plus ``alpha`` times the sum of absolute coefficients.

    Solved by coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010).
    """

    alpha: float = 1.0

    def _coefficients(self, xtx, xty, count):
        covariance = xtx / count
        residual_cov = xty / count
        variances = np.diag(covariance)
        nonconstant_indices = np.flatnonzero(variances >= CONSTANT_TOLERANCE**2)
        coefficients = np.zeros(len(variances))
        for _ in range(_MAX_SWEEPS):
            previous = coefficients.copy()
            for j in nonconstant_indices:
                rho = residual_cov[j] + variances[j] * coefficients[j]
                coefficients[j] = (
                    np.sign(rho) * max(abs(rho) - self.alpha, 0.0) / variances[j]
                )
                residual_cov -= covariance[j] * (coefficients[j] - previous[j])
            update_norm, coef_norm = np.abs(
                [coefficients - previous, coefficients]
            ).sum(axis=1)
            if update_norm <= _CONVERGENCE_TOLERANCE * coef_norm:
                return coefficients
        raise RuntimeError(f"{self} did not converge in {_MAX_SWEEPS:,} sweeps.")
