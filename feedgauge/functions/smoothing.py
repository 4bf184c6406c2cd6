"""Additive exponential smoothing with damped trend and daily seasonality, fit per series in a task.

Implements ETS(A,Ad,A) from Hyndman, Koehler, Ord and Snyder, "Forecasting with Exponential
Smoothing" (2008). Each step depends on the previous one, so it isn't a column expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from feedgauge.functions.periods import HOURS_PER_DAY

# Smoothing parameters (alpha, beta, gamma) for level, slope and season, searched exhaustively.
GAINS = np.array(
    [
        (alpha, alpha * beta_ratio, gamma)
        for alpha in (0.005, 0.02, 0.06, 0.2)
        for beta_ratio in (0.02, 0.2)
        for gamma in (0.02, 0.06, 0.15, 0.4)
    ]
)
# Three smoothing parameters, the initial level and the free initial seasonal values.
NUM_FITTED_PARAMS = 3 + HOURS_PER_DAY
LASSO_STRENGTH = 2.0


@dataclass(frozen=True)
class Prior:
    """Prior on the regression coefficient, used by the `positive_prior` penalty."""

    mean: float = 0.0
    deviation: float = 0.2

    def __post_init__(self):
        if self.deviation <= 0:
            raise ValueError(
                f"a prior needs a positive deviation, not {self.deviation}"
            )


@dataclass(frozen=True)
class Fit:
    """Model state after the last training hour, with its in-sample one-step-ahead `errors`."""

    damping: float
    gains: np.ndarray
    coefficient: float | np.ndarray
    level: float
    slope: float
    season: np.ndarray
    errors: np.ndarray

    @property
    def sse(self) -> float:
        """The sum of squared one-step-ahead errors."""
        return np.square(self.errors).sum()

    def trend(self, horizon: int) -> np.ndarray:
        """Forecast the level plus damped trend for the next `horizon` hours."""
        increments = self.slope * self.damping ** np.arange(1, horizon + 1)
        return np.cumsum([self.level, *increments])[1:]

    def seasonality(self, horizon: int) -> np.ndarray:
        """Forecast the daily seasonal component for the next `horizon` hours."""
        return np.resize(self.season, horizon)

    def error_draws(
        self, horizon: int, num_paths: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Block-bootstrap forecast error paths. Whole days are resampled because errors are larger
        at peak hours than at night; each error then propagates through level, slope and season.
        """
        blocks = self.errors.reshape(-1, HOURS_PER_DAY)
        samples = rng.choice(blocks, (num_paths, -(-horizon // HOURS_PER_DAY))).reshape(
            num_paths, -1
        )
        lags = np.arange(1, horizon)
        lag_weights = [
            np.ones(horizon - 1),
            np.cumsum(self.damping**lags),
            lags % HOURS_PER_DAY == 0,
        ]
        impulse_response = np.array([1.0, *(self.gains @ lag_weights)])
        hours = np.arange(horizon)
        return samples[:, :horizon] @ np.triu(impulse_response[hours - hours[:, None]])


def fit(
    target: np.ndarray,
    regressor: np.ndarray,
    penalty: str | None,
    damping: float,
    prior: Prior = Prior(),
) -> Fit:
    """Fit the gains and coefficient that minimise squared one-step-ahead error over whole days.

    Smoothing is linear, so target and regressor are smoothed in one pass, then the target's errors
    are regressed on the regressor's. Without a `penalty` the regressor is ignored.
    """
    observed = np.stack([target, regressor], axis=1).astype(float)
    errors, *state = _smooth(observed, damping)
    y, x = errors[:, 0], errors[:, 1]
    coefficients = (
        estimate_penalised_coefficients(y, x, penalty, prior)
        if penalty
        else np.zeros(len(GAINS))
    )
    best = np.square(y - coefficients * x).sum(axis=0).argmin()
    weights = np.array([1.0, -coefficients[best]])
    level, slope, season, errors = (
        part[..., best] @ weights for part in (*state, errors)
    )
    return Fit(damping, GAINS[best], coefficients[best], level, slope, season, errors)


def fit_multiple_regressors(
    target: np.ndarray, regressors: Sequence[np.ndarray], damping: float
) -> Fit:
    """Fit like `fit` with the `fixed_ridge` penalty, estimating one coefficient per regressor."""
    errors, *state = _smooth(
        np.column_stack([target, *regressors]).astype(float), damping
    )
    weights = np.ones((len(GAINS), errors.shape[1]))
    for row, (y, *x) in zip(weights, errors.T):
        x = np.column_stack(x)
        noise_var = np.square(y - x @ np.linalg.lstsq(x, y)[0]).mean()
        row[1:] = -np.linalg.solve(
            x.T @ x + max(noise_var, 1e-9) * np.eye(x.shape[1]), x.T @ y
        )
    best = np.square(np.einsum("tcg,gc->tg", errors, weights)).sum(axis=0).argmin()
    level, slope, season, errors = (
        part[..., best] @ weights[best] for part in (*state, errors)
    )
    return Fit(damping, GAINS[best], -weights[best, 1:], level, slope, season, errors)


def _smooth(series: np.ndarray, damping: float) -> tuple[np.ndarray, ...]:
    """Return the errors and final state per column of `series`; the last axis indexes `GAINS`."""
    days = series.reshape(-1, HOURS_PER_DAY, series.shape[1], 1).repeat(
        len(GAINS), axis=-1
    )
    level, season = days[0].mean(axis=0), (
        days - days.mean(axis=1, keepdims=True)
    ).mean(axis=0)
    slope = np.zeros_like(level)
    errors = np.empty_like(days)
    alpha, beta, gamma = (np.ones_like(level) * gain for gain in GAINS.T)
    for day, day_errors in zip(days, errors):
        for hour, deseasonalised in enumerate(day - season):
            slope *= damping
            level += slope
            day_errors[hour] = error = deseasonalised - level
            level += alpha * error
            slope += beta * error
        season += gamma * day_errors
    return errors.reshape(-1, *level.shape), level, slope, season


def estimate_penalised_coefficients(
    y: np.ndarray, x: np.ndarray, penalty: str, prior: Prior
) -> np.ndarray:
    """Return the MAP coefficient estimate per column, under the prior implied by `penalty`."""
    sxx = (x * x).sum(axis=0)
    sxy = (x * y).sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        noise_var = np.square(y - x * sxy / sxx).mean(axis=0)
        shrinkage = noise_var / prior.deviation**2
        estimate = {
            "fixed_ridge": sxy / (sxx + noise_var),
            "positive_prior": np.maximum(sxy + shrinkage * prior.mean, 0)
            / (sxx + shrinkage),
            # Empirical Bayes: the prior variance maximises the training data's marginal likelihood.
            "auto_ridge": sxy / sxx * np.maximum(1 - noise_var * sxx / sxy**2, 0),
            "lasso": np.sign(sxy)
            * np.maximum(abs(sxy) - LASSO_STRENGTH * noise_var, 0)
            / sxx,
        }[penalty]
    # Ignore a regressor that level and season fully explain, up to rounding error.
    return np.where(sxx > 1e-9, np.nan_to_num(estimate), 0.0)
