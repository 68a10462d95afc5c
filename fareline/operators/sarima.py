"""Seasonal ARIMA of daily demand with one regressor, fitted by exact maximum likelihood in NumPy.

This is the kernel behind ``forecast.sarimax`` and ``forecast.demand_models``:
one call sees some dozens of daily series (a few hundred values each) and
moves all their searches on together.  The model has one order, (2,1,1)(1,0,1) with a week as season.  With
B the shift back by a day, and w(t) the daily change of y - holiday * x::

    (1 - ar1 B - ar2 B^2) (1 - sar7 B^7) w(t) = (1 + ma1 B) (1 + sma7 B^7) e(t)

A Kalman filter gives the one-step errors of w and their variances, started
from the state's stationary distribution.  The regressor's coefficient and the
variance of e follow from these in closed form, which leaves five parameters.
Scaled by the geometric mean of their variances, the squared errors sum to a
quantity that is least where the likelihood is greatest, so
Levenberg-Marquardt applies.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SEASON = 7
STATE = 2 + SEASON
LEAST_DAYS = 37
#: Where the search starts, before ``coefficients``: no dependence at all, and a steady weekly pattern.
STARTS = ((0.0, 0.0, 0.0, 0.0, 0.0), (0.3, 0.1, -0.5, 1.8, -1.0))
#: Keeps coefficients off the border of the stationary and invertible region: tanh(7) is 0.999998.
BORDER = 7.0


class Model(NamedTuple):
    ar1: float
    ar2: float
    ma1: float
    sar7: float
    sma7: float
    holiday: float
    sigma2: float
    log_likelihood: float


def coefficients(raw: np.ndarray) -> np.ndarray:
    """(ar1, ar2, ma1, sar7, sma7) from free values; always stationary and invertible."""
    a, b, ma1, sar7, sma7 = np.tanh(np.clip(raw, -BORDER, BORDER)).T
    return np.stack([a * (1 - b), b, ma1, sar7, sma7], axis=-1)


def _lag_weights(c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of past w, lags 1 to 9, and of e, lags 0 to 8, for each row of coefficients."""
    ar1, ar2, ma1, sar7, sma7 = c.T
    past, shocks = np.zeros((len(c), STATE)), np.zeros((len(c), STATE))
    past[:, 0], past[:, 1], past[:, 6], past[:, 7], past[:, 8] = ar1, ar2, sar7, -ar1 * sar7, -ar2 * sar7
    shocks[:, 0], shocks[:, 1], shocks[:, 7], shocks[:, 8] = 1.0, ma1, sma7, ma1 * sma7
    return past, shocks


def one_step_errors(c: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Errors and variances (for sigma2 = 1) of every day's forecast from the days before, and the last state.

    ``c`` has a row of coefficients for each series of ``changes`` (days,
    series, columns); the columns of a series are filtered alike.
    """
    past, shocks = _lag_weights(c)
    step = np.zeros((len(c), STATE, STATE))
    step[:, :, 0] = past
    step[:, np.arange(STATE - 1), np.arange(1, STATE)] = 1.0
    noise = shocks[:, :, None] * shocks[:, None, :]
    spread = noise.copy()
    for _ in range(40):  # doubles the number of past shocks each time
        more = step @ spread @ step.transpose(0, 2, 1)
        spread, step = spread + more, step @ step
        if np.abs(more).max() <= 1e-13 * np.abs(spread).max():
            break
    days = len(changes)
    gain, variance = np.empty((days, len(c), STATE)), np.ones((days, len(c)))
    for t in range(days):
        variance[t] = spread[:, 0, 0]
        gain[t] = spread[:, :, 0] / spread[:, :1, 0]
        left = spread[:, 1:, 1:] - gain[t][:, 1:, None] * spread[:, :1, 1:]
        spread = noise.copy()
        spread[:, :-1, :-1] += left
        if t % 16 == 0 and np.abs(left).max() < 1e-14:  # from here on, errors are the shocks themselves
            gain[t + 1 :], variance[t + 1 :] = shocks, 1.0
            break
    state = np.zeros((len(c), STATE, changes.shape[2]))
    errors = np.empty(changes.shape)
    for t in range(days):
        errors[t] = changes[t] - state[:, 0]
        state += gain[t][:, :, None] * errors[t][:, None, :]
        moved = past[:, :, None] * changes[t][:, None, :]
        moved[:, :-1] += state[:, 1:]
        state = moved
    return errors, variance, state


def _scaled_errors(c: np.ndarray, changes: np.ndarray, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Errors whose sum of squares is least at the greatest likelihood, and the regressor's coefficient, per series."""
    errors, variance, _ = one_step_errors(c, changes)
    own = np.arange(len(changes))[:, None] < days
    y, x = (np.where(own[:, :, None], errors, 0.0) / np.sqrt(variance)[:, :, None]).transpose(2, 1, 0)
    weight = (x * x).sum(1)
    slope = np.where(weight > 0, (x * y).sum(1) / np.where(weight > 0, weight, 1.0), 0.0)
    scale = np.exp(np.where(own, np.log(variance), 0.0).sum(0) / days / 2)
    return (y - slope[:, None] * x) * scale[:, None], slope


def _climb(raw: np.ndarray, changes: np.ndarray, days: np.ndarray, most_steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The least sum of squares of each series found from its row of ``raw``, and where."""
    nudge, factors = 1e-6, 10.0 ** np.arange(-1, 5)
    raw, damping = raw.copy(), np.full(len(raw), 1e-3)
    least, going = np.full(len(raw), np.inf), np.arange(len(raw))
    for _ in range(most_steps):
        n = len(going)

        def errors(points: np.ndarray) -> np.ndarray:  # (series, points of each, 5)
            times = points.shape[1]
            found, _ = _scaled_errors(coefficients(points.reshape(-1, 5)), np.repeat(changes[:, going], times, 1), np.repeat(days[going], times))
            return found.reshape(n, times, -1)

        near = errors(raw[going][:, None] + nudge * np.vstack([np.zeros(5), np.eye(5)]))
        now, slopes = near[:, 0], (near[:, 1:] - near[:, :1]) / nudge
        cost, square, pull = (now**2).sum(1), slopes @ slopes.transpose(0, 2, 1), (slopes @ now[:, :, None])[:, None]
        tries = damping[going, None] * factors
        weights = np.diagonal(square, axis1=1, axis2=2) + 1e-9 * cost[:, None] + 1e-300
        steps = np.linalg.solve(square[:, None] + tries[:, :, None, None] * (weights[:, None, :, None] * np.eye(5)), -pull)[..., 0]
        points = np.clip(raw[going][:, None] + steps, -BORDER, BORDER)
        costs = np.nan_to_num((errors(points) ** 2).sum(2), nan=np.inf)
        best, each = costs.argmin(1), np.arange(n)
        better = costs[each, best] < cost
        raw[going[better]] = points[each, best][better]
        least[going] = np.minimum(cost, costs[each, best])
        damping[going] = np.where(better, np.maximum(tries[each, best], 1e-9), damping[going] * 1e5)
        done = np.where(better, cost - costs[each, best] <= 1e-7 * cost, damping[going] > 1e8)
        going = going[~done]
        if not len(going):
            break
    return least, raw


def fit(series: list[tuple[np.ndarray, np.ndarray]]) -> list[Model]:
    """For each (y, regressor), the model of greatest likelihood for the daily changes of y."""
    days = np.array([len(y) - 1 for y, _ in series])
    changes = np.zeros((days.max(initial=0), len(series), 2))
    for i, pair in enumerate(series):
        changes[: days[i], i] = np.diff(np.column_stack(pair), axis=0)
    found = [_climb(np.tile(start, (len(series), 1)), changes, days) for start in STARTS]
    first = found[0][0] <= found[1][0]
    c = coefficients(np.where(first[:, None], found[0][1], found[1][1]))
    slopes = _scaled_errors(c, changes, days)[1]
    return [evaluate(c[i], slopes[i], y, x) for i, (y, x) in enumerate(series)]


def evaluate(c: np.ndarray, holiday: float, y: np.ndarray, x: np.ndarray, sigma2: float | None = None) -> Model:
    """The model with these coefficients and its log likelihood; without ``sigma2``, with the best one."""
    errors, variance, _ = one_step_errors(np.asarray(c, float)[None], np.diff(y - holiday * x)[:, None, None])
    squares = errors[:, 0, 0] ** 2 / variance[:, 0]
    sigma2 = float(squares.mean()) if sigma2 is None else sigma2
    log_likelihood = -0.5 * float((np.log(2 * np.pi * sigma2 * variance[:, 0]) + squares / sigma2).sum())
    return Model(*map(float, c), float(holiday), sigma2, log_likelihood)


def series_status(y: np.ndarray) -> str:
    """``ok``, or why a series cannot be fitted."""
    if len(y) == 0 or not np.all(np.isfinite(y)):
        return "missing_values"
    if np.any(y <= 0):
        return "non_positive"
    return "ok" if len(y) >= LEAST_DAYS else "too_short"


def forecast(
    model: Model, y: np.ndarray, x: np.ndarray, x_future: np.ndarray, mse_factor: float = 0.25, include_startup_residual: bool = True
) -> np.ndarray:
    """``exp(forecast + mse_factor * mse)`` of the log series ``y`` for every day of ``x_future``.

    ``x`` is the regressor of the past; ``mse`` is the mean squared one-step
    residual, with the first day's level among them where
    ``include_startup_residual``.
    """
    c, level = np.array(model[:5])[None], y - model.holiday * x
    errors, _, state = one_step_errors(c, np.diff(level)[:, None, None])
    squares = float((errors**2).sum()) + (level[0] ** 2 if include_startup_residual else 0.0)
    mse = squares / (len(y) if include_startup_residual else len(errors))
    past, state = _lag_weights(c)[0][0], state[0, :, 0]
    changes = np.empty(len(x_future))
    for i in range(len(changes)):
        changes[i] = state[0]
        state = past * state[0] + np.append(state[1:], 0.0)
    return np.exp(level[-1] + np.cumsum(changes) + model.holiday * x_future + mse_factor * mse)
