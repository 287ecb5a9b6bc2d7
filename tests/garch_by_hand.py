"""Naive GARCH(1,1) reference implementation, used to validate the optimized one."""

import itertools
import math

import numpy as np


def forecast_and_likelihood(returns, omega, alpha, beta):
    """Return the annualized one-step-ahead volatility forecast and the log-likelihood."""
    variance = omega + (alpha + beta) * np.mean(np.square(returns))
    log_likelihood = 0.0
    for r in returns:
        log_likelihood -= 0.5 * (np.log(2 * math.pi * variance) + r * r / variance)
        variance = omega + alpha * r * r + beta * variance
    return np.sqrt(252 * variance), log_likelihood


def best_likelihood(returns) -> float:
    """Return the log-likelihood at the estimates from `best_parameters`."""
    return forecast_and_likelihood(returns, *best_parameters(returns))[1]


def best_parameters(returns) -> tuple[float, float, float]:
    """Estimate omega, alpha and beta by maximum likelihood with a coarse-to-fine grid search."""
    lower = np.array([-8.0, 0.0, 0.0])
    upper = np.array([0.3, 1.0, 1.0])

    def to_garch_params(points):
        log_omega_ratio, cbrt_reversion_rate, sqrt_alpha_share = points.T
        persistence = 1 - cbrt_reversion_rate**3
        alpha_share = sqrt_alpha_share**2
        omega = 10**log_omega_ratio * np.mean(np.square(returns))
        return omega, persistence * alpha_share, persistence - persistence * alpha_share

    def log_likelihood(points):
        return forecast_and_likelihood(returns, *to_garch_params(points))[1]

    points = np.array(list(itertools.product(*np.linspace(lower, upper, 20).T)))
    offsets = (
        np.array(list(itertools.product([-1, 0, 1], repeat=3))) * (upper - lower) / 20
    )
    for step_scale in 0.8 ** np.arange(20):
        best = points[np.argsort(-log_likelihood(points))[:20]]
        neighbors = np.clip(best[:, None] + step_scale * offsets, lower, upper)
        points = np.unique(neighbors.reshape(-1, 3), axis=0)
    return to_garch_params(points[log_likelihood(points).argmax()])


def series_by_ticker(prices_df) -> dict[str, list]:
    """Collect rows with a finite log return, grouped by ticker and sorted by date."""
    series = {}
    for row in prices_df.orderBy("date").collect():
        if row.log_return is not None and math.isfinite(row.log_return):
            series.setdefault(row.ticker, []).append(row)
    return series
