"""Kernels that build windows from an Arrow batch of returns, fit GARCH models and forecast."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from evenkeel.kernels.arrow import chunk_row_indices, columns_except, to_numpy, unnest
from evenkeel.kernels.garch import (
    fit,
    neg_log_likelihood,
    nll_derivatives,
    next_variance,
    to_parameters,
)
from evenkeel.kernels.newton import MAX_STEPS

PARAMETER_NAMES = ("omega", "alpha", "beta")

# Windows are transposed in chunks to avoid holding a second copy of the full matrix.
_WINDOWS_PER_COPY = 128
# Cell limit for a padded history matrix. Building one needs several temporaries of the same size.
_PADDED_CELLS = 1_000_000


def _squared_returns(returns: pa.Array) -> np.ndarray:
    """Square returns for fitting, clipping nonzero extremes to avoid overflow and underflow."""
    squares = to_numpy(returns) ** 2
    return np.where(to_numpy(returns) == 0, 0.0, squares.clip(1e-290, 1e290))


def _stored_parameters(data: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([to_numpy(data[name]) for name in PARAMETER_NAMES])


def _normalized_windows(
    squares: np.ndarray, ends: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return windows `squares[end - size:end]` as columns divided by their means, and the means."""
    windows = np.empty((size, len(ends)))
    scale = np.empty(len(ends))
    for start in range(0, len(ends), _WINDOWS_PER_COPY):
        chunk = slice(start, start + _WINDOWS_PER_COPY)
        row_windows = np.lib.stride_tricks.sliding_window_view(squares, size)[
            ends[chunk] - size
        ]
        scale[chunk] = row_windows.mean(axis=1)
        np.divide(row_windows.T, scale[chunk], out=windows[:, chunk])
    return windows, scale


def _fit_windows(
    squares: np.ndarray, ends: np.ndarray, sizes: np.ndarray, max_steps: int = MAX_STEPS
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each window and return parameters (NaN for all-zero windows) and convergence flags."""
    parameters = np.full((len(ends), 3), np.nan)
    converged = np.zeros(len(ends), bool)
    nonzero_counts = np.concatenate([[0], np.cumsum(squares > 0)])
    fittable = nonzero_counts[ends] > nonzero_counts[ends - sizes]
    for size in np.unique(sizes[fittable]):
        for rows in chunk_row_indices(np.flatnonzero(fittable & (sizes == size)), size):
            windows, scale = _normalized_windows(squares, ends[rows], size)
            parameters[rows], converged[rows] = fit(windows, max_steps)
            parameters[rows, 0] *= scale
            del windows  # Free this matrix before allocating the next one.
    return parameters, converged


def forecast_blocks(batch: pa.RecordBatch, series: list[str], max_steps: int) -> dict:
    """Return one row per forecast day in each block. A block's `days` start with a full window."""
    days, block_ends, lengths = unnest(batch["days"])
    squares = _squared_returns(days.field("log_return"))
    window_sizes = to_numpy(batch["window_size"])
    first_forecast = block_ends - lengths + window_sizes
    ends = np.flatnonzero(np.arange(len(days)) >= first_forecast.repeat(lengths))
    block_idx = np.searchsorted(block_ends, ends, side="right")
    sizes = window_sizes[block_idx]
    forecast_days = days.take(ends)

    is_refit = to_numpy(forecast_days.field("refit_day"))
    parameters = _stored_parameters(batch)[block_idx]
    converged = np.zeros(len(ends), bool)
    fits = _fit_windows(squares, ends[is_refit], sizes[is_refit], max_steps)
    parameters[is_refit], converged[is_refit] = fits
    sets_parameters = is_refit | (ends == first_forecast[block_idx])
    parameters = parameters[
        np.maximum.accumulate(np.arange(len(ends)) * sets_parameters)
    ]
    return {
        **{name: batch[name].take(block_idx) for name in series},
        **{
            name: forecast_days.field(name)
            for name in ("date", "log_return", "refit_day")
        },
        **dict(zip(PARAMETER_NAMES, parameters.T)),
        "converged": pa.array(converged, mask=~is_refit),
        "variance": next_variance(squares, ends, sizes, parameters),
    }


def fit_histories(batch: pa.RecordBatch, window: int) -> dict:
    """Fit each row's `returns`, which must have length `window`, and forecast next-day variance."""
    returns, ends, sizes = unnest(batch["returns"])
    squares = _squared_returns(returns)
    parameters, converged = _fit_windows(squares, ends, sizes)
    (omega, alpha, beta), (windows, scale) = parameters.T, _normalized_windows(
        squares, ends, window
    )
    scaled_nll = neg_log_likelihood(windows, omega / scale, alpha, beta)
    log_likelihood = -scaled_nll - window / 2 * np.log(2 * np.pi * scale)
    return {
        "ticker": batch["ticker"],
        "as_of": batch["as_of"],
        **dict(zip(PARAMETER_NAMES, parameters.T)),
        "converged": converged,
        "log_likelihood": log_likelihood,
        "variance": next_variance(squares, ends, sizes, parameters),
    }


def forecast_histories(batch: pa.RecordBatch) -> dict:
    """Forecast each row's variance from its last `window_size` returns and stored parameters."""
    returns, ends, _ = unnest(batch["returns"])
    sizes = to_numpy(batch["window_size"])
    parameters = _stored_parameters(batch)
    variance = next_variance(to_numpy(returns) ** 2, ends, sizes, parameters)
    return {**columns_except(batch, "returns"), "variance": variance}


def forecast_with_parameters(requests: pa.Table, history: pa.Table) -> pa.Table:
    """Forecast variance for one ticker's requests, dropping those without a full prior window."""
    history = history.sort_by("date")
    ends = np.searchsorted(to_numpy(history["date"]), to_numpy(requests["date"]))
    sizes = to_numpy(requests["window_size"])
    is_full = ends >= sizes
    requests = requests.filter(is_full)
    squares = to_numpy(history["log_return"]) ** 2
    with np.errstate(all="ignore"):
        variance = next_variance(
            squares, ends[is_full], sizes[is_full], _stored_parameters(requests)
        )
    return requests.append_column("variance", pa.array(variance))


def _padded_histories(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield row indices, mean squares and scaled squared returns for histories of similar length.

    Each history is a column, left-padded with ones. Under variance targeting, a padded day leaves
    the variance at its initial value and adds a constant 1/2 to the negative log-likelihood (NLL).
    """
    returns, ends, lengths = unnest(batch["returns"])
    squares = _squared_returns(returns)
    scales = np.add.reduceat(squares, ends - lengths) / lengths
    remaining = np.argsort(lengths)
    while len(remaining):
        chunk_size = max(_PADDED_CELLS // lengths[remaining[-1]], 1)
        remaining, rows = remaining[:-chunk_size], remaining[-chunk_size:]
        lags = np.arange(lengths[rows].max(), 0, -1)[:, None]
        scaled = squares.take(ends[rows] - lags, mode="clip") / scales[rows]
        yield rows, scales[rows], np.where(lags <= lengths[rows], scaled, 1.0)


def _with_variance_targeting(points: np.ndarray) -> np.ndarray:
    """Prepend the omega that gives a long-run variance of 1 to each (persistence, share) row."""
    return np.column_stack([1 - points[:, 0], points])


def pooled_misfit(batch: pa.RecordBatch, points: np.ndarray) -> dict:
    """Compute the batch's return count, followed by its total NLL at each (persistence, share)."""
    n_returns = len(batch["returns"].flatten())
    totals = np.full(len(points), n_returns / 2)
    omega, alpha, beta = to_parameters(_with_variance_targeting(points)).T[:, :, None]
    for _, _, windows in _padded_histories(batch):
        totals += (
            neg_log_likelihood(windows, omega, alpha, beta).sum(axis=1)
            - windows.size / 2
        )
    return {"terms": [np.concatenate([[n_returns], totals])]}


def pooled_derivatives(batch: pa.RecordBatch, points: np.ndarray) -> dict:
    """Sum the batch's NLL, gradient and Hessian at each (persistence, share) into a flat array."""
    jacobian = np.array([[-1.0, 0.0], [1.0, 0.0], [0.0, 1.0]])
    totals = np.zeros((len(points), 7))
    totals[:, 0] = len(batch["returns"].flatten()) / 2
    for rows, _, windows in _padded_histories(batch):
        window_idx = np.tile(np.arange(len(rows)), len(points))
        nll, gradient, hessian = nll_derivatives(
            windows,
            window_idx,
            _with_variance_targeting(points).repeat(len(rows), axis=0),
        )
        terms = [
            nll - len(windows) / 2,
            gradient @ jacobian,
            (jacobian.T @ hessian @ jacobian).reshape(-1, 4),
        ]
        totals += np.column_stack(terms).reshape(len(points), len(rows), 7).sum(axis=1)
    return {"terms": [totals.ravel()]}


def pooled_forecasts(batch: pa.RecordBatch, alpha: float, beta: float) -> dict:
    """Compute omega, log-likelihood and next-day variance per history for shared alpha and beta."""
    _, _, lengths = unnest(batch["returns"])
    omega, log_likelihood, variance = np.empty((3, batch.num_rows))
    scaled_omega = 1 - alpha - beta
    for rows, scale, windows in _padded_histories(batch):
        scaled_nll = (
            neg_log_likelihood(windows, scaled_omega, alpha, beta)
            - (len(windows) - lengths[rows]) / 2
        )
        log_likelihood[rows] = -scaled_nll - lengths[rows] / 2 * np.log(
            2 * np.pi * scale
        )
        omega[rows] = scaled_omega * scale
        variance[rows] = scale * (1 + alpha * np.polyval(windows - 1, beta))
    return {
        "ticker": batch["ticker"],
        "n_returns": lengths,
        "omega": omega,
        "log_likelihood": log_likelihood,
        "variance": variance,
    }
