"""The zero-mean normal GARCH(1,1) likelihood, vectorized across windows.

Within a window, variance starts at `omega + (alpha + beta) * mean(r^2)` and after each return `r`
becomes `omega + alpha * r^2 + beta * variance` (Bollerslev 1986). Derivatives follow the same
recursion (Fiorentini, Calzolari and Panattoni 1996).

`windows` holds squared returns with shape (n_days, n_windows). Each column is divided by its mean,
which makes the optimization scale-invariant. The optimizer works in (omega, persistence, alpha's
share of persistence), where only box constraints are needed. "NLL" is the negative log-likelihood
without its constant term.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from evenkeel.kernels.newton import minimize

_LOWER = np.array([1e-12, 0.0, 0.0])
_UPPER = np.array([10.0, 1.0, 1.0])
_TOLERANCE = 2e-4

# Candidate starting points: three alpha values per beta, ordered from short to long memory.
_GRID = {
    0.10: (0.09, 0.18, 0.40),
    0.45: (0.11, 0.25, 0.41),
    0.65: (0.10, 0.21, 0.30),
    0.78: (0.066, 0.132, 0.187),
    0.87: (0.058, 0.098, 0.124),
    0.94: (0.027, 0.045, 0.057),
    0.99: (0.002, 0.005, 0.009),
}
_GRID_BETAS = np.array(list(_GRID))
_GRID_ALPHAS = np.array(list(_GRID.values()))
# Extra (alpha, beta) starts for windows where no grid point improves much on constant variance.
_REMOTE_STARTS = np.array([(0.10, 0.0), (0.665, 0.30), (0.028, 0.72), (0.0015, 0.998)])

# Tile dimensions, chosen to keep the working set in the CPU cache.
_TILE_DAYS, _TILE_WINDOWS = 21, 900
_DAYS_PER_LOGARITHM = 8
_STRIDE_DAYS = 63


def _tile_slices(count: int) -> list[slice]:
    """Split `count` windows into slices of nearly equal length."""
    edges = np.linspace(0, count, count // _TILE_WINDOWS + 2).astype(int)
    return [slice(start, stop) for start, stop in zip(edges, edges[1:])]


def next_variance(
    squares: np.ndarray, ends: np.ndarray, sizes: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Forecast the variance after each window `squares[end - size:end]` using its parameter row."""
    result = np.empty(len(ends))
    for size in np.unique(sizes):
        same_size = np.flatnonzero(sizes == size)
        for tile in _tile_slices(len(same_size)):
            rows = same_size[tile]
            row_windows = sliding_window_view(squares, size)[ends[rows] - size]
            result[rows] = _variance_recursion(row_windows, *parameters[rows].T)
    return result


def _variance_recursion(row_windows: np.ndarray, omega, alpha, beta) -> np.ndarray:
    """Run the recursion along each row in multi-day chunks, weighting each day by `beta ** lag`."""
    variance = omega + (alpha + beta) * row_windows.mean(axis=1)
    beta_powers = np.vander(beta, _STRIDE_DAYS + 1)
    for start in range(0, row_windows.shape[1], _STRIDE_DAYS):
        squares = row_windows[:, start : start + _STRIDE_DAYS]
        weights = beta_powers[:, -squares.shape[1] :]
        decay = beta_powers[:, -squares.shape[1] - 1]
        shocks = np.einsum("nt,nt->n", weights, squares)
        variance = omega * weights.sum(axis=1) + alpha * shocks + decay * variance
    return variance


def neg_log_likelihood(windows: np.ndarray, omega, alpha, beta) -> np.ndarray:
    """Compute each window's NLL. Parameters are scalars or arrays that broadcast with one row."""
    variance = (omega + alpha + beta) * np.ones_like(windows[0])
    total = 0.0
    for square in windows:
        total += np.log(variance) + square / variance
        variance = omega + alpha * square + beta * variance
    return total / 2


def _derivatives(windows: np.ndarray, parameters: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute the NLL and its gradient and Hessian with respect to (omega, alpha, beta)."""
    omega, alpha, beta = parameters.T.astype(windows.dtype, order="C")
    count = windows.shape[1]
    # Daily state: the variance, its three first derivatives, and their derivatives with respect to
    # beta (the last one halved). Each decays by beta, then adds a daily input or an earlier entry
    # from the previous day's state.
    states = np.zeros((_TILE_DAYS + 1, 7, count), windows.dtype)
    states[0, 0], states[0, 1:4] = omega + alpha + beta, 1
    inputs = np.ones((_TILE_DAYS, 3, count), windows.dtype)
    decay = np.tile(beta, (7, 1))
    steps = list(
        zip(states, states[1:], states[:, :4], states[1:, 3:], states[1:, :3], inputs)
    )
    nll = np.zeros(count)
    first_order = np.zeros((6, count))
    hessian = np.zeros((3, 3, count))
    for start in range(0, len(windows), _TILE_DAYS):
        squares = windows[start : start + _TILE_DAYS]
        n_days = len(squares)
        inputs[:n_days, 0], inputs[:n_days, 2] = omega + alpha * squares, squares
        for (
            state,
            next_state,
            lagged_terms,
            beta_derivs,
            input_terms,
            day_input,
        ) in steps[:n_days]:
            np.multiply(state, decay, next_state)
            beta_derivs += lagged_terms
            input_terms += day_input
        variance = states[:n_days, 0]
        variance_grad = states[:n_days, 1:4]
        inv_var = 1 / variance
        std_resid_sq = squares * inv_var
        curvature = inv_var * inv_var * (2 * std_resid_sq - 1)
        nll += (np.log(variance) + std_resid_sq).sum(axis=0)
        first_order += np.einsum(
            "tn,tkn->kn", inv_var * (1 - std_resid_sq), states[:n_days, 1:]
        )
        hessian += np.einsum(
            "tin,tjn->ijn", curvature[:, None] * variance_grad, variance_grad
        )
        states[0] = states[n_days]
    hessian[2] += first_order[3:]
    hessian[:, 2] += first_order[3:]
    return nll / 2, first_order[:3].T / 2, hessian.transpose(2, 0, 1) / 2


def to_parameters(points: np.ndarray) -> np.ndarray:
    """Convert rows of (omega, persistence, share) to rows of (omega, alpha, beta)."""
    omega, persistence, share = points.T
    return np.column_stack(
        [omega, persistence * share, persistence - persistence * share]
    )


def nll_derivatives(
    windows: np.ndarray, window_idx: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute NLL, gradient and Hessian per selected window at its (omega, persistence, share)."""
    count = len(points)
    parameters = to_parameters(points)
    nll = np.empty(count)
    gradient = np.empty((count, 3))
    hessian = np.empty((count, 3, 3))
    # NumPy sums a single column in a different order; duplicate it to keep results bit-identical.
    for rows in _tile_slices(count) if count > 1 else [[0, 0]]:
        tile = windows.take(window_idx[rows], axis=1)
        nll[rows], gradient[rows], hessian[rows] = _derivatives(tile, parameters[rows])

    _, persistence, share = points.T
    jacobian = np.zeros((count, 3, 3))
    jacobian[:, 0, 0] = 1
    jacobian[:, 1, 1], jacobian[:, 1, 2] = share, persistence
    jacobian[:, 2, 1], jacobian[:, 2, 2] = 1 - share, -persistence
    hessian = jacobian.transpose(0, 2, 1) @ hessian @ jacobian
    hessian[:, [1, 2], [2, 1]] += (gradient[:, 1] - gradient[:, 2])[:, None]
    return nll, np.einsum("ni,nij->nj", gradient, jacobian), hessian


def _grid_nll(windows: np.ndarray) -> np.ndarray:
    """Compute the NLL by beta, alpha and window, with omega set for a long-run variance of 1."""
    alphas = _GRID_ALPHAS[:, :, None].astype(windows.dtype)
    betas = _GRID_BETAS[:, None, None].astype(windows.dtype)
    # The variance reduces to 1 + alpha * excess, so all alphas for a beta share one recursion.
    excess = np.zeros_like(betas * windows[0])
    total = 0.0
    for start in range(0, len(windows), _DAYS_PER_LOGARITHM):
        product = 1.0
        for square in windows[start : start + _DAYS_PER_LOGARITHM]:
            variance = 1 + alphas * excess
            product *= variance
            total += square / variance
            excess = betas * excess + (square - 1)
        total += np.log(product)
    return total / 2


def _grid_starts(
    windows: np.ndarray, kurtosis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select one or more starting points per window and return (window indices, points).

    The likelihood can have several local maxima, mostly at different memory lengths, so each grid
    beta that is a local NLL minimum close to the best value is used as a start. NLL differences
    are compared against the window's kurtosis because their noise increases with it.
    """
    grid = np.concatenate(
        [_grid_nll(windows[:, tile]) for tile in _tile_slices(windows.shape[1])], 2
    )
    profile = grid.min(axis=1)
    best_nll = grid.min(axis=(0, 1))
    padded = np.pad(profile, [(1, 1), (0, 0)], constant_values=np.inf)
    is_start = (
        (profile <= padded[:-2])
        & (profile < padded[2:])
        & (profile <= best_nll + kurtosis)
    )
    beta_idx, window_idx = np.nonzero(is_start)
    grid_points = np.column_stack(
        [_GRID_ALPHAS[beta_idx, grid.argmin(axis=1)[is_start]], _GRID_BETAS[beta_idx]]
    )

    poor_fit_idx = np.flatnonzero(best_nll > (len(windows) - kurtosis) / 2)
    alpha, beta = np.concatenate(
        [grid_points, np.tile(_REMOTE_STARTS, (len(poor_fit_idx), 1))]
    ).T
    points = np.column_stack([1 - alpha - beta, alpha + beta, alpha / (alpha + beta)])
    return (
        np.concatenate([window_idx, poor_fit_idx.repeat(len(_REMOTE_STARTS))]),
        points,
    )


def _optimize_from_starts(
    windows: np.ndarray, window_idx: np.ndarray, starts: np.ndarray, max_steps: int
) -> tuple[np.ndarray, ...]:
    """Minimize from each start on its window; return solutions, NLLs and convergence flags."""

    def objective(start_idx: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, ...]:
        return nll_derivatives(windows, window_idx[start_idx], points)

    return minimize(objective, starts, _LOWER, _UPPER, _TOLERANCE, max_steps)


def fit(windows: np.ndarray, max_steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood (omega, alpha, beta) and a convergence flag for each window.

    Windows are optimized independently. A single-precision pass finds the best local optimum at
    half the cost. A double-precision pass then refines it, and only that determines convergence.
    """
    windows_f32 = np.ascontiguousarray(windows, dtype=np.float32)
    all_idx = np.arange(windows.shape[1])
    kurtosis = [
        np.square(windows_f32[:, tile]).mean(axis=0, dtype=float)
        for tile in _tile_slices(len(all_idx))
    ]
    window_idx, starts = _grid_starts(windows_f32, np.concatenate(kurtosis))
    optima, nll, converged_f32 = _optimize_from_starts(
        windows_f32, window_idx, starts, max_steps
    )
    order = np.lexsort((nll - _TOLERANCE * converged_f32, window_idx))
    best_points = optima[order[np.searchsorted(window_idx[order], all_idx)]]
    points, _, converged = _optimize_from_starts(
        np.ascontiguousarray(windows), all_idx, best_points, max_steps
    )
    return to_parameters(points), converged
