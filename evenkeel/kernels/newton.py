"""Vectorized Newton's method for many small, independent problems with shared box constraints."""

from collections.abc import Callable

import numpy as np

# Takes problem indices and one point per problem; returns values, gradients and Hessians.
Objective = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

MAX_STEPS = 50
_SMALLEST_STRIDE = 1e-7


def _solve_newton_step(
    gradient: np.ndarray, hessian: np.ndarray, free: np.ndarray
) -> np.ndarray:
    """Return the Newton step in the free variables, using absolute eigenvalues for descent."""
    scale = free / np.sqrt(np.maximum(np.abs(np.einsum("nii->ni", hessian)), 1e-12))
    fixed_diag = np.eye(free.shape[1]) * ~free[:, None, :]
    eigvals, eigvecs = np.linalg.eigh(
        hessian * scale[:, :, None] * scale[:, None, :] + fixed_diag
    )
    coeffs = np.einsum("nij,ni->nj", eigvecs, gradient * scale) / np.maximum(
        np.abs(eigvals), 1e-9
    )
    return -scale * np.einsum("nij,nj->ni", eigvecs, coeffs)


def _descent_direction(
    gradient: np.ndarray,
    hessian: np.ndarray,
    at_lower: np.ndarray,
    at_upper: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feasible descent direction and the predicted decrease in the objective."""
    free = ~((at_lower & (gradient > 0)) | (at_upper & (gradient < 0)))
    direction = _solve_newton_step(gradient, hessian, free)
    decrease = -0.5 * (gradient * direction).sum(axis=1)
    while (
        infeasible := (at_lower & (direction < 0)) | (at_upper & (direction > 0))
    ).any():
        free &= ~infeasible
        retry = infeasible.any(axis=1)
        direction[retry] = _solve_newton_step(
            gradient[retry], hessian[retry], free[retry]
        )
    return direction, decrease


def minimize(
    objective: Objective,
    start: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best point, its objective value and a convergence flag for each row of `start`.

    A problem has converged when the predicted decrease of a full step from the returned point is
    within `tolerance`. It is then no longer updated, so its result is independent of the others.
    """
    point = np.clip(start, lower, upper)
    value, gradient, hessian = objective(np.arange(len(point)), point)
    # Skip problems whose initial derivatives overflow: they keep their start and never converge.
    failed = ~np.isfinite(hessian).all(axis=(1, 2))
    gradient[failed], hessian[failed] = 0, 0
    direction, decrease = _descent_direction(
        gradient, hessian, point <= lower, point >= upper
    )
    decrease[failed], step_limit = np.inf, np.where(failed, 0.0, 1.0)
    for _ in range(max_steps):
        active = np.flatnonzero(
            (decrease > tolerance) & (step_limit > _SMALLEST_STRIDE)
        )
        if not active.size:
            break
        current, step = point[active], direction[active]
        distance = np.where(step > 0, upper, lower) - current
        max_feasible = np.divide(
            distance, step, out=np.full_like(current, np.inf), where=step != 0
        )
        # Slightly overshoot the nearest bound so that clipping lands exactly on it.
        step_size = np.minimum(
            step_limit[active], max_feasible.min(axis=1) * (1 + 1e-9)
        )
        trial = np.clip(current + step_size[:, None] * step, lower, upper)
        trial_value, gradient, hessian = objective(active, trial)

        accept = (trial_value <= value[active]) & np.isfinite(hessian).all(axis=(1, 2))
        step_limit[active] = np.where(
            accept, np.minimum(1, 3 * step_limit[active]), step_size / 3
        )
        updated, new_point = active[accept], trial[accept]
        point[updated], value[updated] = new_point, trial_value[accept]
        direction[updated], decrease[updated] = _descent_direction(
            gradient[accept], hessian[accept], new_point <= lower, new_point >= upper
        )
    return point, value, decrease <= tolerance
