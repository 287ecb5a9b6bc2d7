"""Vectorized parameter sweeps and bootstrap resampling over a run's daily data."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from evenkeel.kernels.arrow import chunk_row_indices, columns_except, to_numpy


def try_settings(days: pa.Table, trials: pa.Table) -> pa.Table:
    """Add the mean, standard deviation and maximum drawdown of each trial's log returns."""
    days = days.sort_by("date")
    signal = to_numpy(days["signal"])
    asset_return = to_numpy(days["simple_return"])
    target_vol = to_numpy(trials["target_vol"])
    weight_clip = to_numpy(trials["weight_clip"])
    metrics = np.full((3, trials.num_rows), np.nan)
    with np.errstate(all="ignore"):
        for rows in chunk_row_indices(np.arange(trials.num_rows), days.num_rows):
            target_weight = target_vol[rows, None] / np.where(
                signal == 0, np.nan, signal
            )
            gross_return = (
                1 + np.fmin(target_weight, weight_clip[rows, None]) * asset_return
            )
            metrics[:, rows] = _path_metrics(np.log(gross_return))
    trials = trials.append_column(
        "n_days", pa.array(np.full(trials.num_rows, days.num_rows))
    )
    for name, values in zip(("mean", "deviation", "fall"), metrics):
        trials = trials.append_column(name, pa.array(values))
    return trials


def _path_metrics(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean, standard deviation and maximum drawdown of each row's finite returns.

    The standard deviation is NaN if the returns are constant.
    """
    is_finite = np.isfinite(returns)
    count = is_finite.sum(axis=1)
    mean = returns.sum(axis=1, where=is_finite) / count
    sum_sq_dev = np.square(returns - mean[:, None]).sum(axis=1, where=is_finite)
    min_return = returns.min(axis=1, where=is_finite, initial=np.inf)
    has_variance = min_return < returns.max(axis=1, where=is_finite, initial=-np.inf)
    log_nav = np.where(
        is_finite, np.where(is_finite, returns, 0).cumsum(axis=1), np.nan
    )
    drawdown = np.fmin.reduce(
        log_nav - np.fmax.accumulate(log_nav, axis=1), axis=1, initial=np.nan
    )
    return (
        mean,
        np.where(has_variance, np.sqrt(sum_sq_dev / (count - 1)), np.nan),
        drawdown,
    )


def sharpe_gain_bounds(
    batch: pa.RecordBatch,
    block_days: int,
    resamples: int,
    levels: list[float],
    seed: int,
) -> dict:
    """Estimate quantiles of each run's daily Sharpe gain with the circular block bootstrap.

    See Politis and Romano (1992). A run's random draws depend only on the seed and its id.
    """
    bounds = np.full((batch.num_rows, 2), np.nan)
    for row, run_id in enumerate(batch["run_id"].to_pylist()):
        days = batch["days"][row].values
        rng = np.random.default_rng([seed, run_id % 2**64])
        starts = rng.integers(len(days), size=(-(-len(days) // block_days), resamples))
        strategy_sharpe, benchmark_sharpe = (
            _bootstrap_sharpe(to_numpy(days.field(name)), starts, block_days)
            for name in ("strat_log_return", "bh_log_return")
        )
        gains = strategy_sharpe - benchmark_sharpe
        if np.isfinite(gains).any():
            bounds[row] = np.quantile(gains[np.isfinite(gains)], levels)
    return {
        **columns_except(batch, "days"),
        "gain_low": bounds[:, 0],
        "gain_high": bounds[:, 1],
    }


def _bootstrap_sharpe(
    returns: np.ndarray, starts: np.ndarray, block_days: int
) -> np.ndarray:
    """Return the daily Sharpe ratio of each resample, or NaN if its returns are constant.

    Each column of `starts` holds the block start indices of one resample. The last block is
    truncated so that the resample is as long as `returns`. Blocks are pre-aggregated, so a resample
    costs one lookup per block instead of one per day.
    """
    n_days, sample_mean = len(returns), returns.mean()
    blocks = sliding_window_view(
        np.resize(returns - sample_mean, n_days + block_days - 1), n_days
    )
    last_block_days = n_days - (len(starts) - 1) * block_days

    def reduce_resamples(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        block_stats = ufunc.reduce(values).take(starts)
        block_stats[-1] = ufunc.reduce(values[:last_block_days]).take(starts[-1])
        return ufunc.reduce(block_stats)

    mean = reduce_resamples(np.add, blocks) / n_days
    sum_sq_dev = reduce_resamples(np.add, blocks * blocks) - n_days * mean * mean
    has_variance = reduce_resamples(np.minimum, blocks) < reduce_resamples(
        np.maximum, blocks
    )
    return np.where(
        has_variance, (sample_mean + mean) / np.sqrt(sum_sq_dev / (n_days - 1)), np.nan
    )
