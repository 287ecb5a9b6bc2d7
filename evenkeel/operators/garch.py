"""Next-day, fixed-parameter and pooled GARCH(1,1) forecasts, separate from walk-forward fitting."""

import itertools
import warnings
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    greatest,
    lit,
    max_by,
    posexplode,
    row_number,
    size,
)

from evenkeel.checks import require_at_least
from evenkeel.defaults import TRADING_DAYS, TRAINING_WINDOW
from evenkeel.execution import cached, spread
from evenkeel.functions.numeric import finite
from evenkeel.functions.series import (
    RUN_KEY,
    TICKER_KEY,
    collect_sorted_by_date,
    window_by_date_desc,
)
from evenkeel.kernels import fitting, newton
from evenkeel.kernels.arrow import make_batch_mapper
from evenkeel.operators.hot_groups import (
    replicate_across_salts,
    salt,
    with_group_totals,
)
from evenkeel.operators.volatility import finite_returns
from evenkeel.operators.walk_forward import has_valid_parameters, with_forecast
from evenkeel.sources.tables import PARAMETERS, ddl

RUNS_PER_BUCKET = 32
MAX_POOLED_PERSISTENCE = 0.9999

# The pooled optimization starts from the best few of these (persistence, alpha / persistence) pairs.
_POOLED_GRID = list(
    itertools.product((0.3, 0.8, 0.93, 0.97, 0.99, 0.999), (0.01, 0.06, 0.13, 0.3, 0.9))
)
_POOLED_STARTS = 3
_POOLED_TOLERANCE_PER_RETURN = 1e-7


def _collect_return_histories(returns: DataFrame) -> DataFrame:
    """Collect each ticker's `returns` into a date-sorted array, with the latest date as `as_of`."""
    return returns.groupBy("ticker").agg(
        F.max("date").alias("as_of"),
        collect_sorted_by_date("log_return")["log_return"].alias("returns"),
    )


def next_day_garch(
    prices: DataFrame, window: int = TRAINING_WINDOW, trading_days: int = TRADING_DAYS
) -> DataFrame:
    """Fit each ticker on its latest `window` returns and forecast the next day.

    Tickers with fewer than `window` returns are excluded.
    """
    require_at_least(1, window=window)
    ranked = finite_returns(prices).withColumn(
        "age", row_number().over(window_by_date_desc(TICKER_KEY))
    )
    windows = _collect_return_histories(ranked.filter(col("age") <= window)).filter(
        size("returns") == window
    )
    columns = {
        "ticker": "string",
        "as_of": "date",
        **PARAMETERS,
        "converged": "boolean",
        "log_likelihood": "double",
        "variance": "double",
    }
    fits = windows.mapInArrow(
        make_batch_mapper(fitting.fit_histories, window=window), ddl(columns)
    )
    return with_forecast(fits, trading_days)


def next_day_forecasts(
    runs: DataFrame,
    forecasts: DataFrame,
    histories: DataFrame,
    trading_days: int = TRADING_DAYS,
) -> DataFrame:
    """Forecast the day after `as_of`, the latest return date, for each run (one per ticker).

    `histories` holds each ticker's `returns` as a date-sorted array. No model is refitted: each run
    reuses the latest valid parameters from its forecasts. Runs without valid parameters or a full
    window of returns are excluded.
    """
    latest_values = [max_by(name, "date").alias(name) for name in PARAMETERS]
    parameters = (
        forecasts.filter(has_valid_parameters()).groupBy(*RUN_KEY).agg(*latest_values)
    )
    run_histories = runs.join(parameters, RUN_KEY).join(histories, "ticker")
    eligible_runs = run_histories.filter(col("window_size").between(1, size("returns")))
    schema = ddl({**dict(eligible_runs.drop("returns").dtypes), "variance": "double"})
    variances = eligible_runs.mapInArrow(
        make_batch_mapper(fitting.forecast_histories), schema
    )
    return with_forecast(variances, trading_days)


def forecast_with_parameters(
    runs: DataFrame,
    requests: DataFrame,
    prices: DataFrame,
    trading_days: int = TRADING_DAYS,
) -> DataFrame:
    """Add `forecasted_vol` to rows of run, ticker, date, omega, alpha and beta, without fitting.

    The variance recursion is recomputed for each row over the last `window_size` returns before
    its date. Rows without a registered run, valid parameters or a full window are excluded.

    To mitigate skew, each ticker's runs are salted into small buckets and its returns are
    replicated to each bucket, so a ticker with many runs is distributed across multiple tasks.
    """
    runs = runs.filter(col("window_size") >= 1).select(*RUN_KEY, "window_size")
    runs_with_counts = with_group_totals(
        runs, TICKER_KEY, ["run_id"], n_runs=(F.sum, lit(1))
    )
    salt_col = salt(["run_id"], ceil(col("n_runs") / RUNS_PER_BUCKET))
    salted_runs = runs_with_counts.withColumn("lane", salt_col).drop("n_runs")
    valid_requests = requests.filter(has_valid_parameters()).join(salted_runs, RUN_KEY)
    history = replicate_across_salts(
        finite_returns(prices), salted_runs, TICKER_KEY, "lane"
    )
    # Both sides derive from `salted_runs`; re-alias one to avoid ambiguous column references.
    history = history.toDF(*history.columns)
    grouped = [
        spread(df, "ticker", "lane").groupBy("ticker", "lane")
        for df in (valid_requests, history)
    ]
    schema = ddl({**dict(valid_requests.dtypes), "variance": "double"})
    variances = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(fitting.forecast_with_parameters, schema)
    )
    return with_forecast(variances.drop("lane"), trading_days)


def replay_forecasts(
    runs: DataFrame, forecasts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compare each stored forecast with one recomputed from its parameters and current prices."""
    stored_vol = finite("forecasted_vol").alias("stored_vol")
    stored = forecasts.select(*RUN_KEY, "date", *PARAMETERS, stored_vol)
    return forecast_with_parameters(runs, stored, prices).select(
        *RUN_KEY, "date", "stored_vol", col("forecasted_vol").alias("replayed_vol")
    )


def pooled_garch(
    prices: DataFrame,
    trading_days: int = TRADING_DAYS,
    max_steps: int = newton.MAX_STEPS,
) -> DataFrame:
    """Forecast every ticker with a nonzero return, using one alpha and beta fitted to all of them.

    Each ticker's omega is set so that its long-run variance equals its mean squared return
    (variance targeting), so even histories too short to fit individually get a forecast. The
    optimization runs eagerly: each step is one pass over the histories that collects a few sums.
    If it has not converged after `max_steps`, a warning is issued and `converged` is false.
    """
    max_abs_return = greatest(array_max("returns"), -array_min("returns"))
    histories = _collect_return_histories(
        spread(finite_returns(prices), "ticker")
    ).filter(max_abs_return > 0)
    with cached(histories.select("returns")) as returns:
        alpha, beta, converged = _fit_pooled(returns, max_steps)
    if not converged:
        warnings.warn(
            f"The pooled fit has not converged within {max_steps} steps.", stacklevel=2
        )
    mapper = make_batch_mapper(fitting.pooled_forecasts, alpha=alpha, beta=beta)
    schema = "ticker string, n_returns bigint, omega double, log_likelihood double, variance double"
    fits = histories.mapInArrow(mapper, schema)
    pooled_cols = {"alpha": lit(alpha), "beta": lit(beta), "converged": lit(converged)}
    return with_forecast(fits.withColumns(pooled_cols), trading_days)


def _fit_pooled(histories: DataFrame, max_steps: int) -> tuple[float, float, bool]:
    def sum_terms(kernel: Callable, points: np.ndarray) -> np.ndarray:
        partial_sums = histories.mapInArrow(
            make_batch_mapper(kernel, points=points), "terms array<double>"
        )
        sums = (
            partial_sums.select(posexplode("terms"))
            .groupBy("pos")
            .agg(F.sum("col"))
            .collect()
        )
        return np.array([total for _, total in sorted(sums)])

    def objective(_: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, ...]:
        terms = sum_terms(fitting.pooled_derivatives, points).reshape(len(points), 7)
        return terms[:, 0], terms[:, 1:3], terms[:, 3:].reshape(-1, 2, 2)

    grid = np.array(_POOLED_GRID)
    grid_totals = sum_terms(fitting.pooled_misfit, grid)
    if not grid_totals.size:
        return 0.0, 0.0, True
    n_returns = grid_totals[0]
    losses = grid_totals[1:]
    points, values, converged = newton.minimize(
        objective,
        start=grid[np.argsort(losses)[:_POOLED_STARTS]],
        lower=np.zeros(2),
        upper=np.array([MAX_POOLED_PERSISTENCE - 1e-12, 1.0]),
        tolerance=_POOLED_TOLERANCE_PER_RETURN * n_returns,
        max_steps=max_steps,
    )
    best_index = np.argmin(values)
    persistence, alpha_share = points[best_index].tolist()
    return (
        persistence * alpha_share,
        persistence - persistence * alpha_share,
        bool(converged[best_index]),
    )
