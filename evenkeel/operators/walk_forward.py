"""Walk-forward GARCH(1,1) forecasting over a rolling window of prior returns.

Each fit depends only on its training window, so the work is partitioned by time as well as by
series. Spark indexes the returns, flags the refit days and splits each series into blocks that
start on a refit day and include their own lookback history. Tasks then fit the windows of many
blocks in a batch. Each return is copied to a few blocks instead of to every window, and results
are independent of the block size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from evenkeel.checks import require_at_least
from evenkeel.defaults import REFIT_EVERY, TRADING_DAYS, TRAINING_WINDOW
from evenkeel.execution import spread
from evenkeel.functions.finance import quasi_likelihood
from evenkeel.functions.numeric import finite, nullify_non_finite
from evenkeel.functions.series import (
    RUN_KEY,
    TICKER_KEY,
    preceding_window,
    window_by_date,
    row_index,
    expanding_window,
)
from evenkeel.kernels import fitting
from evenkeel.kernels.arrow import make_batch_mapper
from evenkeel.kernels.newton import MAX_STEPS
from evenkeel.operators.rolling import totals, with_rolling
from evenkeel.operators.volatility import daily_returns, finite_returns
from evenkeel.sources.tables import PARAMETERS, ddl

BLOCK_FITS = 256
SEARCHED_WINDOWS = (252, 504, 756)
SEARCH_REFIT_EVERY = 21


def has_valid_parameters() -> Column:
    """Return whether a row's omega, alpha and beta are all finite and non-negative."""
    omega_valid, alpha_valid, beta_valid = (finite(name) >= 0 for name in PARAMETERS)
    return (omega_valid & alpha_valid & beta_valid).eqNullSafe(True)


def with_forecast(fits: DataFrame, trading_days: int = TRADING_DAYS) -> DataFrame:
    """Convert next-day `variance` to annualized `forecasted_vol` and add `persistence`."""
    forecast_cols = {
        "forecasted_vol": sqrt(col("variance") * trading_days),
        "persistence": col("alpha") + col("beta"),
    }
    return nullify_non_finite(fits.withColumns(forecast_cols).drop("variance"))


def check_history_length(prices: DataFrame, window: int = TRAINING_WINDOW) -> DataFrame:
    """Report whether each ticker has over `window` returns, and its forecast count and start date."""
    require_at_least(1, window=window)
    running_counts = daily_returns(prices).withColumn(
        "seen", count("log_return").over(expanding_window(TICKER_KEY))
    )
    n_returns = count("log_return")
    return running_counts.groupBy("ticker").agg(
        n_returns.alias("n_returns"),
        (n_returns > window).alias("enough"),
        greatest(n_returns - window, lit(0)).alias("n_forecasts"),
        F.min(when(col("seen") > window, col("date"))).alias("first_forecast_date"),
    )


def refit_schedule(
    prices: DataFrame, window: int = TRAINING_WINDOW, refit_every: int = REFIT_EVERY
) -> DataFrame:
    """Assign a `step` index and a `refit_day` flag to each finite return.

    Steps index a ticker's forecast days from 0. Rows in its initial window have negative steps.
    """
    require_at_least(1, window=window, refit_every=refit_every)
    indexed = finite_returns(prices).withColumn("step", row_index(TICKER_KEY) - window)
    return indexed.withColumn(
        "refit_day", (col("step") >= 0) & (col("step") % refit_every == 0)
    )


def training_windows(
    prices: DataFrame, window: int = TRAINING_WINDOW, refit_every: int = REFIT_EVERY
) -> DataFrame:
    """Return each forecast day's training window and fit date without fitting any models."""
    require_at_least(2, window=window)
    schedule = refit_schedule(prices, window, refit_every)
    previous_return = lag("log_return").over(window_by_date(TICKER_KEY))
    with_bounds = schedule.withColumns(
        {
            "window_start": lag("date", window).over(window_by_date(TICKER_KEY)),
            "window_end": lag("date").over(window_by_date(TICKER_KEY)),
            "fit_date": F.max(when(col("refit_day"), col("date"))).over(
                expanding_window(TICKER_KEY)
            ),
            "square": previous_return * previous_return,
        }
    )
    rolling_sums = with_rolling(
        with_bounds, window_by_date(TICKER_KEY), [window], totals("square")
    )
    return rolling_sums.filter(col("step") >= 0).select(
        "ticker",
        "date",
        "step",
        "window_start",
        "window_end",
        (col(f"total_{window}") / window).alias("mean_square"),
        "refit_day",
        "fit_date",
    )


def _split_into_blocks(
    schedule: DataFrame, series: Sequence[str], block_fits: int
) -> DataFrame:
    """Split each series into `days` arrays of one lookback window plus `block_fits` refit cycles.

    Blocks overlap, so they are sliced from the collected series to avoid grouping any row twice.
    """
    group_cols = list(dict.fromkeys([*series, "window_size", *PARAMETERS]))
    step = col("step").cast("bigint")
    window = col("window_size")
    indexed_day = struct("step", struct("date", "log_return", "refit_day").alias("day"))
    collected = (
        schedule.filter(step + window >= col("first_step"))
        .groupBy(*group_cols, "refit_every", "first_step")
        .agg(
            F.min(step).alias("lowest"),
            F.max(step).alias("highest"),
            sort_array(collect_list(indexed_day))["day"].alias("days"),
        )
        .filter(col("highest") - col("lowest") >= window)
    )
    block_size = col("refit_every").cast("bigint") * block_fits
    block_ids = sequence(
        floor(col("first_step") / block_size), floor(col("highest") / block_size)
    )
    start = greatest(col("block") * block_size - window, "lowest")
    length = least((col("block") + 1) * block_size, col("highest") + 1) - start
    days = F.slice("days", (start - col("lowest") + 1).cast("int"), length.cast("int"))
    blocks = collected.withColumn("block", explode(block_ids)).filter(length > window)
    # Step order is nondeterministic for duplicate dates, so re-sort to break ties by value.
    return blocks.select(*group_cols, sort_array(days).alias("days"))


def _fit_and_forecast(
    schedule: DataFrame,
    series: Sequence[str],
    trading_days: int,
    block_fits: int,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit and forecast a schedule from `first_step` onward, using earlier rows as history.

    In addition to the refit schedule columns, each series must provide `window_size`,
    `refit_every`, `first_step`, and the omega, alpha and beta to use until its first refit day.
    """
    blocks = _split_into_blocks(schedule, series, block_fits)
    output_schema = {
        **dict(schedule.select(*series).dtypes),
        "date": "date",
        "log_return": "double",
        "refit_day": "boolean",
        **PARAMETERS,
        "converged": "boolean",
        "variance": "double",
    }
    batch_mapper = make_batch_mapper(
        fitting.forecast_blocks, series=list(series), max_steps=max_steps
    )
    return with_forecast(
        spread(blocks).mapInArrow(batch_mapper, ddl(output_schema)), trading_days
    )


def _with_initial_state(
    schedule: DataFrame, window_size: Column, refit_every: int
) -> DataFrame:
    null_params = {name: lit(None).cast(dtype) for name, dtype in PARAMETERS.items()}
    initial_state = {
        "refit_every": lit(refit_every),
        "first_step": lit(0),
        **null_params,
    }
    return schedule.withColumns(initial_state).withColumn("window_size", window_size)


def walk_forward_garch(
    prices: DataFrame,
    window: int = TRAINING_WINDOW,
    refit_every: int = REFIT_EVERY,
    trading_days: int = TRADING_DAYS,
    block_fits: int = BLOCK_FITS,
    strict: bool = False,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Compute a one-day-ahead forecast for every return preceded by at least `window` returns.

    Parameters are fitted on a ticker's first forecast day and every `refit_every` days after it,
    and applied to each day's own window in between. Fits are not warm-started. A fit that has not
    converged after `max_steps` Newton steps in each precision is still used, with `converged` set
    to false on its refit day. An all-zero window cannot be fitted and yields nulls. A ticker with
    insufficient history yields no rows, or raises ValueError if `strict` is set.
    """
    schedule = refit_schedule(prices, window, refit_every)
    if strict and (
        short_history := check_history_length(prices, window)
        .filter(~col("enough"))
        .first()
    ):
        raise ValueError(
            f"{short_history.ticker} has {short_history.n_returns} returns but needs over {window}."
        )
    schedule = _with_initial_state(schedule, lit(window), refit_every)
    return _fit_and_forecast(schedule, TICKER_KEY, trading_days, block_fits, max_steps)


def window_search(
    prices: DataFrame,
    windows: Sequence[int] = SEARCHED_WINDOWS,
    refit_every: int = SEARCH_REFIT_EVERY,
) -> DataFrame:
    """Compute out-of-sample QLIKE loss per ticker and training window, flagging the lowest.

    All window sizes are scored on the same days: those that the longest window can forecast. Ties
    go to the longer window.
    """
    require_at_least(1, window=min(windows))
    schedule = refit_schedule(prices, max(windows), refit_every)
    candidates = _with_initial_state(
        schedule, explode(lit(sorted(set(windows)))), refit_every
    )
    forecasts = _fit_and_forecast(candidates, ["ticker", "window_size"], 1, BLOCK_FITS)
    loss = quasi_likelihood(col("forecasted_vol") * col("forecasted_vol"))
    scores = forecasts.groupBy("ticker", "window_size").agg(
        count("omega").alias("n_days"), finite(avg(loss)).alias("qlike")
    )
    rank_window = Window.partitionBy("ticker").orderBy(
        asc_nulls_last("qlike"), desc("window_size")
    )
    is_best = (row_number().over(rank_window) == 1) & col("qlike").isNotNull()
    return scores.withColumn("is_best", is_best)


def continue_runs(
    runs: DataFrame,
    forecasts: DataFrame,
    prices: DataFrame,
    trading_days: int = TRADING_DAYS,
    block_fits: int = BLOCK_FITS,
) -> DataFrame:
    """Compute incremental forecasts for the returns after each run's last forecast date.

    `runs` must contain one run per ticker. Each run resumes with its own window size, position in
    the refit schedule and latest parameters. It also refits whenever the previous day has no valid
    parameters.
    """
    runs = runs.filter((col("window_size") >= 1) & (col("refit_every") >= 1))
    latest_state = forecasts.groupBy(*RUN_KEY).agg(
        count("*").alias("first_step"),
        F.max("date").alias("last_date"),
        *[max_by(name, "date").alias(name) for name in PARAMETERS],
    )
    resumable_runs = runs.select(*RUN_KEY, "window_size", "refit_every").join(
        latest_state, RUN_KEY
    )
    days = (
        finite_returns(prices)
        .join(resumable_runs, "ticker")
        .withColumn("position", row_index(TICKER_KEY))
    )

    n_processed = count_if(col("date") <= col("last_date")).over(
        Window.partitionBy("ticker")
    )
    nonzero_position = when(col("log_return") != 0, col("position"))
    zero_streak = (
        col("position")
        - coalesce(F.max(nonzero_position).over(preceding_window(TICKER_KEY)), lit(-1))
        - 1
    )
    step = col("first_step") + col("position") - greatest(n_processed, "window_size")
    days = days.withColumns({"step": step, "can_fit": zero_streak < col("window_size")})

    # Keep refitting until the current cycle has parameters, inherited or from a successful fit.
    cycle_start = col("step") - pmod("step", "refit_every")
    fittable_step = when(
        col("can_fit") & (col("step") >= col("first_step")), col("step")
    )
    has_fitted_params = (
        F.max(fittable_step).over(preceding_window(TICKER_KEY)) >= cycle_start
    ).eqNullSafe(True)
    has_inherited_params = has_valid_parameters() & (cycle_start < col("first_step"))
    schedule = days.withColumn("refit_day", ~(has_fitted_params | has_inherited_params))
    return _fit_and_forecast(schedule, RUN_KEY, trading_days, block_fits)
