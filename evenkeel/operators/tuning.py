"""Parameter tuning for the volatility target and the leverage cap."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from evenkeel.defaults import REPORT_DECIMALS, TARGET_VOL, TRADING_DAYS
from evenkeel.execution import broadcast_if_small
from evenkeel.functions.finance import (
    annualize,
    calmar_ratio,
    sharpe_ratio,
    simple_return,
    strategy_log_return,
    target_weight,
)
from evenkeel.functions.numeric import finite
from evenkeel.functions.series import RUN_KEY, window_by_date
from evenkeel.kernels import strategy
from evenkeel.operators.backtest import build_positions, strategy_returns
from evenkeel.operators.hot_groups import salt
from evenkeel.sources.tables import SIZING, ddl

SETTINGS_PER_PAGE = 64
LOWEST_TARGET, HIGHEST_TARGET = 0.01, 1.0

_TRIAL_KEY = ["run_id", "setting_id", "ticker"]


def _get_sizing_inputs(
    runs: DataFrame, forecasts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return each evaluation day's `simple_return` and sizing `signal` (the lagged forecast)."""
    signal = lag("forecasted_vol").over(window_by_date(RUN_KEY))
    days = (
        build_positions(runs, forecasts, prices)
        .withColumn("signal", signal)
        .filter("priced")
    )
    return strategy_returns(days).select(
        *RUN_KEY, "date", "signal", "simple_return", "weight_clip"
    )


def _build_trials(runs: DataFrame, grid: DataFrame) -> DataFrame:
    """Build one row per run and setting, batching the grid into bounded pages for the join."""
    n_settings = grid.count()
    n_pages = max(1, math.ceil(n_settings / SETTINGS_PER_PAGE))
    pages = grid.groupBy(salt(["setting_id"], n_pages).alias("page")).agg(
        collect_list(struct("setting_id", *SIZING)).alias("settings")
    )
    run_pages = runs.select(
        *RUN_KEY, explode(sequence(lit(0), lit(n_pages - 1))).alias("page")
    )
    joined = run_pages.join(broadcast_if_small(pages, n_settings), "page")
    return joined.select(*RUN_KEY, inline("settings"))


def sizing_sweep(
    runs: DataFrame, forecasts: DataFrame, prices: DataFrame, grid: DataFrame
) -> DataFrame:
    """Compute strategy metrics for every run under each target and cap in the grid.

    Drawdown requires date order, and window functions would re-sort the rows for each setting.
    Instead, each run's rows are cogrouped with its settings and evaluated at once as a matrix.
    """
    days = _get_sizing_inputs(runs, forecasts, prices).drop("weight_clip")
    trials = _build_trials(runs, grid)
    stats_schema = {
        "n_days": "bigint",
        "mean": "double",
        "deviation": "double",
        "fall": "double",
    }
    cogrouped = days.groupBy(*RUN_KEY).cogroup(
        trials.toDF(*trials.columns).groupBy(*RUN_KEY)
    )
    trial_stats = cogrouped.applyInArrow(
        strategy.try_settings, ddl(dict(trials.dtypes) | stats_schema)
    )
    annual_return = simple_return(col("mean") * TRADING_DAYS)
    max_drawdown = simple_return("fall")
    return trial_stats.select(
        *_TRIAL_KEY,
        "n_days",
        finite(annualize(try_divide("mean", "deviation"))).alias("sharpe"),
        max_drawdown.alias("max_drawdown"),
        annual_return.alias("annualized_return"),
        calmar_ratio(annual_return, max_drawdown).alias("calmar"),
    )


def sizing_walk_forward(
    runs: DataFrame, forecasts: DataFrame, prices: DataFrame, grid: DataFrame
) -> DataFrame:
    """Select the best setting per run and year by prior Sharpe ratio and score it out of sample.

    Ratios are compared at reporting precision, with ties broken by the lowest `setting_id`. Daily
    rows are scanned once: each year is aggregated to its moments, which are pooled over prior years.
    """
    trial_days = (
        _get_sizing_inputs(runs, forecasts, prices)
        .drop("weight_clip")
        .join(_build_trials(runs, grid), RUN_KEY)
    )
    days = trial_days.withColumn(
        "strat_log_return", strategy_log_return(target_weight("signal"))
    )
    returns = col("strat_log_return")
    yearly_stats = days.groupBy(*_TRIAL_KEY, year("date").alias("year")).agg(
        count("*").alias("n_days"),
        sharpe_ratio(returns).alias("test_sharpe"),
        simple_return(F.sum(returns)).alias("test_return"),
        count(returns).alias("n"),
        F.sum(returns).alias("total"),
        F.sum(returns * returns).alias("squares"),
        F.min(returns).alias("lowest"),
        F.max(returns).alias("highest"),
    )
    prior_years = (
        Window.partitionBy(*_TRIAL_KEY)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n, total, sum_squares = (
        F.sum(name).over(prior_years) for name in ("n", "total", "squares")
    )
    mean = try_divide(total, n)
    variance = try_divide(sum_squares - total * mean, n - 1)
    has_variance = (
        F.min("lowest").over(prior_years) < F.max("highest").over(prior_years)
    ) & (variance > 0)
    scores = yearly_stats.withColumn(
        "train_sharpe", when(has_variance, annualize(mean / sqrt(variance)))
    )
    rank_window = Window.partitionBy(*RUN_KEY, "year").orderBy(
        F.round("train_sharpe", REPORT_DECIMALS).desc(), "setting_id"
    )
    return (
        scores.dropna(subset="train_sharpe")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") == 1)
        .select(
            "run_id",
            "year",
            "setting_id",
            "train_sharpe",
            "n_days",
            "test_sharpe",
            "test_return",
        )
    )


def calibrate_target_vol(
    runs: DataFrame,
    forecasts: DataFrame,
    prices: DataFrame,
    desired_vol: float = TARGET_VOL,
) -> DataFrame:
    """Find the lowest target at which each run realizes `desired_vol` under its leverage cap.

    A day's squared return is constant while its weight is capped and proportional to the squared
    target otherwise. Realized variance is therefore an increasing, piecewise linear function of the
    squared target, with a knot wherever a day's weight reaches the cap. A single sorted pass
    evaluates all knots and the result is interpolated, so no iterative solver is needed.
    """
    days = _get_sizing_inputs(runs, forecasts, prices).dropna(subset="simple_return")

    def variance_term(weight: Column) -> Column:
        return F.pow(weight * col("simple_return"), 2) * TRADING_DAYS

    cap = col("weight_clip")
    knot = col("weight_clip") * col("signal")
    in_range = (knot > LOWEST_TARGET) & (knot < HIGHEST_TARGET)
    # Check whether the cap binds between the lowest target and the day's knot (or the highest
    # target, if the knot is out of range).
    midpoint = (LOWEST_TARGET + when(in_range, knot).otherwise(HIGHEST_TARGET)) / 2
    is_capped = target_weight("signal", midpoint) == cap
    change_sign = when(in_range, when(is_capped, -1).otherwise(1))
    capped_term = variance_term(cap)
    uncapped_slope = variance_term(try_divide(lit(1.0), "signal"))
    terms = days.select(
        *RUN_KEY,
        when(in_range, knot * knot).alias("knot"),
        when(is_capped, capped_term).otherwise(0.0).alias("level"),
        when(~is_capped, uncapped_slope).otherwise(0.0).alias("slope"),
        (change_sign * capped_term).alias("level_change"),
        (-change_sign * uncapped_slope).alias("slope_change"),
        variance_term(target_weight("signal", LOWEST_TARGET)).alias("least"),
        variance_term(target_weight("signal", HIGHEST_TARGET)).alias("most"),
    )

    knot_window = Window.partitionBy(*RUN_KEY).orderBy("knot")
    cumulative_frame = knot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = knot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intercept, slope = (
        F.sum(name).over(full_frame) + F.sum(f"{name}_change").over(cumulative_frame)
        for name in ("level", "slope")
    )
    curve = terms.withColumn(
        "variance", (intercept + slope * col("knot")) / count("*").over(full_frame)
    )
    return _interpolate_target_vol(curve, desired_vol)


def _interpolate_target_vol(curve: DataFrame, desired_vol: float) -> DataFrame:
    """Interpolate the target between the two knots that bracket the desired variance."""
    desired_variance = desired_vol**2
    point = struct("knot", "variance")
    meets_target = col("variance") >= desired_variance

    def build_endpoint(target: float, variance_col: str) -> Column:
        return struct(lit(target**2).alias("knot"), avg(variance_col).alias("variance"))

    brackets = curve.groupBy(*RUN_KEY).agg(
        count("*").alias("n_days"),
        sqrt(avg("least")).alias("least_vol"),
        sqrt(avg("most")).alias("most_vol"),
        coalesce(
            F.max(when(~meets_target, point)), build_endpoint(LOWEST_TARGET, "least")
        ).alias("below"),
        coalesce(
            F.min(when(meets_target, point)), build_endpoint(HIGHEST_TARGET, "most")
        ).alias("above"),
    )
    below, above = col("below"), col("above")
    fraction = try_divide(
        desired_variance - below.variance, above.variance - below.variance
    )
    is_reachable = col("most_vol") >= desired_vol
    target = (
        when(~is_reachable, HIGHEST_TARGET)
        .when(col("least_vol") >= desired_vol, LOWEST_TARGET)
        .otherwise(sqrt(below.knot + fraction * (above.knot - below.knot)))
    )
    achieved_vol = least(greatest("least_vol", lit(desired_vol)), "most_vol")
    return brackets.select(
        *RUN_KEY,
        "n_days",
        is_reachable.alias("reached"),
        target.alias("calibrated_target"),
        achieved_vol.alias("achieved_vol"),
    )
