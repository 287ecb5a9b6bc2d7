"""Reports on model output: forecasts, fitted parameters and refit schedules."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    max_by,
    mode,
    sequence,
    sqrt,
    try_mod,
    when,
)

from evenkeel.defaults import TRADING_DAYS
from evenkeel.functions.finance import daily_variance
from evenkeel.functions.numeric import finite, nullify_non_finite
from evenkeel.functions.series import (
    RUN_KEY,
    TICKER_KEY,
    preceding_window,
    row_index,
    expanding_window,
)

HORIZONS = (1, 5, 21, 63)


def _is_nonstationary() -> Column:
    """Return whether the row's persistence is at least 1, meaning shocks never decay."""
    return (col("persistence") >= 1).eqNullSafe(True)


def garch_report(forecasts: DataFrame, key_cols: Sequence[str] = RUN_KEY) -> DataFrame:
    """Summarize the date range, forecasts, mean parameters and stationarity of each series."""
    report = (
        nullify_non_finite(forecasts)
        .groupBy(*key_cols)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("n_forecasts"),
            count_if("refit_day").alias("n_refits"),
            avg("forecasted_vol").alias("mean_vol"),
            F.min("forecasted_vol").alias("min_vol"),
            F.max("forecasted_vol").alias("max_vol"),
            max_by("forecasted_vol", "date").alias("latest_vol"),
            *[
                avg(name).alias(f"mean_{name}")
                for name in ("alpha", "beta", "persistence")
            ],
            count_if(_is_nonstationary()).alias("n_nonstationary"),
        )
    )
    return report.withColumn("stationary", col("n_nonstationary") == 0)


def convergence_report(
    fits: DataFrame, key_cols: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Count fits and convergence failures per series, and report the first failure date."""
    failed = ~col("converged")
    return fits.groupBy(*key_cols).agg(
        count("converged").alias("n_fits"),
        count_if(failed).alias("n_not_converged"),
        F.min(when(failed, col("date"))).alias("first_not_converged"),
    )


def find_nonstationary_fits(
    forecasts: DataFrame, key_cols: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return days with persistence >= 1, with the start and length of their consecutive streak."""
    streak_id = count_if(~_is_nonstationary()).over(expanding_window(key_cols))
    nonstationary = (
        nullify_non_finite(forecasts)
        .withColumn("spell", streak_id)
        .filter(_is_nonstationary())
    )
    streak_window = Window.partitionBy(*key_cols, "spell")
    return nonstationary.select(
        *key_cols,
        "date",
        "alpha",
        "beta",
        "persistence",
        F.min("date").over(streak_window).alias("spell_start"),
        count("*").over(streak_window).alias("spell_days"),
    )


def volatility_outlook(
    forecasts: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Project each run's latest valid forecast over the given horizons, in days.

    `long_run_vol` and `half_life` give the level and speed of mean reversion. Both are null for
    nonstationary models.
    """
    input_cols = ["forecasted_vol", "omega", "persistence"]
    vol, omega, persistence = map(col, input_cols)
    latest = (
        nullify_non_finite(forecasts)
        .filter((vol > 0) & (omega > 0) & (persistence > 0))
        .groupBy(*RUN_KEY)
        .agg(
            F.max("date").alias("as_of"),
            *[max_by(name, "date").alias(name) for name in input_cols],
        )
    )
    # Cumulative variance over k days is S(k) = S(1) + (k - 1) * omega + persistence * S(k - 1).
    # Use the recurrence because the closed form is numerically unstable for persistence near 1.
    cumulative_variance = aggregate(
        sequence(lit(0), col("horizon") - 1),
        lit(0.0),
        lambda acc, step: daily_variance(vol) + step * omega + persistence * acc,
    )
    is_stationary = persistence < 1
    return latest.withColumn("horizon", explode(lit(list(horizons)))).select(
        *RUN_KEY,
        "horizon",
        "as_of",
        finite(sqrt(TRADING_DAYS * cumulative_variance / col("horizon"))).alias(
            "expected_vol"
        ),
        when(is_stationary, sqrt(TRADING_DAYS * omega / (1 - persistence))).alias(
            "long_run_vol"
        ),
        when(is_stationary, math.log(0.5) / log(persistence)).alias("half_life"),
    )


def audit_refit_settings(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compare each run's observed refit interval with its registered `refit_every`.

    `observed_refit` is the most common interval between refit days, or the shortest one in a tie.
    """
    numbered = forecasts.withColumn("step", row_index(RUN_KEY))
    days = runs.select(*RUN_KEY, "refit_every").join(numbered, RUN_KEY, "left")
    refit_step = when(col("refit_day"), col("step"))
    is_scheduled = try_mod("step", "refit_every") == 0
    n_off_schedule = count_if(col("refit_day") != is_scheduled)
    return (
        days.withColumn(
            "distance", refit_step - F.max(refit_step).over(preceding_window(RUN_KEY))
        )
        .groupBy(*RUN_KEY, "refit_every")
        .agg(
            count("step").alias("n_forecasts"),
            mode("distance", deterministic=True).alias("observed_refit"),
            when(col("refit_every") >= 1, n_off_schedule).alias("n_off_schedule"),
        )
    )
