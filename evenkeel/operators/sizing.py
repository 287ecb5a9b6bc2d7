"""Convert volatility forecasts into position weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, min_by, row_number, when

from evenkeel.defaults import PREVIEW_ROWS
from evenkeel.functions.finance import target_weight
from evenkeel.functions.numeric import finite
from evenkeel.functions.series import RUN_KEY, window_by_date, window_by_date_desc
from evenkeel.operators.registry import get_latest_run_per_ticker, with_default_sizing
from evenkeel.sources.tables import SIZING

WEIGHT_COLUMNS = [*RUN_KEY, "date", "forecasted_vol", "weight_raw", "weight"]


def resolve_run_settings(runs: DataFrame) -> DataFrame:
    """Return each run's id and ticker with its effective volatility target and weight cap."""
    return with_default_sizing(runs).select(*RUN_KEY, *SIZING)


def with_target_weights(forecasts: DataFrame) -> DataFrame:
    """Add `weight_raw`, the capped weight computed from each row's forecast, target and cap."""
    forecasts = forecasts.withColumn("forecasted_vol", finite("forecasted_vol"))
    return forecasts.withColumn("weight_raw", target_weight())


def lag_weights(forecasts: DataFrame, series: Sequence[str] = RUN_KEY) -> DataFrame:
    """Add `weight`, the position held each day, by lagging `weight_raw` one row.

    A forecast already excludes its own day, so a position is based on data that is two days old.
    """
    return forecasts.withColumn(
        "weight", lag("weight_raw").over(window_by_date(series))
    )


def size_forecasts(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add `weight_raw` and `weight` to the forecasts. Both are null if the run is not in `runs`."""
    settings = resolve_run_settings(runs).drop("ticker")
    return lag_weights(
        with_target_weights(forecasts.join(settings, "run_id", "left"))
    ).drop(*SIZING)


def preview_weights(
    runs: DataFrame, forecasts: DataFrame, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the earliest `n` weights of each run, with a 1-based row number in `position`."""
    numbered = forecasts.withColumn(
        "position", row_number().over(window_by_date(RUN_KEY))
    )
    earliest = numbered.filter(col("position") <= n).join(
        resolve_run_settings(runs), RUN_KEY
    )
    return lag_weights(with_target_weights(earliest)).select(
        "run_id", "position", *WEIGHT_COLUMNS[1:]
    )


def get_latest_positions(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the current weight, next weight and rebalancing trade for each ticker's latest run."""
    ranked = forecasts.withColumn(
        "age", row_number().over(window_by_date_desc(RUN_KEY))
    )
    latest_forecasts = (
        ranked.filter(col("age") <= 2)
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("n_seen"),
            F.max("date").alias("as_of"),
            finite(max_by("forecasted_vol", "date")).alias("forecasted_vol"),
            finite(min_by("forecasted_vol", "date")).alias("previous_vol"),
        )
    )
    current_weight = when(col("n_seen") == 2, target_weight("previous_vol"))
    next_weight = when(col("n_seen") >= 1, target_weight())
    latest_runs = with_default_sizing(get_latest_run_per_ticker(runs))
    return latest_runs.join(latest_forecasts, RUN_KEY, "left").select(
        "ticker",
        "run_id",
        "window_size",
        "refit_every",
        *SIZING,
        "as_of",
        "forecasted_vol",
        current_weight.alias("weight"),
        next_weight.alias("next_weight"),
        (next_weight - current_weight).alias("trade"),
    )
