"""Run registry operations: look up runs, assign run ids, and update settings and metrics."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    monotonically_increasing_id,
    xxhash64,
)

from evenkeel.defaults import TARGET_VOL, WEIGHT_CLIP
from evenkeel.functions.numeric import finite
from evenkeel.sources.tables import PARAMETERS, RUNS, SIZING

# Maps each registry column to the strategy metric it stores.
METRICS = {
    "sharpe_ratio": "strat_sharpe",
    "max_drawdown": "strat_max_drawdown",
    "calmar_ratio": "strat_calmar",
}


def get_latest_run(runs: DataFrame) -> DataFrame:
    """Return the settings and metrics of the run with the highest id."""
    summary = runs.select(
        "run_id", "ticker", "window_size", "refit_every", *SIZING, *METRICS
    )
    return summary.orderBy(desc("run_id")).limit(1)


def get_latest_run_per_ticker(runs: DataFrame) -> DataFrame:
    """Return the run with the highest id for each ticker."""
    latest_cols = [
        max_by(name, "run_id").alias(name) for name in runs.columns if name != "ticker"
    ]
    return runs.groupBy("ticker").agg(*latest_cols)


def select_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter `df` to the rows whose `run_id` appears in `runs`."""
    return df.join(runs.select("run_id"), "run_id", "left_semi")


def assign_run_ids(candidates: DataFrame, order: str, max_run_id: int) -> DataFrame:
    """Add a `run_id` that exceeds `max_run_id` and increases with the unique column `order`.

    The sort is distributed, so ids have gaps between partitions. Write the result before
    reusing it: recomputing it may assign different ids.
    """
    run_id = monotonically_increasing_id() + max_run_id + 1
    return candidates.orderBy(order).withColumn("run_id", run_id)


def fingerprint_forecasts(forecasts: DataFrame, **settings: float) -> DataFrame:
    """Return each ticker's forecast date range, forecast count, settings and `edition`.

    `edition` is an order-independent hash of the forecasts, their returns and the settings.
    """
    setting_cols = {name: lit(value) for name, value in sorted(settings.items())}
    content_cols = ["date", "log_return", "forecasted_vol", *PARAMETERS, "refit_day"]
    fingerprints = forecasts.groupBy("ticker").agg(
        bit_xor(xxhash64(*setting_cols.values(), *content_cols)).alias("edition"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").alias("n_forecasts"),
    )
    return fingerprints.withColumns(setting_cols)


def as_new_runs(
    runs: DataFrame, created_at: datetime.datetime | None = None
) -> DataFrame:
    """Build registry rows with null sizing and metrics. `created_at` is UTC and defaults to now."""
    created_at = created_at or datetime.datetime.now(datetime.UTC)
    null_cols = {name: lit(None).cast("double") for name in (*SIZING, *METRICS)}
    created_ts = lit(created_at.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    return runs.withColumns({**null_cols, "created_at": created_ts}).select(
        *RUNS.columns
    )


def set_sizing(
    runs: DataFrame, target_vol: float = TARGET_VOL, weight_clip: float = WEIGHT_CLIP
) -> DataFrame:
    """Overwrite the volatility target and weight cap of every run."""
    return runs.withColumns(
        {"target_vol": lit(float(target_vol)), "weight_clip": lit(float(weight_clip))}
    )


def with_default_sizing(runs: DataFrame) -> DataFrame:
    """Replace null or non-finite volatility targets and weight caps with the defaults."""
    return runs.withColumns(
        {
            "target_vol": coalesce(finite("target_vol"), lit(TARGET_VOL)),
            "weight_clip": coalesce(finite("weight_clip"), lit(WEIGHT_CLIP)),
        }
    )


def apply_resize_requests(runs: DataFrame, edits: DataFrame) -> DataFrame:
    """Return runs with a resize request, applying the latest one. Nulls keep the current value."""
    requests = (
        edits.filter(col("kind") == "resize")
        .groupBy("run_id")
        .agg(*[finite(max_by(name, "edit_id")).alias(f"new_{name}") for name in SIZING])
    )
    settings = {name: coalesce(f"new_{name}", name) for name in SIZING}
    resized = runs.join(requests, "run_id").withColumns(settings)
    return with_default_sizing(resized).select(*runs.columns)


def find_runs_to_delete(runs: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the registered runs that have a delete request."""
    return select_runs(
        runs, edits.filter(col("kind") == "delete").select("run_id").distinct()
    )


def with_metrics(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the scored runs with updated strategy metrics. Nulls also overwrite stored values."""
    metrics = scores.select(
        "run_id", *[col(source).alias(name) for name, source in METRICS.items()]
    )
    return runs.drop(*METRICS).join(metrics, "run_id").select(*runs.columns)


def forecast_counts(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Count forecasts for every run id in either table. `ticker` is null for unregistered runs."""
    counts = forecasts.groupBy("run_id").agg(count("*").alias("n_forecasts"))
    return (
        runs.select("run_id", "ticker")
        .join(counts, "run_id", "full")
        .fillna(0, "n_forecasts")
    )
