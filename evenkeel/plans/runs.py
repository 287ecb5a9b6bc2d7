"""Queries that create the store and register, size, score and delete runs in it."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.execution import new_scratch_path
from evenkeel.functions.series import RUN_KEY
from evenkeel.jobs import end_to_end, loading, runs
from evenkeel.operators import backtest, constraints, registry, sizing
from evenkeel.plans.inputs import read_tables, create_scratch_store
from evenkeel.sources.store import Store
from evenkeel.sources.tables import (
    FORECAST_FILES,
    FORECASTS,
    MODEL_SETTINGS,
    PRICE_FILES,
    PRICES_STAGING,
    RUN_EDITS,
    RUNS,
    SIZING,
)


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the store twice to exercise idempotency and return row and null counts per column."""
    location = new_scratch_path(spark, "store")
    # Infer the schemas from the files so the job can validate them against the declared ones.
    input_dfs = [
        spark.read.parquet(table.path(data_dir)) for table in loading.CORE_TABLES
    ]
    loading.create_store(*input_dfs, location)
    store = loading.create_store(*input_dfs, location)
    return constraints.null_counts(
        {table: store.read(table) for table in loading.CORE_TABLES}
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary-key, not-null, length and foreign-key violations in stored and staged data."""
    tables = [*constraints.ROW_CONSTRAINTS, RUN_EDITS]
    return constraints.check_constraints(
        {table: table.read(spark, data_dir) for table in tables}
    )


def load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid forecast files and return the inserted forecasts with their new run ids."""
    location = create_scratch_store(spark, data_dir, RUNS, FORECASTS)
    loaded_files_df = loading.load_forecasts(
        FORECAST_FILES.read(spark, data_dir), location
    )
    inserted_df = Store(spark, location).last_written(FORECASTS)
    return inserted_df.join(loaded_files_df, "run_id").select(
        "file_id", *FORECASTS.columns
    )


def register_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid forecast files and return the new registry rows."""
    location = create_scratch_store(spark, data_dir, RUNS)
    loaded_files_df = loading.load_forecasts(
        FORECAST_FILES.read(spark, data_dir), location
    )
    inserted_df = (
        Store(spark, location).last_written(RUNS).join(loaded_files_df, "run_id")
    )
    coverage_cols = ["start_date", "end_date", "n_forecasts"]
    return inserted_df.select(
        "file_id", *RUN_KEY, *MODEL_SETTINGS, *coverage_cols, *SIZING, *registry.METRICS
    )


def files_to_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process price and forecast files end to end, storing one scored run per forecast file."""
    location = create_scratch_store(spark, data_dir, *loading.CORE_TABLES)
    price_files_df, forecast_files_df = read_tables(
        spark, data_dir, PRICE_FILES, FORECAST_FILES
    )
    return end_to_end.run_files_pipeline(price_files_df, forecast_files_df, location)


def size_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size the latest run with the default volatility target and cap; return its stored weights."""
    location = create_scratch_store(spark, data_dir, RUNS, FORECASTS)
    return runs.size_latest_run(spark, location).select(*sizing.WEIGHT_COLUMNS)


def size_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size each run with its own settings and return the stored weights."""
    location = create_scratch_store(spark, data_dir, RUNS, FORECASTS)
    return runs.size_all_runs(spark, location).select(*sizing.WEIGHT_COLUMNS)


def preview_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest five weights of each run."""
    return sizing.preview_weights(*read_tables(spark, data_dir, RUNS, FORECASTS))


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest run with its current and next weight."""
    return sizing.get_latest_positions(*read_tables(spark, data_dir, RUNS, FORECASTS))


def resize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply resize requests and return the new settings and weights of the affected runs."""
    location = create_scratch_store(spark, data_dir, RUNS, FORECASTS)
    resized_df = runs.resize_runs(RUN_EDITS.read(spark, data_dir), location)
    return resized_df.select(*RUN_KEY, "date", *SIZING, "weight_raw", "weight")


def delete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all delete requests and return the remaining runs with their forecast counts."""
    location = create_scratch_store(spark, data_dir, RUNS, FORECASTS)
    store = runs.delete_runs(RUN_EDITS.read(spark, data_dir), location)
    return registry.forecast_counts(store.read(RUNS), store.read(FORECASTS))


def evaluate_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest run's metrics and return its rounded scores against buy-and-hold."""
    return runs.evaluate_latest_run(
        spark, create_scratch_store(spark, data_dir, *loading.CORE_TABLES)
    )


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings and metrics of the run with the highest id."""
    return registry.get_latest_run(RUNS.read(spark, data_dir))


def persist_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run's unrounded metrics to the registry and return the updated registry."""
    updated_df = runs.evaluate_all_runs(
        spark, create_scratch_store(spark, data_dir, *loading.CORE_TABLES)
    )
    return updated_df.select(*RUN_KEY, *MODEL_SETTINGS, *SIZING, *registry.METRICS)


def rescore_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute scores for only the runs affected by the staged price corrections."""
    location = create_scratch_store(spark, data_dir, *loading.CORE_TABLES)
    scores_df = runs.rescore_after_corrections(
        PRICES_STAGING.read(spark, data_dir), location
    )
    metric_cols = ["n_changed", "n_days", "old_sharpe", *backtest.FIGURES]
    return backtest.select_strategy_metrics(scores_df).select(*RUN_KEY, *metric_cols)
