"""Queries that plan, fit and replay GARCH(1,1) models."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.execution import cached, new_scratch_path
from evenkeel.functions.series import RUN_KEY, TICKER_DATE_KEY
from evenkeel.jobs import end_to_end, forecast, ingest, loading
from evenkeel.jobs.runs import read_run_days
from evenkeel.operators import bars, forecast_reports, garch, registry, walk_forward
from evenkeel.plans.inputs import read_backtest_tables, create_scratch_store
from evenkeel.sources.store import Store
from evenkeel.sources.tables import (
    DAILY_BARS,
    FORECASTS,
    PARAMETERS,
    PRICES,
    PRICES_STAGING,
)

WEEKLY = 5

_FORECAST = ["forecasted_vol", *PARAMETERS, "persistence", "refit_day"]


def history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each ticker's history against the training window and count possible forecasts."""
    return walk_forward.check_history_length(PRICES.read(spark, data_dir))


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each forecast day's training window under weekly refits to rule out look-ahead bias."""
    return walk_forward.training_windows(
        PRICES.read(spark, data_dir), refit_every=WEEKLY
    )


def walk_forward_garch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day-ahead forecasts with daily refits and write them with their reports."""
    forecasts = forecast.walk_forward_garch(
        PRICES.read(spark, data_dir), new_scratch_path(spark, "garch")
    )
    return forecasts.select(*TICKER_DATE_KEY, "log_return", *_FORECAST)


def walk_forward_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day-ahead forecasts, refitting every five trading days."""
    fits = walk_forward.walk_forward_garch(
        PRICES.read(spark, data_dir), refit_every=WEEKLY
    )
    return fits.select(*TICKER_DATE_KEY, *_FORECAST)


def convergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and first date of daily fits that failed to converge, per ticker."""
    fits = walk_forward.walk_forward_garch(PRICES.read(spark, data_dir))
    return forecast_reports.convergence_report(fits)


def garch_window_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's best training window (one to three years) by out-of-sample loss."""
    return walk_forward.window_search(PRICES.read(spark, data_dir))


def next_day_garch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on each ticker's latest window and forecast the next trading day."""
    fits = garch.next_day_garch(PRICES.read(spark, data_dir))
    value_columns = [*PARAMETERS, "persistence", "log_likelihood", "forecasted_vol"]
    return fits.select("ticker", "as_of", *value_columns)


def pooled_garch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker using a shared alpha and beta fitted across all tickers."""
    fits = garch.pooled_garch(PRICES.read(spark, data_dir))
    return fits.select(
        "ticker", "n_returns", *PARAMETERS, "log_likelihood", "forecasted_vol"
    )


def replay_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored forecast from its parameters and the current prices."""
    return garch.replay_forecasts(*read_backtest_tables(spark, data_dir))


def extend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged prices, extend each ticker's latest run and return the new forecasts."""
    location = create_scratch_store(spark, data_dir, *loading.CORE_TABLES)
    loading.upsert_prices(PRICES_STAGING.read(spark, data_dir), location)
    return forecast.extend_runs(spark, location)


def bars_to_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on raw bars with daily refits, storing one scored run per ticker."""
    raw_bars = DAILY_BARS.read(spark, data_dir)
    return end_to_end.bars_to_evaluation(raw_bars, new_scratch_path(spark, "study"))


def study_chosen_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for liquid tickers and return the new forecasts, weights and metrics."""
    raw_bars = DAILY_BARS.read(spark, data_dir)
    output_dir = new_scratch_path(spark, "study")
    location = create_scratch_store(spark, data_dir, *loading.CORE_TABLES)
    with cached(
        bars.find_liquid_tickers(bars.prices_from_bars(raw_bars)), at_once=False
    ) as tickers:
        new_runs = end_to_end.bars_to_evaluation(
            raw_bars, output_dir, tickers=tickers, location=location
        )
    value_columns = [
        "log_return",
        "forecasted_vol",
        *PARAMETERS,
        "weight",
        *registry.METRICS,
    ]
    return read_run_days(Store(spark, location), new_runs).select(
        *TICKER_DATE_KEY, "run_id", *value_columns
    )


def load_job_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ingest and forecast jobs' CSV output and return stored prices with new forecasts."""
    output_dir = new_scratch_path(spark, "steps")
    prices = ingest.ingest_prices(DAILY_BARS.read(spark, data_dir), output_dir)
    with cached(prices, at_once=False):
        forecast.walk_forward_garch(prices, output_dir)
    location = create_scratch_store(spark, data_dir, *loading.CORE_TABLES)
    merged_prices = loading.load_price_folder(spark, f"{output_dir}/prices", location)
    loading.load_forecast_folder(spark, f"{output_dir}/garch_forecasts", location)
    new_forecasts = Store(spark, location).last_written(FORECASTS)
    return merged_prices.join(new_forecasts, TICKER_DATE_KEY, "left").select(
        *PRICES.columns, "run_id", *_FORECAST
    )


def nightly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each ticker's latest run from the bar feed; return new days, weights and metrics."""
    location = create_scratch_store(spark, data_dir, *loading.CORE_TABLES)
    extended_runs = end_to_end.nightly_update(
        DAILY_BARS.read(spark, data_dir), location
    )
    run_days = read_run_days(Store(spark, location), extended_runs).join(
        extended_runs, RUN_KEY
    )
    value_columns = [
        "forecasted_vol",
        *PARAMETERS,
        "refit_day",
        "weight",
        *registry.METRICS,
    ]
    return run_days.filter("date >= first_new_date").select(
        *RUN_KEY, "date", "log_return", *value_columns
    )
