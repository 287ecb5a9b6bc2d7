"""Queries that stream the input tables to completion and return the output table."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.jobs.end_to_end import get_scores_by_file
from evenkeel.operators.backtest import select_strategy_metrics
from evenkeel.plans.inputs import create_scratch_store
from evenkeel.sources.store import Store
from evenkeel.sources.tables import (
    DAILY_BARS,
    FORECAST_FILES,
    FORECASTS,
    PRICE_FILES,
    PRICES,
    RUNS,
)
from evenkeel.streaming import bars, files, runs, weights


def stream_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all price files and return the price table with each row's source file."""
    location = create_scratch_store(spark, data_dir, PRICES)
    files.stream_price_files(
        PRICE_FILES.read_stream(spark, data_dir), location
    ).awaitTermination()
    return Store(spark, location).read(files.SOURCED_PRICES)


def stream_forecast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the forecast files and return the run created from each, with its scores."""
    location = create_scratch_store(spark, data_dir, RUNS, PRICES)
    file_stream = FORECAST_FILES.read_stream(spark, data_dir)
    files.stream_forecast_files(file_stream, location).awaitTermination()
    return select_strategy_metrics(get_scores_by_file(Store(spark, location)))


def stream_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log returns and extreme-day flags from the bar stream."""
    location = create_scratch_store(spark, data_dir)
    bars.stream_log_returns(
        DAILY_BARS.read_stream(spark, data_dir), location
    ).awaitTermination()
    return Store(spark, location).read(bars.LIVE_RETURNS)


def stream_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's latest 21-day realized volatility from the bar stream."""
    location = create_scratch_store(spark, data_dir)
    bar_stream = DAILY_BARS.read_stream(spark, data_dir)
    bars.stream_realized_volatility(bar_stream, location).awaitTermination()
    return Store(spark, location).read(bars.LIVE_VOLATILITY)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late, blank and invalid-key bars in the stream per fetch date."""
    location = create_scratch_store(spark, data_dir)
    bars.stream_feed_health(
        DAILY_BARS.read_stream(spark, data_dir), location
    ).awaitTermination()
    return Store(spark, location).read(bars.FEED_HEALTH)


def stream_next_day_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's next-day forecast and raw weight as its returns arrive."""
    location = create_scratch_store(spark, data_dir, RUNS, FORECASTS)
    price_stream = PRICES.read_stream(spark, data_dir)
    weights.stream_next_day_weights(price_stream, location).awaitTermination()
    return Store(spark, location).read(weights.NEXT_DAY_WEIGHTS)


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's scores from the forecast stream."""
    location = create_scratch_store(spark, data_dir, RUNS, PRICES)
    runs.stream_run_metrics(
        FORECASTS.read_stream(spark, data_dir), location
    ).awaitTermination()
    return Store(spark, location).read(runs.LIVE_SCORES)


def stream_forecast_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream prices and forecasts and alert on moves beyond three forecast standard deviations."""
    location = create_scratch_store(spark, data_dir)
    price_stream = PRICES.read_stream(spark, data_dir)
    forecast_stream = FORECASTS.read_stream(spark, data_dir)
    runs.stream_forecast_breaches(
        price_stream, forecast_stream, location
    ).awaitTermination()
    return Store(spark, location).read(runs.BREACHES)
