"""Queries on realized volatility, the baseline that the model is evaluated against."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.execution import new_scratch_path
from evenkeel.jobs.baseline import baseline_from_files
from evenkeel.operators import backtest, volatility
from evenkeel.sources.tables import PRICE_FILES, PRICES


def baseline_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 21-day volatility to the raw price file records and write them out with a report."""
    records = baseline_from_files(
        PRICE_FILES.read(spark, data_dir), new_scratch_path(spark, "baseline")
    )
    return records.select(
        "file_id", "line_no", "ticker", "date", "log_return", "realized_vol"
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 21-day annualized volatility for every stored ticker."""
    return volatility.realized_volatility(
        volatility.daily_returns(PRICES.read(spark, data_dir))
    )


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous day's 21-day volatility as each day's forecast."""
    return volatility.naive_forecast(PRICES.read(spark, data_dir))


def volatility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize realized volatility per ticker: range, latest value and lag-1 autocorrelations."""
    return volatility.volatility_report(realized_volatility(spark, data_dir))


def volatility_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each ticker's returns and squared returns at lags 1 to 21."""
    return volatility.volatility_clustering(PRICES.read(spark, data_dir))


def baseline_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score naive forecast windows from a week to a year and flag the best for each ticker."""
    return volatility.baseline_window_sweep(PRICES.read(spark, data_dir))


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each ticker using the naive forecast for position sizing."""
    return backtest.baseline_backtest(PRICES.read(spark, data_dir))
