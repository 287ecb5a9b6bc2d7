"""Queries that analyze the stored forecasts."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.execution import new_scratch_path
from evenkeel.jobs import forecast
from evenkeel.operators import (
    distributions,
    forecast_reports,
    run_comparison,
    significance,
)
from evenkeel.operators import forecast_accuracy as accuracy
from evenkeel.plans.inputs import read_backtest_tables, read_tables
from evenkeel.sources.tables import FORECASTS, PRICES, RUNS


def garch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's forecasts and mean parameters, with a stationarity flag."""
    return forecast_reports.garch_report(FORECASTS.read(spark, data_dir))


def nonstationary_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecast days with persistence >= 1 and the length of each consecutive period."""
    return forecast_reports.find_nonstationary_fits(FORECASTS.read(spark, data_dir))


def volatility_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each run's latest forecast up to a quarter ahead."""
    return forecast_reports.volatility_outlook(FORECASTS.read(spark, data_dir))


def audit_refit_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's registered refit interval with the refit days in its forecasts."""
    return forecast_reports.audit_refit_settings(
        *read_tables(spark, data_dir, RUNS, FORECASTS)
    )


def export_forecast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecasts to prices, export one loadable CSV file per run and read the files back."""
    forecasts, prices = read_tables(spark, data_dir, FORECASTS, PRICES)
    return forecast.export_forecast_files(
        forecasts, prices, new_scratch_path(spark, "export")
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's forecasts with those of the previous run for the same ticker."""
    return run_comparison.compare_runs(*read_tables(spark, data_dir, RUNS, FORECASTS))


def duplicate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that are duplicate loads of the same forecasts."""
    return run_comparison.find_duplicate_runs(
        *read_tables(spark, data_dir, RUNS, FORECASTS)
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's forecast accuracy with the naive baseline on the same days."""
    return accuracy.forecast_accuracy(*read_backtest_tables(spark, data_dir))


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each run's standardized returns fit a standard normal distribution."""
    return accuracy.residual_diagnostics(*read_backtest_tables(spark, data_dir))


def forecast_gain_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the statistical significance of each run's loss reduction over the naive baseline."""
    return significance.forecast_gain_significance(
        *read_backtest_tables(spark, data_dir)
    )


def loss_limit_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each run's 1% value at risk (VaR) for breach rate and breach independence."""
    return significance.run_var_backtests(*read_backtest_tables(spark, data_dir))


def forecast_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a blend of GARCH and naive forecasts across all runs, testing on each following year."""
    return accuracy.forecast_blend(*read_tables(spark, data_dir, FORECASTS, PRICES))


def forecast_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of forecast volatility, per month and overall."""
    return distributions.forecast_quantiles(FORECASTS.read(spark, data_dir))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts of tickers, runs and ticker-days with a forecast, per year and overall."""
    return distributions.forecast_coverage(FORECASTS.read(spark, data_dir))
