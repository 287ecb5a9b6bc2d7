"""Queries that ingest, correct and audit prices."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from evenkeel.execution import new_scratch_path
from evenkeel.functions.series import TICKER_DATE_KEY
from evenkeel.jobs import ingest, loading
from evenkeel.operators import bars, hindsight, price_quality
from evenkeel.plans.inputs import create_scratch_store
from evenkeel.sources import deliveries
from evenkeel.sources.tables import (
    BAR_DOWNLOADS,
    BAR_VALUES,
    DAILY_BARS,
    PRICE_FILES,
    PRICES,
    PRICES_STAGING,
)

SCAN_END = datetime.date(2025, 6, 2)


def flatten_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten provider responses into typed bars, recording requests without bars as errors."""
    downloads = BAR_DOWNLOADS.read(spark, data_dir)
    return ingest.flatten_downloads(downloads, new_scratch_path(spark, "downloads"))


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each bar from 2015 through May 2025."""
    current_bars = bars.scan_bars(DAILY_BARS.read(spark, data_dir), end=SCAN_END)
    return current_bars.select(*TICKER_DATE_KEY, "bar_id", *BAR_VALUES)


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw bars to price files with log returns and read the files back."""
    return ingest.ingest_prices(
        DAILY_BARS.read(spark, data_dir), new_scratch_path(spark, "ingest")
    )


def append_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily incremental ingest and return the appended price rows."""
    location = create_scratch_store(spark, data_dir, PRICES)
    return ingest.append_new_bars(DAILY_BARS.read(spark, data_dir), location)


def audit_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming price file and its header without loading it."""
    checked_files = deliveries.check_price_files(PRICE_FILES.read(spark, data_dir))
    return checked_files.select("file_id", "ticker", "n_lines", "header_ok", "status")


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid price files and return the updated price table."""
    location = create_scratch_store(spark, data_dir, PRICES)
    return loading.load_prices(PRICE_FILES.read(spark, data_dir), location).select(
        *PRICES.columns
    )


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid correction batches and return the price table with each row's source batch."""
    location = create_scratch_store(spark, data_dir, PRICES)
    return loading.upsert_prices(PRICES_STAGING.read(spark, data_dir), location)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of inserts and updates from the staged batches."""
    location = create_scratch_store(spark, data_dir, PRICES)
    return loading.log_price_revisions(PRICES_STAGING.read(spark, data_dir), location)


def hindsight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare point-in-time 21-day volatility at the end of each day with its restated value."""
    return hindsight.hindsight_audit(DAILY_BARS.read(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stored returns per ticker: date range, missing values, mean, stddev and outliers."""
    return price_quality.quality_report(PRICES.read(spark, data_dir))


def extreme_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored price rows with an absolute log return above 10%."""
    return price_quality.extreme_returns(PRICES.read(spark, data_dir))


def audit_stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored price rows with missing or invalid values, or returns inconsistent with closes."""
    return price_quality.find_price_issues(PRICES.read(spark, data_dir))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days in each ticker's history, which row-based windows would hide."""
    return price_quality.find_calendar_gaps(PRICES.read(spark, data_dir))


def suspected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored returns that suggest an unadjusted stock split rather than a market move."""
    return price_quality.find_suspected_splits(PRICES.read(spark, data_dir))


def stale_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of five or more consecutive zero returns, which drive forecasts toward zero."""
    return price_quality.find_stale_periods(PRICES.read(spark, data_dir))
