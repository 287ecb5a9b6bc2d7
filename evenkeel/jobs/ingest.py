"""Jobs that convert the provider's bars into prices."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from evenkeel.defaults import HISTORY_START
from evenkeel.execution import cached, run_concurrently
from evenkeel.operators import bars
from evenkeel.operators.price_quality import extreme_returns, quality_report
from evenkeel.sources.csv_files import read_csv, write_csv
from evenkeel.sources.filesystem import Folder
from evenkeel.sources.store import Store, append, overwrite
from evenkeel.sources.tables import PRICES, Table

SKIPPED_TICKERS = Table(
    "left_out_tickers", {"ticker": "string", "reason": "string"}, ("ticker",)
)


def flatten_downloads(downloads: DataFrame, output: str) -> DataFrame:
    """Write the provider's responses as typed bars and report requests that returned no bars.

    Overwrites `bars` and `errors` under `output` and returns the written bars.
    """
    spark = downloads.sparkSession
    bars_df = bars.flatten_downloads(downloads)
    Folder(spark, f"{output}/bars").vacate()
    run_concurrently(
        spark,
        lambda: bars_df.write.parquet(f"{output}/bars"),
        lambda: write_csv(
            bars.find_empty_downloads(downloads, bars_df), f"{output}/errors"
        ),
    )
    return spark.read.schema(bars_df.schema).parquet(f"{output}/bars")


def ingest_prices(
    raw_bars: DataFrame,
    output: str,
    tickers: Sequence[str] | None = None,
    start: datetime.date = HISTORY_START,
    end: datetime.date | None = None,
) -> DataFrame:
    """Convert raw bars into price files with log returns and write data quality reports.

    Overwrites `prices`, `quality_report` and `extreme_returns` under `output` and returns the
    written prices. Raises ValueError without modifying `output` if no bars match the filters.
    """
    with cached(bars.prices_from_bars(raw_bars, tickers, start, end)) as prices:
        write_price_files(prices, output)
    return read_price_files(raw_bars.sparkSession, output)


def write_price_files(prices: DataFrame, output: str) -> None:
    """Overwrite `prices`, `quality_report` and `extreme_returns` under `output`."""
    run_concurrently(
        prices.sparkSession,
        lambda: write_csv(prices, f"{output}/prices"),
        lambda: write_csv(quality_report(prices), f"{output}/quality_report"),
        lambda: write_csv(extreme_returns(prices), f"{output}/extreme_returns"),
    )


def read_price_files(spark: SparkSession, output: str) -> DataFrame:
    """Read the prices that `write_price_files` wrote under `output`."""
    return read_csv(spark, f"{output}/prices", PRICES.schema)


def append_new_bars(
    raw_bars: DataFrame, location: str, start: datetime.date = HISTORY_START
) -> DataFrame:
    """Append bars that are newer than the stored prices and return the appended rows.

    Tickers that exceed the store's length limit are recorded in its `left_out_tickers` table.
    """
    store = Store(raw_bars.sparkSession, location)
    store.commit(
        append(
            PRICES, bars.get_incremental_prices(raw_bars, store.read(PRICES), start)
        ),
        overwrite(SKIPPED_TICKERS, bars.find_overlong_tickers(raw_bars)),
    )
    return store.last_written(PRICES).select(*PRICES.columns)
