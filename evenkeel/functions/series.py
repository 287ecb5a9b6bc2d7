"""Key columns and window specs for daily time series.

A series is one ticker's prices or one run's forecasts. It has at most one row per date, so its
window partition is bounded by the date range regardless of table size. Forecast windows are never
partitioned by ticker alone, because a ticker can have any number of runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import collect_list, desc, row_number, sort_array, struct

TICKER_KEY = ["ticker"]
RUN_KEY = ["run_id", "ticker"]
TICKER_DATE_KEY = ["ticker", "date"]


def window_by_date(partition_keys: Sequence[str]) -> WindowSpec:
    """Return a window over each series, ordered by date ascending."""
    return Window.partitionBy(*partition_keys).orderBy("date")


def window_by_date_desc(partition_keys: Sequence[str]) -> WindowSpec:
    """Return a window over each series, ordered by date descending."""
    return Window.partitionBy(*partition_keys).orderBy(desc("date"))


def expanding_window(partition_keys: Sequence[str]) -> WindowSpec:
    """Return a window over the current row and all preceding rows in its series."""
    return window_by_date(partition_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def preceding_window(partition_keys: Sequence[str]) -> WindowSpec:
    """Return a window over all preceding rows in the series, excluding the current row."""
    return window_by_date(partition_keys).rowsBetween(Window.unboundedPreceding, -1)


def row_index(partition_keys: Sequence[str]) -> Column:
    """Return the zero-based row index within each series, ordered by date."""
    return row_number().over(window_by_date(partition_keys)) - 1


def collect_sorted_by_date(*columns: str) -> Column:
    """Aggregate all or part of one series into a sorted array of (`date`, *`columns`) structs."""
    return sort_array(collect_list(struct("date", *columns)))
