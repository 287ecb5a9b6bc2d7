"""Data quality reports on missing, extreme and invalid values in a price table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    row_number,
    struct,
    when,
)

from evenkeel.defaults import EXTREME_RETURN, TRADING_DAYS
from evenkeel.functions.finance import is_extreme, log_return, volatility
from evenkeel.functions.numeric import nullify_non_finite, sample_stddev
from evenkeel.functions.series import (
    TICKER_KEY,
    TICKER_DATE_KEY,
    window_by_date,
    expanding_window,
)
from evenkeel.sources.tables import PRICE_VALUES

RETURN_TOLERANCE = 1e-6
# Common ratios for stock splits and reverse splits.
SPLIT_RATIOS = (2, 3, 4, 5, 6, 7, 8, 10, 15, 20, 25, 30, 40, 50, 100)
SPLIT_TOLERANCE = 0.05
STALE_DAYS = 5


def quality_report(
    prices: DataFrame,
    threshold: float = EXTREME_RETURN,
    trading_days: int = TRADING_DAYS,
) -> DataFrame:
    """Report each ticker's date range, return statistics, and missing and extreme return counts."""
    return (
        nullify_non_finite(prices)
        .groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("n_days"),
            count_if(col("log_return").isNull()).alias("n_missing"),
            avg("log_return").alias("mean_return"),
            sample_stddev("log_return").alias("std_return"),
            volatility("log_return", trading_days).alias("annualized_vol"),
            count_if(is_extreme("log_return", threshold)).alias("n_extreme"),
        )
    )


def extreme_returns(prices: DataFrame, threshold: float = EXTREME_RETURN) -> DataFrame:
    """Return the days whose absolute log return exceeds `threshold`, with a count per ticker."""
    returns = nullify_non_finite(prices.select(*TICKER_DATE_KEY, "log_return"))
    outliers = returns.filter(is_extreme("log_return", threshold))
    return outliers.withColumn(
        "n_extreme", count("*").over(Window.partitionBy("ticker"))
    )


def find_price_issues(
    prices: DataFrame, tolerance: float = RETURN_TOLERANCE
) -> DataFrame:
    """Validate prices and return one row per ticker, date and `issue`.

    The issues are a missing value, a non-positive price, a high or low that does not enclose
    the OHLC bar, and a return that is inconsistent with the stored closes.
    """
    bars = nullify_non_finite(prices).withColumn(
        "previous", lag("close").over(window_by_date(TICKER_KEY))
    )
    implied_return = log_return(col("close"), col("previous"))
    high_too_low = col("high") < greatest("open", "low", "close")
    checks = {
        "missing_value": greatest(*[col(name).isNull() for name in PRICE_VALUES]),
        "non_positive": least("open", "high", "low", "close") <= 0,
        "bad_range": high_too_low | (col("low") > least("open", "close")),
        "return_mismatch": F.abs(col("log_return") - implied_return) > tolerance,
    }
    issues = array(*[when(condition, issue) for issue, condition in checks.items()])
    return bars.select(*TICKER_DATE_KEY, explode(issues).alias("issue")).dropna(
        subset="issue"
    )


def find_suspected_splits(
    prices: DataFrame,
    ratios: Sequence[float] = SPLIT_RATIOS,
    tolerance: float = SPLIT_TOLERANCE,
) -> DataFrame:
    """Return the days whose price move is close to a split or reverse split by one of `ratios`.

    An unadjusted split looks like a crash and distorts every window that contains it.
    `shares_per_share` is below 1 for a reverse split, and `adjusted_return` is the split-adjusted
    log return. Days where its absolute value exceeds `tolerance` are excluded.
    """
    abs_return = F.abs("log_return")
    distances = [
        struct(F.abs(abs_return - math.log(ratio)), lit(float(ratio)))
        for ratio in ratios
    ]
    nearest_ratio = array_min(array(*distances))["col2"]
    split_factor = when(col("log_return") < 0, nearest_ratio).otherwise(
        1 / nearest_ratio
    )
    return (
        nullify_non_finite(prices)
        .filter(abs_return >= math.log(min(ratios)) - tolerance)
        .select(*TICKER_DATE_KEY, "log_return", split_factor.alias("shares_per_share"))
        .withColumn("adjusted_return", col("log_return") + log("shares_per_share"))
        .filter(F.abs("adjusted_return") <= tolerance)
    )


def find_stale_periods(prices: DataFrame, min_days: int = STALE_DAYS) -> DataFrame:
    """Return periods of at least `min_days` consecutive zero returns, such as halts or stale feeds.

    They drive forecasts towards zero, and so the position to its cap, just before trading resumes.
    `next_return` is the return of the first row after the period.
    """
    is_stale = col("log_return").eqNullSafe(0.0)
    days = nullify_non_finite(prices).withColumns(
        {
            "stretch": count_if(~is_stale).over(expanding_window(TICKER_KEY)),
            "next_return": lead("log_return").over(window_by_date(TICKER_KEY)),
        }
    )
    periods = (
        days.filter(is_stale)
        .groupBy("ticker", "stretch")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("n_days"),
            max_by("next_return", "date").alias("next_return"),
        )
    )
    return periods.filter(col("n_days") >= min_days).drop("stretch")


def find_calendar_gaps(prices: DataFrame) -> DataFrame:
    """Return each ticker's date gaps, using all dates in the table as the trading calendar."""
    # With one row per date, the calendar is small enough to sort in one partition and broadcast.
    market_days = prices.select("date").distinct()
    calendar = market_days.withColumn("day", row_number().over(Window.orderBy("date")))
    days = prices.select(*TICKER_DATE_KEY).join(broadcast(calendar), "date")
    n_missing = col("day") - lag("day").over(window_by_date(TICKER_KEY)) - 1
    return days.select(
        "ticker",
        lag("date").over(window_by_date(TICKER_KEY)).alias("last_date"),
        col("date").alias("next_date"),
        n_missing.cast("bigint").alias("n_missing"),
    ).filter(col("n_missing") > 0)
