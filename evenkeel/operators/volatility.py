"""Rolling realized volatility, the naive forecast based on it, and related reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    sqrt,
    struct,
)

from evenkeel.checks import require_at_least, require_columns
from evenkeel.defaults import BASELINE_WINDOW, TRADING_DAYS
from evenkeel.execution import spread
from evenkeel.functions.finance import rolling_volatility, squared_error
from evenkeel.functions.numeric import correlation, finite
from evenkeel.functions.series import TICKER_KEY, TICKER_DATE_KEY, window_by_date
from evenkeel.operators.rolling import moments, with_rolling

SWEPT_WINDOWS = (5, 10, 21, 63, 126, 252)


def daily_returns(prices: DataFrame) -> DataFrame:
    """Select `ticker`, `date` and `log_return`, replacing non-finite returns with null."""
    require_columns(prices, *TICKER_DATE_KEY, "log_return")
    return prices.select(*TICKER_DATE_KEY, finite("log_return").alias("log_return"))


def finite_returns(prices: DataFrame) -> DataFrame:
    """Filter to finite daily returns, so that models skip invalid values instead of failing."""
    return daily_returns(prices).dropna(subset="log_return")


def realized_volatility(
    prices: DataFrame,
    window: int = BASELINE_WINDOW,
    trading_days: int = TRADING_DAYS,
    as_forecast: bool = False,
    series: Sequence[str] = TICKER_KEY,
    order: str = "date",
) -> DataFrame:
    """Add annualized rolling `realized_vol`, dropping rows without a full window of returns.

    The window ends on the current row, or on the previous row if `as_forecast` is set.
    """
    require_columns(prices, "log_return")
    require_at_least(2, window=window)
    frame_end = -1 if as_forecast else 0
    frame = (
        Window.partitionBy(*series)
        .orderBy(order)
        .rowsBetween(frame_end + 1 - window, frame_end)
    )
    return (
        prices.withColumn("log_return", finite("log_return"))
        .withColumn("realized_vol", rolling_volatility(frame, window, trading_days))
        .filter(col("realized_vol").isNotNull())
    )


def naive_forecast(
    prices: DataFrame, window: int = BASELINE_WINDOW, trading_days: int = TRADING_DAYS
) -> DataFrame:
    """Return the previous day's realized volatility as each day's `forecasted_vol`."""
    lagged_vol = realized_volatility(
        daily_returns(prices), window, trading_days, as_forecast=True
    )
    return lagged_vol.withColumnRenamed("realized_vol", "forecasted_vol")


def volatility_report(
    realized: DataFrame, series: Sequence[str] = TICKER_KEY, order: str = "date"
) -> DataFrame:
    """Summarize realized volatility per series: range, latest value and lag-1 autocorrelations.

    Volatility is worth forecasting because it is autocorrelated even when returns are not.
    """
    series_window = Window.partitionBy(*series).orderBy(order)
    lagged = realized.withColumns(
        {
            "previous_vol": F.lag("realized_vol").over(series_window),
            "previous_return": F.lag("log_return").over(series_window),
        }
    )
    return lagged.groupBy(*series).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("n_obs"),
        avg("realized_vol").alias("mean_vol"),
        F.min("realized_vol").alias("min_vol"),
        F.max("realized_vol").alias("max_vol"),
        max_by("realized_vol", order).alias("latest_vol"),
        correlation(col("realized_vol"), col("previous_vol")).alias("vol_autocorr"),
        correlation(col("log_return"), col("previous_return")).alias("return_autocorr"),
    )


def volatility_clustering(
    prices: DataFrame, max_lag: int = BASELINE_WINDOW
) -> DataFrame:
    """Compute the autocorrelation of returns and squared returns per ticker and lag."""
    require_at_least(1, max_lag=max_lag)
    ticker_window = window_by_date(TICKER_KEY)
    lagged = array(
        *[F.lag("log_return", lag).over(ticker_window) for lag in range(1, max_lag + 1)]
    )
    pairs = (
        spread(finite_returns(prices), "ticker")
        .select("ticker", "log_return", lagged.alias("lagged"))
        .select("ticker", "log_return", posexplode("lagged").alias("i", "earlier"))
        .dropna(subset="earlier")
    )
    current_return = col("log_return")
    lagged_return = col("earlier")
    return pairs.groupBy("ticker", (col("i") + 1).alias("lag_days")).agg(
        count("*").alias("n_pairs"),
        correlation(current_return, lagged_return).alias("return_autocorr"),
        correlation(
            current_return * current_return, lagged_return * lagged_return
        ).alias("squared_autocorr"),
    )


def baseline_window_sweep(
    prices: DataFrame,
    windows: Sequence[int] = SWEPT_WINDOWS,
    trading_days: int = TRADING_DAYS,
) -> DataFrame:
    """Compute the naive forecast's MSE per ticker and window size, flagging each ticker's lowest.

    All window sizes are scored on the same days: those on which the longest window is full. Ties
    go to the shorter window.
    """
    require_at_least(2, window=min(windows))
    ticker_window = window_by_date(TICKER_KEY)
    days = spread(daily_returns(prices), "ticker")
    # Score each row against the next day's return, which is outside its rolling windows.
    next_return = lead("log_return").over(ticker_window)
    days = days.withColumns({"seen": col("log_return"), "log_return": next_return})
    variances = [
        struct(
            lit(size).alias("window_size"),
            (col(f"scatter_{size}") / (size - 1)).alias("variance"),
        )
        for size in sorted(set(windows))
    ]
    scores = (
        with_rolling(days, ticker_window, windows, moments("seen"))
        .dropna(subset=["log_return", f"mean_{max(windows)}"])
        .select("ticker", "log_return", inline(array(*variances)))
        .groupBy("ticker", "window_size")
        .agg(
            count("*").alias("n_days"),
            avg(sqrt(col("variance") * trading_days)).alias("mean_vol"),
            avg(squared_error(col("variance"))).alias("mse"),
        )
    )
    rank_window = Window.partitionBy("ticker").orderBy("mse", "window_size")
    return scores.withColumn("is_best", row_number().over(rank_window) == 1)
