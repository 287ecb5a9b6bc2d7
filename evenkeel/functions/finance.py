"""Column expressions for returns, position weights and performance metrics."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    char_length,
    col,
    count,
    exp,
    least,
    log,
    stddev_samp,
    try_divide,
    when,
)

from evenkeel.defaults import EXTREME_RETURN, MAX_TICKER_LENGTH, TRADING_DAYS
from evenkeel.functions.numeric import as_column, finite, sample_stddev


def ticker_too_long() -> Column:
    """Check whether `ticker` exceeds the store's maximum ticker length."""
    return char_length("ticker") > MAX_TICKER_LENGTH


def log_return(price: Column, previous_price: Column) -> Column:
    """Compute ln(price / previous_price), or null unless both prices are positive."""
    return when(price > 0, finite(log(try_divide(price, previous_price))))


def is_extreme(
    daily_log_return: Column | str, threshold: float = EXTREME_RETURN
) -> Column:
    """Check whether the absolute log return is strictly greater than `threshold`."""
    return F.abs(daily_log_return) > threshold


def simple_return(total_log_return: Column | str) -> Column:
    """Convert a log return to a simple return."""
    return finite(exp(total_log_return) - 1)


def target_weight(
    forecast: Column | str = "forecasted_vol",
    target_vol: Column | str | float = "target_vol",
    weight_clip: Column | str | float = "weight_clip",
) -> Column:
    """Compute the volatility-targeting weight, capped at `weight_clip` with no lower bound.

    Returns `weight_clip` if the forecast is null or zero.
    """
    return least(try_divide(as_column(target_vol), forecast), as_column(weight_clip))


def strategy_log_return(
    weight: Column | str = "weight", asset_return: Column | str = "simple_return"
) -> Column:
    """Compute the log return of a weighted position, or null for a loss of 100% or more."""
    return log(finite(1 + as_column(weight) * as_column(asset_return)))


def annualize(daily_value: Column, trading_days: int = TRADING_DAYS) -> Column:
    """Annualize a daily standard deviation or Sharpe ratio."""
    return daily_value * math.sqrt(trading_days)


def daily_variance(
    annual_vol: Column | str, trading_days: int = TRADING_DAYS
) -> Column:
    """Convert annualized volatility to daily variance."""
    annual_vol = as_column(annual_vol)
    return annual_vol * annual_vol / trading_days


def standardized_return(trading_days: int = TRADING_DAYS) -> Column:
    """Divide `log_return` by the daily standard deviation derived from `forecasted_vol`."""
    return try_divide("log_return", col("forecasted_vol") / math.sqrt(trading_days))


def rolling_volatility(
    window_spec: WindowSpec, window_size: int, trading_days: int = TRADING_DAYS
) -> Column:
    """Compute annualized rolling volatility; null unless the window has `window_size` log returns."""
    is_full_window = count("log_return").over(window_spec) == window_size
    return when(
        is_full_window,
        annualize(stddev_samp("log_return").over(window_spec), trading_days),
    )


def squared_error(variance: Column) -> Column:
    """Compute the squared error of a variance forecast against squared `log_return`."""
    error = col("log_return") * col("log_return") - variance
    return error * error


def quasi_likelihood(variance: Column) -> Column:
    """Compute the QLIKE loss of a variance forecast; less outlier-sensitive than squared error."""
    return log(variance) + try_divide(col("log_return") * col("log_return"), variance)


def volatility(returns: Column | str, trading_days: int = TRADING_DAYS) -> Column:
    """Aggregate: annualized sample standard deviation of daily log returns."""
    return annualize(sample_stddev(returns), trading_days)


def sharpe_ratio(returns: Column | str, trading_days: int = TRADING_DAYS) -> Column:
    """Aggregate: annualized Sharpe ratio of daily log returns, assuming a zero risk-free rate."""
    return annualize(try_divide(avg(returns), sample_stddev(returns)), trading_days)


def annualized_return(
    returns: Column | str, trading_days: int = TRADING_DAYS
) -> Column:
    """Aggregate: annualized geometric return from daily log returns."""
    return simple_return(avg(returns) * trading_days)


def calmar_ratio(annual_return: Column, max_drawdown: Column) -> Column:
    """Divide annual return by the absolute maximum drawdown; null if there was no drawdown."""
    return finite(try_divide(annual_return, F.abs(max_drawdown)))
