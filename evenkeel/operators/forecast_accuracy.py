"""Evaluate volatility forecasts against realized returns."""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lag,
    lit,
    sqrt,
    try_divide,
    year,
)

from evenkeel.defaults import TRADING_DAYS
from evenkeel.functions.finance import (
    daily_variance,
    quasi_likelihood,
    squared_error,
    standardized_return,
)
from evenkeel.functions.numeric import finite
from evenkeel.functions.series import RUN_KEY, TICKER_DATE_KEY, window_by_date
from evenkeel.operators.volatility import naive_forecast, finite_returns

# The 1% quantile of the standard normal distribution.
VAR_Z_SCORE = -2.326348
ALERT_DEVIATIONS = 3.0

# Two predictors are treated as collinear when one leaves less than this fraction of the other's
# variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


def filter_positive_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the run, ticker, date and `forecasted_vol` of finite, positive forecasts."""
    return forecasts.filter(finite("forecasted_vol") > 0).select(
        *RUN_KEY, "date", "forecasted_vol"
    )


def standardized_returns(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each positive forecast to that day's `log_return` and add the standardized return `z`."""
    matched = filter_positive_forecasts(forecasts).join(
        finite_returns(prices), TICKER_DATE_KEY
    )
    z = standardized_return().alias("z")
    return matched.select(*RUN_KEY, "date", "forecasted_vol", "log_return", z)


def find_forecast_breaches(
    forecasts: DataFrame, prices: DataFrame, z_threshold: float = ALERT_DEVIATIONS
) -> DataFrame:
    """Find returns whose absolute z-score exceeds `z_threshold`. Supports streaming inputs."""
    return standardized_returns(forecasts, prices).filter(F.abs("z") > z_threshold)


def residual_diagnostics(
    runs: DataFrame, forecasts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute moments of standardized returns and 1% value-at-risk (VaR) breaches per run.

    For a correctly specified model, the moments are 0, 1 and 3, and consecutive breaches are rare.
    """
    days = standardized_returns(forecasts, prices).join(
        runs.select(*RUN_KEY), RUN_KEY, "left_semi"
    )
    z_squared = col("z") * col("z")
    is_breach = col("z") < VAR_Z_SCORE
    return (
        days.withColumn(
            "repeat", is_breach & lag(is_breach).over(window_by_date(RUN_KEY))
        )
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("n_days"),
            avg("z").alias("mean_z"),
            avg(z_squared).alias("mean_z2"),
            try_divide(
                avg(z_squared * z_squared), avg(z_squared) * avg(z_squared)
            ).alias("kurtosis"),
            count_if(is_breach).alias("n_breaches"),
            (count_if(is_breach) / count("*")).alias("breach_rate"),
            count_if("repeat").alias("n_repeats"),
        )
    )


def join_naive_forecasts(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Join the `garch` and `naive` forecasts on days where both are positive and a return exists."""
    naive = naive_forecast(prices).withColumnRenamed("forecasted_vol", "naive")
    valid_naive = naive.filter((col("naive") > 0) & col("log_return").isNotNull())
    garch = filter_positive_forecasts(forecasts).withColumnRenamed(
        "forecasted_vol", "garch"
    )
    return garch.join(valid_naive, TICKER_DATE_KEY)


def forecast_accuracy(
    runs: DataFrame, forecasts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compare each run's MSE and QLIKE losses with the naive baseline over the same days."""
    days = join_naive_forecasts(forecasts, prices).join(
        runs.select(*RUN_KEY), RUN_KEY, "left_semi"
    )
    losses = [
        avg(loss_fn(daily_variance(model))).alias(f"{model}_{name}")
        for name, loss_fn in {"mse": squared_error, "qlike": quasi_likelihood}.items()
        for model in ("garch", "naive")
    ]
    scores = days.groupBy(*RUN_KEY).agg(count("*").alias("n_days"), *losses)
    return scores.withColumn("garch_wins", col("garch_qlike") < col("naive_qlike"))


def forecast_blend(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Fit a least-squares blend of both forecasts on prior years and report each year's RMSE.

    The target is the annualized volatility estimated from a single absolute return. One pass
    aggregates each year to a row of means and covariances, from which all fits and errors are
    derived.
    """
    target = F.abs("log_return") * math.sqrt(TRADING_DAYS * math.pi / 2)
    examples = join_naive_forecasts(forecasts, prices).withColumn("target", target)
    variables = ("garch", "naive", "target")
    pairs = list(itertools.combinations_with_replacement(variables, 2))

    def rmse(model: str) -> Column:
        error = col(model) - col("target")
        return sqrt(avg(error * error)).alias(f"{model}_rmse")

    yearly_stats = examples.groupBy(year("date").alias("year")).agg(
        count("*").alias("n_test"),
        rmse("garch"),
        rmse("naive"),
        *[avg(x).alias(f"mean_{x}") for x in variables],
        *[covar_pop(x, y).alias(f"cov_{x}_{y}") for x, y in pairs],
    )
    train_window = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    moments = {x: col(f"mean_{x}") for x in variables}
    moments |= {
        f"{x}_{y}": col(f"cov_{x}_{y}") + moments[x] * moments[y] for x, y in pairs
    }
    n_train = F.sum("n_test").over(train_window)
    pooled_moments = {
        f"past_{name}": F.sum(col("n_test") * moment).over(train_window) / n_train
        for name, moment in moments.items()
    }
    fits = _solve_least_squares(
        yearly_stats.withColumns({"n_train": n_train, **pooled_moments})
    )

    weights = {
        "garch": col("garch_coef"),
        "naive": col("naive_coef"),
        "target": lit(-1.0),
    }
    bias = col("intercept") + sum(weights[x] * moments[x] for x in variables)
    error_variance = sum(
        (1 if x == y else 2) * weights[x] * weights[y] * col(f"cov_{x}_{y}")
        for x, y in pairs
    )
    return fits.select(
        "year",
        "n_train",
        "n_test",
        "intercept",
        "garch_coef",
        "naive_coef",
        sqrt(bias * bias + greatest(error_variance, lit(0.0))).alias("blend_rmse"),
        "garch_rmse",
        "naive_rmse",
    )


def _solve_least_squares(yearly_stats: DataFrame) -> DataFrame:
    """Solve the normal equations from the `past_` moments, dropping rows with no unique solution."""

    def covariance(x: str, y: str) -> Column:
        return col(f"past_{x}_{y}") - col(f"past_{x}") * col(f"past_{y}")

    var_garch = covariance("garch", "garch")
    var_naive = covariance("naive", "naive")
    cov_garch_naive = covariance("garch", "naive")
    cov_garch_target = covariance("garch", "target")
    cov_naive_target = covariance("naive", "target")
    determinant = var_garch * var_naive - cov_garch_naive * cov_garch_naive
    is_full_rank = determinant > _COLLINEARITY_TOLERANCE * col(
        "past_garch_garch"
    ) * col("past_naive_naive")
    slopes = {
        "garch_coef": (
            var_naive * cov_garch_target - cov_garch_naive * cov_naive_target
        )
        / determinant,
        "naive_coef": (
            var_garch * cov_naive_target - cov_garch_naive * cov_garch_target
        )
        / determinant,
    }
    weighted_means = sum(
        col(f"{x}_coef") * col(f"past_{x}") for x in ("garch", "naive")
    )
    fits = yearly_stats.filter(is_full_rank).withColumns(slopes)
    return fits.withColumn("intercept", col("past_target") - weighted_means)
