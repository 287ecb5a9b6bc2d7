"""Statistical significance tests for a run's Sharpe gain, forecast accuracy and VaR breaches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    cbrt,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    sequence,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from evenkeel.execution import spread
from evenkeel.functions.finance import (
    annualize,
    daily_variance,
    quasi_likelihood,
    sharpe_ratio,
)
from evenkeel.functions.numeric import finite
from evenkeel.functions.series import RUN_KEY, window_by_date, collect_sorted_by_date
from evenkeel.functions.tails import chi_squared_tail, normal_tail
from evenkeel.kernels.arrow import make_batch_mapper
from evenkeel.kernels.strategy import sharpe_gain_bounds
from evenkeel.operators.backtest import BOTH_LEGS
from evenkeel.operators.forecast_accuracy import (
    VAR_Z_SCORE,
    join_naive_forecasts,
    standardized_returns,
)

BREACH_RATE = 0.01
SIGNIFICANCE_LEVEL = 0.05

# A smaller standard error is floating-point noise around a constant gain.
_MIN_STD_ERROR = 1e-9


def sharpe_gain_interval(
    days: DataFrame,
    confidence: float = 0.95,
    block_days: int = 21,
    min_days: int = 63,
    resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute each run's Sharpe gain with a block bootstrap confidence interval.

    `days` is the output of `get_evaluation_days`. Sampling in blocks preserves volatility
    clustering, and both legs use the same sampled days. Runs with fewer than `min_days` days or
    with a constant leg are excluded.
    """
    gain = sharpe_ratio("strat_log_return") - sharpe_ratio("bh_log_return")
    samples = (
        days.dropna(subset=list(BOTH_LEGS.values()))
        .groupBy("ticker", "run_id")
        .agg(
            count("*").alias("n_days"),
            gain.alias("sharpe_gain"),
            collect_sorted_by_date(*BOTH_LEGS.values()).alias("days"),
        )
        .filter((col("n_days") >= min_days) & col("sharpe_gain").isNotNull())
    )
    batch_mapper = make_batch_mapper(
        sharpe_gain_bounds,
        block_days=block_days,
        resamples=resamples,
        levels=[(1 - confidence) / 2, (1 + confidence) / 2],
        seed=seed,
    )
    bounds = ["gain_low", "gain_high"]
    schema = (
        samples.drop("days")
        .withColumns(dict.fromkeys(bounds, col("sharpe_gain")))
        .schema
    )
    daily_intervals = spread(samples).mapInArrow(batch_mapper, schema)
    return daily_intervals.withColumns(
        {bound: annualize(finite(bound)) for bound in bounds}
    )


def forecast_gain_significance(
    runs: DataFrame,
    forecasts: DataFrame,
    prices: DataFrame,
    significance_level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Apply a one-sided Diebold-Mariano test to each run's QLIKE gain over the naive forecast.

    Daily gains are autocorrelated, so the test uses a Newey-West standard error, with
    the cube root of the number of days as `n_lags`.
    """
    gain = quasi_likelihood(daily_variance("naive")) - quasi_likelihood(
        daily_variance("garch")
    )
    days = join_naive_forecasts(forecasts, prices).join(
        runs.select(*RUN_KEY), RUN_KEY, "left_semi"
    )
    by_run = days.withColumn("gain", gain).groupBy(*RUN_KEY)
    samples = by_run.agg(
        count("*").alias("n_days"),
        cbrt(count("*") + 0.5).cast("int").alias("n_lags"),
        avg("gain").alias("mean_gain"),
        collect_sorted_by_date("gain")["gain"].alias("gains"),
    )
    n_days, n_lags, mean_gain = map(col, ("n_days", "n_lags", "mean_gain"))

    def sum_lagged_products(lag: Column) -> Column:
        shifted = F.slice("gains", lag + 1, size("gains"))
        products = zip_with("gains", shifted, lambda x, y: coalesce(x * y, lit(0.0)))
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    newey_west_sum = aggregate(
        sequence(lit(1), n_lags),
        sum_lagged_products(lit(0)),
        lambda acc, lag: acc + 2 * (1 - lag / (n_lags + 1)) * sum_lagged_products(lag),
    )
    std_error = col("std_error")
    return (
        samples.withColumn("gains", transform("gains", lambda x: x - mean_gain))
        .withColumn("std_error", sqrt(greatest(newey_west_sum, lit(0.0))) / n_days)
        .withColumn(
            "statistic", when(std_error >= _MIN_STD_ERROR, mean_gain / std_error)
        )
        .withColumn("p_value", normal_tail("statistic"))
        .withColumn(
            "significant", (col("p_value") < significance_level).eqNullSafe(True)
        )
        .drop("gains")
    )


def run_var_backtests(
    runs: DataFrame, forecasts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute likelihood-ratio statistics and p-values for each run's 1% VaR breaches.

    `rate` tests unconditional coverage (Kupiec 1995), `independence` tests for serial dependence
    between breaches (Christoffersen 1998), and `joint` tests both (conditional coverage).
    """
    days = standardized_returns(forecasts, prices).join(
        runs.select(*RUN_KEY), RUN_KEY, "left_semi"
    )
    is_breach = col("z") < VAR_Z_SCORE
    after_breach = col("after_breach")

    def max_log_likelihood(condition: Column) -> Column:
        counts = count_if(condition & is_breach), count_if(condition & ~is_breach)
        return sum(
            when(n > 0, n * log(n / count_if(condition))).otherwise(0.0) for n in counts
        )

    n_breaches = count_if(is_breach)
    rate = lit(BREACH_RATE)
    null_log_likelihood = n_breaches * log(rate) + count_if(~is_breach) * log(1 - rate)
    markov_log_likelihood = max_log_likelihood(after_breach) + max_log_likelihood(
        ~after_breach
    )
    log_ratios = {
        "rate_stat": max_log_likelihood(lit(True)) - null_log_likelihood,
        "independence_stat": markov_log_likelihood
        - max_log_likelihood(after_breach.isNotNull()),
    }
    statistics = (
        days.withColumn("after_breach", F.lag(is_breach).over(window_by_date(RUN_KEY)))
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("n_days"),
            n_breaches.alias("n_breaches"),
            *[
                greatest(2 * ratio, lit(0.0)).alias(name)
                for name, ratio in log_ratios.items()
            ],
        )
        .withColumn("joint_stat", col("rate_stat") + col("independence_stat"))
    )
    result_cols = []
    for test, dof in {"rate": 1, "independence": 1, "joint": 2}.items():
        result_cols += [
            f"{test}_stat",
            chi_squared_tail(f"{test}_stat", dof).alias(f"{test}_p"),
        ]
    return statistics.select(*RUN_KEY, "n_days", "n_breaches", *result_cols)
