"""Backtesting: apply weights to returns and score each run against buy-and-hold."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    every,
    exp,
    lit,
    max_by,
    stddev_samp,
    when,
)

from evenkeel.defaults import (
    BASELINE_WINDOW,
    REPORT_DECIMALS,
    TARGET_VOL,
    TRADING_DAYS,
    WEIGHT_CLIP,
)
from evenkeel.functions.finance import (
    annualized_return,
    calmar_ratio,
    sharpe_ratio,
    simple_return,
    strategy_log_return,
)
from evenkeel.functions.numeric import finite
from evenkeel.functions.series import (
    RUN_KEY,
    TICKER_KEY,
    TICKER_DATE_KEY,
    expanding_window,
)
from evenkeel.operators.registry import select_runs, set_sizing
from evenkeel.operators.sizing import (
    lag_weights,
    resolve_run_settings,
    with_target_weights,
)
from evenkeel.operators.volatility import daily_returns, naive_forecast

# A leg is a series of daily log returns. Maps each leg's metric prefix to its return column.
Legs = Mapping[str, str]
BOTH_LEGS: Legs = {"bh_": "bh_log_return", "strat_": "strat_log_return"}
STRATEGY_ONLY: Legs = {"": "strat_log_return"}

FIGURES = ("sharpe", "max_drawdown", "annualized_return", "calmar")
SCORE_COLUMNS = [leg + metric for metric in FIGURES for leg in BOTH_LEGS]


def build_positions(
    runs: DataFrame, forecasts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the runs' forecasts with their weights, daily `log_return` and a `priced` flag.

    Forecasts without a price are kept until the weights are lagged; dropping them first would shift
    weights to the wrong days. Prices are joined before partitioning by run, so the lag and all
    later per-run windows and aggregations share a single shuffle.
    """
    return _build_positions(runs, forecasts, daily_returns(prices))


def _build_positions(
    runs: DataFrame, forecasts: DataFrame, returns: DataFrame
) -> DataFrame:
    returns = returns.withColumn("priced", lit(True))
    days = forecasts.select(*RUN_KEY, "date", "forecasted_vol").join(
        returns, TICKER_DATE_KEY, "left"
    )
    positions = lag_weights(
        with_target_weights(days.join(resolve_run_settings(runs), RUN_KEY))
    )
    return positions.withColumn("priced", col("priced").isNotNull())


def strategy_returns(positions: DataFrame) -> DataFrame:
    """Keep rows with a non-null weight and add the daily simple return and both legs' log returns.

    Costs and interest are not modelled. The strategy return is null on a day of total loss.
    """
    days = positions.filter(col("weight").isNotNull())
    return days.withColumn("simple_return", simple_return("log_return")).withColumns(
        {"bh_log_return": col("log_return"), "strat_log_return": strategy_log_return()}
    )


def get_evaluation_days(
    runs: DataFrame, forecasts: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the days used to evaluate runs: forecasts with both a weight and a price row."""
    return strategy_returns(build_positions(runs, forecasts, prices).filter("priced"))


def with_log_equity(days: DataFrame, series: Sequence[str], legs: Legs) -> DataFrame:
    """Add each leg's `log_equity` and its `log_drawdown` from the running peak.

    Starting capital does not count as a peak, so a loss on the first day is not a drawdown.
    """
    window = expanding_window(series)
    equity_cols = {
        f"{leg}log_equity": F.sum(return_col).over(window)
        for leg, return_col in legs.items()
    }
    drawdown_cols = {
        f"{leg}log_drawdown": col(f"{leg}log_equity")
        - F.max(f"{leg}log_equity").over(window)
        for leg in legs
    }
    return days.withColumns(equity_cols).withColumns(drawdown_cols)


def with_equity_and_drawdown(
    days: DataFrame, series: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Add both legs' `equity` and `drawdown`. Equity is carried forward over null returns."""
    curves = {f"{leg}equity": finite(exp(f"{leg}log_equity")) for leg in BOTH_LEGS}
    curves |= {
        f"{leg}drawdown": simple_return(f"{leg}log_drawdown") for leg in BOTH_LEGS
    }
    log_equity = with_log_equity(days, series, BOTH_LEGS)
    return log_equity.withColumns(curves).select(*days.columns, *curves)


def score(
    days: DataFrame,
    series: Sequence[str] = RUN_KEY,
    legs: Legs = BOTH_LEGS,
    trading_days: int = TRADING_DAYS,
    **extra_aggregates,
) -> DataFrame:
    """Compute `n_days` and each leg's Sharpe, max drawdown, annualized return and Calmar per series."""
    metrics = {}
    for leg, return_col in legs.items():
        max_drawdown = simple_return(F.min(f"{leg}log_drawdown"))
        annual_return = annualized_return(return_col, trading_days)
        metrics[leg] = {
            "sharpe": sharpe_ratio(return_col, trading_days),
            "max_drawdown": max_drawdown,
            "annualized_return": annual_return,
            "calmar": calmar_ratio(annual_return, max_drawdown),
        }
    return (
        with_log_equity(days, series, legs)
        .groupBy(*series)
        .agg(
            count("*").alias("n_days"),
            *[aggregate.alias(name) for name, aggregate in extra_aggregates.items()],
            *[
                metrics[leg][metric].alias(leg + metric)
                for metric in FIGURES
                for leg in legs
            ],
        )
    )


def fill_missing_runs(
    runs: DataFrame, results: DataFrame, *count_cols: str
) -> DataFrame:
    """Return one row of `results` per run, with zero counts and null metrics for missing runs."""
    return (
        runs.select(*RUN_KEY)
        .join(results, RUN_KEY, "left")
        .fillna(0, subset=count_cols)
    )


def evaluate(
    runs: DataFrame,
    forecasts: DataFrame,
    prices: DataFrame,
    trading_days: int = TRADING_DAYS,
) -> DataFrame:
    """Compute each run's unrounded scores for the strategy (`strat_`) and buy-and-hold (`bh_`)."""
    scores = score(
        get_evaluation_days(runs, forecasts, prices), trading_days=trading_days
    )
    return fill_missing_runs(runs, scores, "n_days")


def evaluate_sized(
    runs: DataFrame, positions: DataFrame, prices: DataFrame
) -> DataFrame:
    """Like `evaluate`, for forecasts that already have a `weight` column."""
    days = positions.select(*RUN_KEY, "date", "weight").join(
        daily_returns(prices), TICKER_DATE_KEY
    )
    return fill_missing_runs(runs, score(strategy_returns(days)), "n_days")


def round_scores(scores: DataFrame, decimals: int = REPORT_DECIMALS) -> DataFrame:
    """Round scores once for reporting, with ties rounded away from zero."""
    return scores.withColumns({name: F.round(name, decimals) for name in SCORE_COLUMNS})


def select_strategy_metrics(scores: DataFrame) -> DataFrame:
    """Drop the buy-and-hold metrics and strip the `strat_` prefix from the strategy metrics."""
    strategy_scores = scores.drop(*[f"bh_{metric}" for metric in FIGURES])
    return strategy_scores.withColumnsRenamed(
        {f"strat_{metric}": metric for metric in FIGURES}
    )


def return_stats(runs: DataFrame, forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each leg's daily log returns per run.

    Also count the days excluded from scoring: those with no price row, no return or a total loss.
    """
    is_priced = col("priced")
    has_return = col("log_return").isNotNull()
    count_conditions = {
        "n_days": is_priced,
        "n_unpriced": ~is_priced,
        "n_missing": is_priced & ~has_return,
        "n_ruin_days": has_return & col("strat_log_return").isNull(),
    }
    aggregates = [
        count_if(condition).alias(name) for name, condition in count_conditions.items()
    ]
    for leg, return_col in BOTH_LEGS.items():
        aggregates.append(avg(return_col).alias(f"{leg}mean_daily"))
        aggregates.append(stddev_samp(return_col).alias(f"{leg}std_daily"))
    stats = (
        strategy_returns(build_positions(runs, forecasts, prices))
        .groupBy(*RUN_KEY)
        .agg(*aggregates)
    )
    return fill_missing_runs(runs, stats, *count_conditions)


def baseline_backtest(
    prices: DataFrame,
    window: int = BASELINE_WINDOW,
    target_vol: float = TARGET_VOL,
    weight_clip: float = WEIGHT_CLIP,
) -> DataFrame:
    """Score each ticker by applying the same position sizing rule to the naive forecast."""
    forecasts = set_sizing(naive_forecast(prices, window), target_vol, weight_clip)
    return score(
        strategy_returns(lag_weights(with_target_weights(forecasts), TICKER_KEY)),
        TICKER_KEY,
    )


def rescore(
    runs: DataFrame, forecasts: DataFrame, prices: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Recompute scores for runs in which `corrections` adds a day or changes a daily return.

    `corrections` must be unique by ticker and date. `n_changed` counts the affected days, and
    `old_sharpe` is the strategy's Sharpe ratio before the corrections. Only runs that cover a
    corrected day are evaluated.
    """
    affected_runs = (
        forecasts.join(corrections, TICKER_DATE_KEY, "left_semi")
        .select("run_id")
        .distinct()
    )
    prices = prices.join(corrections.select("ticker").distinct(), "ticker", "left_semi")
    returns = _compare_corrected_returns(prices, corrections)
    days = _build_positions(
        runs, select_runs(forecasts, affected_runs), returns
    ).filter("priced")
    scores = score(
        strategy_returns(days),
        n_changed=count_if("changed"),
        old_sharpe=sharpe_ratio(strategy_log_return("weight", "old_return")),
    )
    return scores.filter(col("n_changed") > 0)


def _compare_corrected_returns(prices: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each day's corrected `log_return`, original simple `old_return` and `changed` flag."""
    original_returns = daily_returns(prices).withColumn("is_new", lit(False))
    corrected_returns = daily_returns(corrections).withColumn("is_new", lit(True))
    old_log_return = F.max(when(~col("is_new"), col("log_return")))
    latest_log_return = max_by("log_return", "is_new")
    return (
        original_returns.union(corrected_returns)
        .groupBy(*TICKER_DATE_KEY)
        .agg(
            latest_log_return.alias("log_return"),
            simple_return(old_log_return).alias("old_return"),
            (every("is_new") | ~latest_log_return.eqNullSafe(old_log_return)).alias(
                "changed"
            ),
        )
    )
