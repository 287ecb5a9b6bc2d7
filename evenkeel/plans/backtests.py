"""Queries that backtest the stored runs and analyze their performance."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.functions.series import RUN_KEY
from evenkeel.operators import (
    backtest,
    distributions,
    frictions,
    performance,
    registry,
    significance,
    tuning,
)
from evenkeel.plans.inputs import read_backtest_tables
from evenkeel.sources.tables import BILL_RATES, SIZING_GRID


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.get_evaluation_days(*read_backtest_tables(spark, data_dir))


def _get_latest_evaluation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, forecasts, prices = read_backtest_tables(spark, data_dir)
    latest_runs = registry.get_latest_run_per_ticker(runs)
    return backtest.get_evaluation_days(
        latest_runs, registry.select_runs(forecasts, latest_runs), prices
    )


def strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's daily weight, strategy return and buy-and-hold return."""
    return_cols = ["simple_return", "bh_log_return", "strat_log_return"]
    return _days(spark, data_dir).select(*RUN_KEY, "date", "weight", *return_cols)


def equity_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's daily equity and drawdown for the strategy and buy-and-hold."""
    curves = backtest.with_equity_and_drawdown(_days(spark, data_dir))
    return curves.select(
        *RUN_KEY, "date", "bh_equity", "strat_equity", "bh_drawdown", "strat_drawdown"
    )


def return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's daily return mean and standard deviation, and count its excluded days."""
    return backtest.return_stats(*read_backtest_tables(spark, data_dir))


def evaluate_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every run with buy-and-hold on Sharpe, max drawdown, annualized return and Calmar."""
    return backtest.round_scores(
        backtest.evaluate(*read_backtest_tables(spark, data_dir))
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's top three runs by strategy Sharpe ratio."""
    return performance.run_leaderboard(_days(spark, data_dir))


def strategy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often and by how much the tickers' latest runs outperform buy-and-hold."""
    scores = backtest.score(_get_latest_evaluation_days(spark, data_dir))
    return performance.scorecard(backtest.round_scores(scores))


def timing_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each run's active return and drawdown to average exposure and timing."""
    return performance.timing_attribution(_days(spark, data_dir))


def exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's exposure and its realized volatility relative to the target."""
    return performance.exposure_report(_days(spark, data_dir))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's drawdown episodes with their peak, trough and recovery dates."""
    return performance.drawdown_episodes(_days(spark, data_dir))


def period_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's performance by month, by year and overall."""
    return performance.period_performance(_days(spark, data_dir))


def regime_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's performance by forecast volatility quintile."""
    return performance.regime_performance(_days(spark, data_dir))


def rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's volatility, Sharpe ratio and max drawdown over a rolling quarter."""
    return performance.rolling_performance(_days(spark, data_dir))


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equity and drawdown for an equal-weight portfolio of all tickers' latest runs."""
    return performance.portfolio_backtest(_get_latest_evaluation_days(spark, data_dir))


def net_of_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics net of trading and borrowing costs."""
    return frictions.score_net_of_costs(_days(spark, data_dir))


def excess_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's Sharpe ratios on returns in excess of the prevailing bill rate."""
    return frictions.excess_sharpe(
        _days(spark, data_dir), BILL_RATES.read(spark, data_dir)
    )


def lag_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run with an execution lag of 0, 1, 2 or 5 days between forecast and trade."""
    return frictions.lag_sensitivity(
        backtest.build_positions(*read_backtest_tables(spark, data_dir))
    )


def sizing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every run under each volatility target and leverage cap in the sizing grid."""
    return tuning.sizing_sweep(
        *read_backtest_tables(spark, data_dir), SIZING_GRID.read(spark, data_dir)
    )


def sizing_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a target and cap per run and year from prior years, and score them out of sample."""
    grid = SIZING_GRID.read(spark, data_dir)
    return tuning.sizing_walk_forward(*read_backtest_tables(spark, data_dir), grid)


def calibrate_target_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the target at which each run realizes 10% volatility under its leverage cap."""
    return tuning.calibrate_target_vol(*read_backtest_tables(spark, data_dir))


def return_tail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate both legs' daily return tail quantiles across all runs, per year and overall."""
    return distributions.return_tail_quantiles(_days(spark, data_dir))


def sharpe_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's latest Sharpe gain over buy-and-hold, with a 95% bootstrap interval."""
    return significance.sharpe_gain_interval(
        _get_latest_evaluation_days(spark, data_dir)
    )
