"""Market frictions ignored by the base backtest: transaction costs, interest and execution lag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    sequence,
    struct,
)

from evenkeel.defaults import TRADING_DAYS
from evenkeel.functions.finance import (
    annualized_return,
    sharpe_ratio,
    simple_return,
    strategy_log_return,
)
from evenkeel.functions.numeric import finite
from evenkeel.functions.series import RUN_KEY, window_by_date, row_index
from evenkeel.operators.backtest import score

TRADE_COST = 0.0005
BORROW_RATE = 0.03
LAGS = (0, 1, 2, 5)


def score_net_of_costs(
    days: DataFrame, trade_cost: float = TRADE_COST, borrow_rate: float = BORROW_RATE
) -> DataFrame:
    """Compute each run's turnover and net-of-cost metrics from the output of `get_evaluation_days`.

    `trade_cost` is charged per unit of weight traded, starting from a flat position. `borrow_rate`
    is the annual interest rate charged on the weight above 1.
    """
    weight = col("weight")
    trade_size = F.abs(weight - F.lag(weight, 1, 0.0).over(window_by_date(RUN_KEY)))
    interest = greatest(weight - 1, lit(0.0)) * borrow_rate / TRADING_DAYS
    growth = 1 + weight * col("simple_return") - trade_cost * col("trade") - interest
    trades = days.dropna(subset="simple_return").withColumn("trade", trade_size)
    return score(
        trades.withColumn("net", log(growth)), legs={"": "net"}, turnover=F.sum("trade")
    )


def with_bill_rate(days: DataFrame, bill_rates: DataFrame) -> DataFrame:
    """Add `annual_rate`: the latest quote on or before the row's date, or 0 if there is none.

    Quotes are forward-filled to one row per calendar day, which turns the as-of join into an
    equi-join. That table's size is bounded by the date range, so it is broadcast.
    """
    quotes = bill_rates.filter(finite("annual_rate").isNotNull())
    next_quote_date = lead("rate_date").over(Window.orderBy("rate_date"))
    daily_rates = quotes.withColumn(
        "until", coalesce(date_sub(next_quote_date, 1), "rate_date")
    ).select(explode(sequence("rate_date", "until")).alias("rate_date"), "annual_rate")
    last_quote_date = quotes.agg(F.max("rate_date")).scalar()
    with_join_key = days.withColumn("rate_date", least("date", last_quote_date))
    joined = with_join_key.join(broadcast(daily_rates), "rate_date", "left")
    return joined.fillna(0.0, subset="annual_rate").drop("rate_date")


def excess_sharpe(days: DataFrame, bill_rates: DataFrame) -> DataFrame:
    """Compute both legs' Sharpe ratios on returns in excess of the bill rate.

    The bill rate is both earned on cash and paid on borrowing.
    """
    daily_rate = col("annual_rate") / TRADING_DAYS
    weight = col("weight")
    growth = 1 + weight * col("simple_return") + (1 - weight) * daily_rate
    excess_returns = with_bill_rate(
        days.dropna(subset="log_return"), bill_rates
    ).withColumns(
        {
            "bh_excess": col("log_return") - log(1 + daily_rate),
            "strat_excess": log(growth) - log(1 + daily_rate),
        }
    )
    return excess_returns.groupBy(*RUN_KEY).agg(
        count("*").alias("n_days"),
        avg("annual_rate").alias("mean_rate"),
        sharpe_ratio("bh_excess").alias("bh_sharpe"),
        sharpe_ratio("strat_excess").alias("strat_sharpe"),
    )


def lag_sensitivity(positions: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Compute strategy performance per run and execution lag, with lags measured in forecast rows.

    Takes the output of `build_positions`. All lags are evaluated on the days available to the
    longest lag.
    """
    lagged_weights = [
        struct(
            lit(lag).alias("lag_days"),
            F.lag("weight_raw", lag).over(window_by_date(RUN_KEY)).alias("weight"),
        )
        for lag in lags
    ]
    days = (
        positions.withColumns(
            {"delayed": array(*lagged_weights), "position": row_index(RUN_KEY)}
        )
        .filter(col("priced") & (col("position") >= max(lags)))
        .withColumn("simple_return", simple_return("log_return"))
        .select(*RUN_KEY, "simple_return", inline("delayed"))
        .withColumn("strat_log_return", strategy_log_return())
    )
    return days.groupBy("run_id", "lag_days", "ticker").agg(
        count("*").alias("n_days"),
        sharpe_ratio("strat_log_return").alias("sharpe"),
        annualized_return("strat_log_return").alias("annualized_return"),
    )
