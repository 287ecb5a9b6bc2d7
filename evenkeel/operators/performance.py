"""Backtest performance reports. The `days` argument is the output of `get_evaluation_days`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    first,
    inline,
    lead,
    left,
    lit,
    log,
    max_by,
    median,
    percentile,
    row_number,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from evenkeel.checks import require_at_least
from evenkeel.defaults import REPORT_DECIMALS, TRADING_DAYS
from evenkeel.functions.finance import (
    annualize,
    sharpe_ratio,
    simple_return,
    strategy_log_return,
    volatility,
)
from evenkeel.functions.series import (
    RUN_KEY,
    TICKER_KEY,
    window_by_date,
    expanding_window,
)
from evenkeel.operators.backtest import (
    BOTH_LEGS,
    FIGURES,
    STRATEGY_ONLY,
    with_equity_and_drawdown,
    with_log_equity,
)
from evenkeel.operators.hot_groups import top_k_per_group
from evenkeel.operators.rolling import falls, moments, with_rolling

QUARTER_DAYS = 63

# Drawdowns within this tolerance are treated as equal, to allow for floating-point error.
DRAWDOWN_TOLERANCE = 1e-9


def run_leaderboard(days: DataFrame, top_k: int = 3) -> DataFrame:
    """Return each ticker's top runs by rounded strategy Sharpe ratio. Ties go to the later run."""
    sharpe_cols = [
        F.round(sharpe_ratio(BOTH_LEGS[leg]), REPORT_DECIMALS).alias(f"{leg}sharpe")
        for leg in ("strat_", "bh_")
    ]
    scores = days.groupBy(*RUN_KEY).agg(*sharpe_cols).dropna(subset="strat_sharpe")
    order_by = [desc("strat_sharpe"), desc("run_id")]
    top_runs = top_k_per_group(scores, TICKER_KEY, ["run_id"], order_by, top_k)
    return top_runs.select(
        "ticker", "place", "run_id", "strat_sharpe", "bh_sharpe", "n_ranked"
    )


def scorecard(scores: DataFrame) -> DataFrame:
    """Summarize how often and by how much the strategy beats buy-and-hold on each rounded metric.

    Quantiles are exact. Tasks count each rounded value, so only distinct values are shuffled.
    """

    def summarize(metric: str) -> Column:
        bh = col(f"bh_{metric}")
        strat = col(f"strat_{metric}")
        gain = F.round(strat - bh, REPORT_DECIMALS)
        quartiles = percentile(gain, [0.25, 0.5, 0.75])
        return struct(
            lit(metric).alias("metric"),
            count(gain).alias("n_tickers"),
            count_if(gain > 0).alias("n_better"),
            count_if(gain < 0).alias("n_worse"),
            median(when(gain.isNotNull(), bh)).alias("bh_median"),
            median(when(gain.isNotNull(), strat)).alias("strat_median"),
            *[
                quartiles[i].alias(f"gain_{label}")
                for i, label in enumerate(["p25", "median", "p75"])
            ],
        )

    return scores.agg(array(*map(summarize, FIGURES)).alias("rows")).select(
        inline("rows")
    )


def timing_attribution(days: DataFrame) -> DataFrame:
    """Attribute each run's annualized excess return over buy-and-hold to exposure and timing.

    Also reports the up and down capture ratios, and the maximum drawdown of both the strategy and
    a constant position at its mean weight.
    """
    run_window = Window.partitionBy(*RUN_KEY)
    asset_return = col("simple_return")
    weight = col("weight")
    min_weight = F.min(weight).over(run_window)
    max_weight = F.max(weight).over(run_window)
    mean_weight = when(min_weight == max_weight, min_weight).otherwise(
        avg(weight).over(run_window)
    )
    valid_days = days.dropna(subset="simple_return").withColumn(
        "mean_weight", mean_weight
    )
    legs = {"strat_": "strat_log_return", "constant_": "constant"}

    def capture_ratio(condition: Column) -> Column:
        return F.sum(when(condition, weight * asset_return)) / F.sum(
            when(condition, asset_return)
        )

    return (
        with_log_equity(
            valid_days.withColumn("constant", strategy_log_return("mean_weight")),
            RUN_KEY,
            legs,
        )
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("n_days"),
            F.max("mean_weight").alias("mean_weight"),
            (TRADING_DAYS * (F.max("mean_weight") - 1) * avg(asset_return)).alias(
                "exposure_effect"
            ),
            (TRADING_DAYS * covar_pop(weight, asset_return)).alias("timing_effect"),
            capture_ratio(asset_return > 0).alias("up_capture"),
            capture_ratio(asset_return < 0).alias("down_capture"),
            *[
                simple_return(F.min(f"{leg}log_drawdown")).alias(f"{leg}max_drawdown")
                for leg in legs
            ],
        )
    )


def exposure_report(days: DataFrame) -> DataFrame:
    """Report each run's mean weight, capped and levered days, and realized vs target volatility."""
    report = days.groupBy(*RUN_KEY).agg(
        count("*").alias("n_days"),
        first("target_vol").alias("target_vol"),
        avg("weight").alias("mean_weight"),
        count_if(col("weight") == col("weight_clip")).alias("n_capped"),
        count_if(col("weight") > 1).alias("n_levered"),
        volatility("strat_log_return").alias("strat_vol"),
        volatility("bh_log_return").alias("bh_vol"),
    )
    return report.withColumn("target_ratio", try_divide("strat_vol", "target_vol"))


def drawdown_episodes(days: DataFrame) -> DataFrame:
    """Return the dates, depth and duration of each strategy drawdown.

    `recovery_date` is null if the run ends before the peak is regained.
    """
    curve = with_log_equity(
        days.dropna(subset="strat_log_return"), RUN_KEY, STRATEGY_ONLY
    )
    curve = curve.withColumn("drawdown", simple_return("log_drawdown"))
    in_drawdown = col("drawdown") < -DRAWDOWN_TOLERANCE
    drawdowns = curve.withColumns(
        {
            "peak_date": F.max(when(~in_drawdown, col("date"))).over(
                expanding_window(RUN_KEY)
            ),
            "next_date": lead("date").over(window_by_date(RUN_KEY)),
        }
    ).filter(in_drawdown)
    drawdowns = drawdowns.withColumn(
        "depth", F.min("drawdown").over(Window.partitionBy(*RUN_KEY, "peak_date"))
    )
    is_trough = col("drawdown") <= col("depth") + DRAWDOWN_TOLERANCE
    episodes = drawdowns.groupBy(*RUN_KEY, "peak_date").agg(
        F.min(when(is_trough, col("date"))).alias("trough_date"),
        max_by("next_date", "date").alias("recovery_date"),
        F.min("drawdown").alias("depth"),
        count("*").alias("n_days"),
    )
    return episodes.drop("ticker")


def period_performance(days: DataFrame) -> DataFrame:
    """Compute both legs' return and volatility per run and `period` (yyyy-MM, yyyy or `all`)."""
    dated = days.withColumns(
        {"year": trunc("date", "year"), "month": trunc("date", "month")}
    )
    periods = array(
        struct(col("month").alias("start"), lit(len("yyyy-MM")).alias("digits")),
        struct(col("year").alias("start"), lit(len("yyyy")).alias("digits")),
        lit(None),
    )
    # Unlike a rollup, exploding the periods keeps the rows partitioned by run.
    results = (
        dated.select(*RUN_KEY, *BOTH_LEGS.values(), inline(periods))
        .groupBy(*RUN_KEY, "start", "digits")
        .agg(
            count("*").alias("n_days"),
            *[
                simple_return(F.sum(BOTH_LEGS[leg])).alias(f"{leg}return")
                for leg in BOTH_LEGS
            ],
            *[volatility(BOTH_LEGS[leg]).alias(f"{leg}vol") for leg in BOTH_LEGS],
        )
    )
    period = coalesce(left(col("start").cast("string"), "digits"), lit("all"))
    metric_cols = ["n_days", "bh_return", "strat_return", "bh_vol", "strat_vol"]
    return results.select("run_id", period.alias("period"), *metric_cols)


def regime_performance(days: DataFrame, regimes: int = 5) -> DataFrame:
    """Summarize both legs per run and `regime`, the forecast volatility quantile (1 is lowest)."""
    valid_days = days.filter(
        col("strat_log_return").isNotNull() & (col("forecasted_vol") > 0)
    )
    rank_window = Window.partitionBy(*RUN_KEY).orderBy("forecasted_vol", "date")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scaled_rank = (
        regimes * (row_number().over(rank_window) - 1) / count("*").over(full_window)
    )
    return (
        valid_days.withColumn("regime", scaled_rank.cast("int") + 1)
        .groupBy(*RUN_KEY, "regime")
        .agg(
            count("*").alias("n_days"),
            avg("forecasted_vol").alias("mean_forecast"),
            avg("weight").alias("mean_weight"),
            *[
                avg(returns).alias(f"{leg}mean_daily")
                for leg, returns in BOTH_LEGS.items()
            ],
            *[
                volatility(returns).alias(f"{leg}vol")
                for leg, returns in BOTH_LEGS.items()
            ],
        )
        .drop("ticker")
    )


def rolling_performance(days: DataFrame, window_size: int = QUARTER_DAYS) -> DataFrame:
    """Compute rolling strategy volatility, Sharpe and max drawdown over `window_size` days."""
    require_at_least(2, window=window_size)
    curve = with_log_equity(
        days.dropna(subset="strat_log_return"), RUN_KEY, STRATEGY_ONLY
    )
    aggregates = moments("strat_log_return"), falls("log_equity")
    rolling_stats = with_rolling(
        curve, window_by_date(RUN_KEY), [window_size], *aggregates
    )
    mean, sum_sq_dev, log_drawdown = (
        col(f"{stat}_{window_size}") for stat in ("mean", "scatter", "fall")
    )
    vol = annualize(sqrt(sum_sq_dev / (window_size - 1)))
    return rolling_stats.filter(mean.isNotNull()).select(
        "run_id",
        "date",
        vol.alias("vol"),
        try_divide(mean * TRADING_DAYS, vol).alias("sharpe"),
        simple_return(log_drawdown).alias("max_drawdown"),
    )


def portfolio_backtest(days: DataFrame) -> DataFrame:
    """Backtest an equal-weight portfolio of the runs that trade on each date, rebalanced daily.

    The runs are averaged first, so the global sort only covers one row per date.
    """
    daily = (
        days.dropna(subset="log_return")
        .groupBy("date")
        .agg(
            count("*").alias("n_tickers"),
            avg("simple_return").alias("bh_return"),
            avg(col("weight") * col("simple_return")).alias("strat_return"),
        )
    )
    log_returns = {
        returns: coalesce(log(1 + col(f"{leg}return")), lit(0.0))
        for leg, returns in BOTH_LEGS.items()
    }
    return with_equity_and_drawdown(daily.withColumns(log_returns), series=[]).drop(
        *log_returns
    )
