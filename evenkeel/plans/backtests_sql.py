"""DuckDB SQL reference implementations that give the exact results of the backtest queries."""

from evenkeel.plans.inputs_sql import (
    BOTH_LEGS,
    CLEAN_PRICES,
    DAYS,
    METRIC_NAMES,
    WEIGHTS,
    sample_stddev,
    raw_weight,
    safe_ln,
    score_columns,
    scores_subquery,
    sharpe,
    strategy_log_return,
)

_VOLS = f"""sqrt(252) * {sample_stddev("log_return")} AS bh_vol,
            sqrt(252) * {sample_stddev("strat")} AS strat_vol"""

STRATEGY_RETURNS = f"""
WITH {DAYS}
SELECT run_id, ticker, date, weight, simple_return,
       log_return AS bh_log_return, strat AS strat_log_return
FROM days
"""

EQUITY_DRAWDOWNS = f"""
WITH {DAYS},
equity AS (
    SELECT run_id, ticker, date, exp(sum(log_return) OVER run) AS bh_equity,
           exp(sum(strat) OVER run) AS strat_equity
    FROM days WINDOW run AS (PARTITION BY run_id ORDER BY date)
)
SELECT *, bh_equity / max(bh_equity) OVER run - 1 AS bh_drawdown,
       strat_equity / max(strat_equity) OVER run - 1 AS strat_drawdown
FROM equity WINDOW run AS (PARTITION BY run_id ORDER BY date)
"""

RETURN_STATS = f"""
WITH {DAYS}
SELECT run_id, r.ticker, count(date) AS n_days,
       (SELECT count(weight) FROM weights w WHERE w.run_id = r.run_id) - count(date) AS n_unpriced,
       count(date) - count(log_return) AS n_missing,
       count(log_return) - count(strat) AS n_ruin_days,
       avg(log_return) AS bh_mean_daily, {sample_stddev("log_return")} AS bh_std_daily,
       avg(strat) AS strat_mean_daily, {sample_stddev("strat")} AS strat_std_daily
FROM backtest_runs r LEFT JOIN days USING (run_id) GROUP BY run_id, r.ticker
"""

EVALUATE_ALL_RUNS = f"""
WITH {DAYS}
SELECT run_id, ticker, coalesce(n_days, 0) AS n_days, {score_columns("round({}, 4) + 0.0")}
FROM backtest_runs LEFT JOIN {scores_subquery("days", "run_id", BOTH_LEGS)} USING (run_id)
"""

_FIGURE_PAIRS = " UNION ALL ".join(
    f"SELECT '{name}' AS metric, bh_{name} AS bh, strat_{name} AS strat FROM latest"
    for name in METRIC_NAMES
)

STRATEGY_SCORECARD = f"""
WITH latest AS (FROM ({EVALUATE_ALL_RUNS}) QUALIFY run_id = max(run_id) OVER (PARTITION BY ticker)),
pairs AS (SELECT *, strat - bh AS gain FROM ({_FIGURE_PAIRS}) WHERE isfinite(gain))
SELECT metric, count(gain) AS n_tickers, count(*) FILTER (gain > 0) AS n_better,
       count(*) FILTER (gain < 0) AS n_worse, median(bh) AS bh_median,
       median(strat) AS strat_median, quantile_cont(gain, 0.25) AS gain_p25,
       median(gain) AS gain_median, quantile_cont(gain, 0.75) AS gain_p75
FROM unnest({list(METRIC_NAMES)}) metrics(metric) LEFT JOIN pairs USING (metric) GROUP BY metric
"""

TIMING_ATTRIBUTION = f"""
WITH {DAYS},
kept AS (
    SELECT *, simple_return AS b, weight * b AS s, {strategy_log_return("usual")} AS steady
    FROM (SELECT *, avg(weight) OVER (PARTITION BY run_id) AS usual
          FROM days WHERE simple_return IS NOT NULL)
),
effects AS (
    SELECT run_id, ticker, count(*) AS n_days, avg(weight) AS mean_weight,
           252 * (mean_weight - 1) * avg(b) AS exposure_effect,
           252 * (avg(s) - mean_weight * avg(b)) AS timing_effect,
           sum(s) FILTER (b > 0) / sum(b) FILTER (b > 0) AS up_capture,
           sum(s) FILTER (b < 0) / sum(b) FILTER (b < 0) AS down_capture
    FROM kept GROUP BY run_id, ticker
)
SELECT effects.*, strat_max_drawdown, constant_max_drawdown FROM effects
JOIN {scores_subquery("kept", "run_id", {"strat_": "strat", "constant_": "steady"})} USING (run_id)
"""

RUN_LEADERBOARD = f"""
SELECT ticker, row_number() OVER (
           PARTITION BY ticker ORDER BY strat_sharpe DESC, run_id DESC)::INT AS place,
       run_id, strat_sharpe, bh_sharpe, count(*) OVER (PARTITION BY ticker) AS n_ranked
FROM ({EVALUATE_ALL_RUNS}) WHERE strat_sharpe IS NOT NULL QUALIFY place <= 3
"""

EXPOSURE_REPORT = f"""
WITH {DAYS},
exposure AS (
    SELECT run_id, ticker, count(*) AS n_days, target_vol, avg(weight) AS mean_weight,
           count(*) FILTER (weight = weight_clip) AS n_capped,
           count(*) FILTER (weight > 1) AS n_levered, {_VOLS}
    FROM days GROUP BY run_id, ticker, target_vol
)
SELECT * EXCLUDE (bh_vol), bh_vol, strat_vol / nullif(target_vol, 0) AS target_ratio FROM exposure
"""

DRAWDOWN_EPISODES = f"""
WITH {DAYS},
curve AS (
    SELECT *, equity / max(equity) OVER (PARTITION BY run_id ORDER BY date) - 1 AS drawdown
    FROM (SELECT run_id, date, exp(sum(strat) OVER run) AS equity, row_number() OVER run AS place,
                 lag(date) OVER run AS day_before, lead(date) OVER run AS day_after
          FROM days WHERE strat IS NOT NULL WINDOW run AS (PARTITION BY run_id ORDER BY date))
),
sunk AS (
    SELECT *, min(drawdown) OVER (PARTITION BY run_id, island) AS depth
    FROM (SELECT *, place - row_number() OVER (PARTITION BY run_id ORDER BY date) AS island
          FROM curve WHERE drawdown < -1e-9)
)
SELECT run_id, min(day_before) AS peak_date,
       min(date) FILTER (drawdown - depth <= 1e-9) AS trough_date,
       last(day_after ORDER BY date) AS recovery_date, depth, count(*) AS n_days
FROM sunk GROUP BY run_id, island, depth
"""

PERIOD_PERFORMANCE = f"""
WITH {DAYS}
SELECT run_id, period, count(*) AS n_days, exp(sum(log_return)) - 1 AS bh_return,
       exp(sum(strat)) - 1 AS strat_return, {_VOLS}
FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM days)
GROUP BY run_id, period
"""

REGIME_PERFORMANCE = f"""
WITH {DAYS},
ranked AS (
    SELECT *, (1 + 5 * (row_number() OVER (PARTITION BY run_id ORDER BY forecasted_vol, date) - 1)
               // count(*) OVER (PARTITION BY run_id))::INT AS regime
    FROM days WHERE strat IS NOT NULL AND forecasted_vol > 0
)
SELECT run_id, regime, count(*) AS n_days, avg(forecasted_vol) AS mean_forecast,
       avg(weight) AS mean_weight, avg(log_return) AS bh_mean_daily,
       avg(strat) AS strat_mean_daily, {_VOLS}
FROM ranked GROUP BY run_id, regime
"""

ROLLING_PERFORMANCE = f"""
WITH {DAYS},
quarters AS (
    SELECT run_id, date, list(strat) OVER w AS returns, list(equity) OVER w AS levels
    FROM (SELECT *, exp(sum(strat) OVER (PARTITION BY run_id ORDER BY date)) AS equity
          FROM days WHERE strat IS NOT NULL)
    WINDOW w AS (PARTITION BY run_id ORDER BY date ROWS 62 PRECEDING)
)
SELECT run_id, date, sqrt(252) * list_stddev_samp(returns) AS vol,
       252 * list_avg(returns) / nullif(vol, 0) AS sharpe,
       list_min(list_transform(levels, lambda e, i: e / list_max(levels[:i]) - 1)) AS max_drawdown
FROM quarters WHERE len(returns) = 63
"""

PORTFOLIO_BACKTEST = f"""
WITH {DAYS},
daily AS (
    SELECT date, count(*) AS n_tickers, avg(simple_return) AS bh_return,
           avg(weight * simple_return) AS strat_return
    FROM days WHERE is_latest AND log_return IS NOT NULL GROUP BY date
),
equity AS (
    SELECT *, product(if(bh_return > -1, 1 + bh_return, 1)) OVER (ORDER BY date) AS bh_equity,
           product(if(strat_return > -1, 1 + strat_return, 1)) OVER (ORDER BY date) AS strat_equity
    FROM daily
)
SELECT *, bh_equity / max(bh_equity) OVER (ORDER BY date) - 1 AS bh_drawdown,
       strat_equity / max(strat_equity) OVER (ORDER BY date) - 1 AS strat_drawdown
FROM equity
"""

_NET_GROWTH = (
    "1 + weight * simple_return - 0.0005 * trade - greatest(weight - 1, 0) * 0.03 / 252"
)

NET_OF_COSTS = f"""
WITH {DAYS},
traded AS (
    SELECT *, {safe_ln(_NET_GROWTH)} AS net, sum(trade) OVER (PARTITION BY run_id) AS turnover
    FROM (SELECT *, abs(weight - lag(weight, 1, 0) OVER run) AS trade FROM days
          WHERE simple_return IS NOT NULL WINDOW run AS (PARTITION BY run_id ORDER BY date))
)
SELECT run_id, ticker, n_days, turnover, sharpe, max_drawdown, annualized_return, calmar
FROM {scores_subquery("traded", "run_id, ticker, turnover", {"": "net"})}
"""

EXCESS_SHARPE = f"""
WITH {DAYS},
rated AS (
    SELECT days.*, coalesce(annual_rate, 0) / 252 AS f
    FROM days ASOF LEFT JOIN (FROM bill_rates WHERE isfinite(annual_rate)) ON rate_date <= date
    WHERE log_return IS NOT NULL
),
excess AS (
    SELECT *, log_return - {safe_ln("1 + f")} AS bh,
           {safe_ln("1 + weight * simple_return + (1 - weight) * f")} - {safe_ln("1 + f")} AS own
    FROM rated
)
SELECT run_id, ticker, count(*) AS n_days, avg(252 * f) AS mean_rate,
       {sharpe("bh")} AS bh_sharpe, {sharpe("own")} AS strat_sharpe
FROM excess GROUP BY run_id, ticker
"""

LAG_SENSITIVITY = f"""
WITH {WEIGHTS},
delayed AS (
    SELECT d.run_id, lag_days, d.ticker, {strategy_log_return("earlier.weight_raw")} AS strat
    FROM (SELECT *, unnest([0, 1, 2, 5]) AS lag_days FROM weights WHERE position >= 6) d
    JOIN {CLEAN_PRICES} USING (ticker, date)
    JOIN weights earlier ON earlier.run_id = d.run_id AND earlier.position = d.position - lag_days
)
SELECT run_id, lag_days, ticker, count(*) AS n_days, {sharpe("strat")} AS sharpe,
       exp(252 * avg(strat)) - 1 AS annualized_return
FROM delayed GROUP BY run_id, lag_days, ticker
"""

_GRID_WEIGHT = raw_weight("signal", "g.target_vol", "g.weight_clip")
_TRIAL_DAYS = f"""{DAYS},
trial_days AS (
    SELECT run_id, setting_id, date, year(date)::INT AS year, {strategy_log_return(_GRID_WEIGHT)} AS strat
    FROM days, sizing_grid g
)"""

SIZING_SWEEP = f"""
WITH {_TRIAL_DAYS}
SELECT run_id, setting_id, ticker, coalesce(n_days, 0) AS n_days,
       sharpe, max_drawdown, annualized_return, calmar
FROM (SELECT run_id, setting_id, ticker FROM backtest_runs, sizing_grid)
LEFT JOIN {scores_subquery("trial_days", "run_id, setting_id", {"": "strat"})} USING (run_id, setting_id)
"""

SIZING_WALK_FORWARD = f"""
WITH {_TRIAL_DAYS},
tested AS (
    SELECT run_id, year, setting_id, count(*) AS n_days, {sharpe("strat")} AS test_sharpe,
           exp(sum(strat)) - 1 AS test_return
    FROM trial_days GROUP BY run_id, year, setting_id
),
trained AS (
    SELECT run_id, t.year, setting_id, {sharpe("strat")} AS train_sharpe
    FROM tested t JOIN trial_days d USING (run_id, setting_id) WHERE d.year < t.year
    GROUP BY run_id, t.year, setting_id
)
FROM trained JOIN tested USING (run_id, year, setting_id) WHERE train_sharpe IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id, year ORDER BY round(train_sharpe, 4) DESC, setting_id) = 1
"""


def _strategy_vol_sql(target: str) -> str:
    return f"sqrt(252 * avg(pow({raw_weight('signal', target)} * simple_return, 2)))"


CALIBRATE_TARGET_VOL = f"""
WITH RECURSIVE {DAYS},
known AS (FROM days WHERE log_return IS NOT NULL),
bisection AS (
    SELECT DISTINCT run_id, 0 AS step, 0.01::DOUBLE AS low, 1::DOUBLE AS high FROM known
    UNION ALL
    SELECT run_id, step + 1,
           if(enough, low, (low + high) / 2), if(enough, (low + high) / 2, high)
    FROM (SELECT run_id, step, low, high, {_strategy_vol_sql("((low + high) / 2)")} >= 0.10 AS enough
          FROM bisection JOIN known USING (run_id) WHERE step < 50 GROUP BY run_id, step, low, high)
)
SELECT run_id, ticker, count(*) AS n_days, {_strategy_vol_sql("1")} >= 0.10 AS reached,
       high AS calibrated_target, {_strategy_vol_sql("high")} AS achieved_vol
FROM bisection JOIN known USING (run_id) WHERE step = 50 GROUP BY run_id, ticker, high
"""
