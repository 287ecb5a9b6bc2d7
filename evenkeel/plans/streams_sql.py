"""DuckDB SQL equivalents of the streaming queries' final output tables."""

from evenkeel.plans.inputs_sql import (
    BAR_RETURN,
    BAR_VALUES,
    CLEAN_BARS,
    CLEAN_FORECASTS,
    CLEAN_PRICES,
    CURRENT_BARS,
    DAYS,
    LOADED_PRICES,
    SETTINGS,
    file_scores_cte,
    final_variance,
    finite_or_null,
    raw_weight,
    scores_subquery,
)

STREAM_PRICE_FILES = f"WITH {LOADED_PRICES} FROM loaded_prices"

# Omits `run_id`, which the streaming job generates.
SCORES_OF_STREAMED_FILES = f"""
WITH {file_scores_cte("prices")}
SELECT file_id, ticker, n_days, strat_sharpe AS sharpe, strat_max_drawdown AS max_drawdown,
       strat_annualized_return AS annualized_return, strat_calmar AS calmar
FROM file_scores
"""

STREAM_LOG_RETURNS = f"""
WITH {CURRENT_BARS}
SELECT ticker, date, close, {BAR_RETURN} AS log_return, abs(log_return) > 0.10 AS is_extreme
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM current_bars)
WHERE log_return IS NOT NULL
"""

STREAM_REALIZED_VOLATILITY = f"""
SELECT ticker, max(date) AS as_of,
       sqrt(252) * list_stddev_samp(list(log_return ORDER BY date)[-21:]) AS realized_vol
FROM ({STREAM_LOG_RETURNS}) GROUP BY ticker HAVING count(*) >= 21
"""

STREAM_FEED_HEALTH = f"""
SELECT fetch_date, count(*) AS n_rows, count(DISTINCT bar_id) AS n_bars,
       count(DISTINCT bar_id) FILTER (fetch_date - date > 1) AS n_late,
       count(DISTINCT bar_id) FILTER (
           ticker IS NULL OR date IS NULL OR length(ticker) > 10) AS n_bad_key,
       count(DISTINCT bar_id) FILTER (coalesce({BAR_VALUES}) IS NULL) AS n_blank,
       count(DISTINCT bar_id) FILTER (coalesce(close, 0) <= 0) AS n_bad_close
FROM (SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date FROM {CLEAN_BARS})
GROUP BY fetch_date
"""

STREAM_NEXT_DAY_WEIGHTS = f"""
WITH {SETTINGS},
frozen AS (
    FROM settings JOIN {CLEAN_FORECASTS} USING (run_id, ticker)
    WHERE is_latest AND omega >= 0 AND alpha >= 0 AND beta >= 0
    QUALIFY date = max(date) OVER (PARTITION BY run_id)
),
histories AS (
    SELECT ticker, max(date) AS as_of, list(log_return ORDER BY date) AS returns
    FROM prices WHERE isfinite(log_return) GROUP BY ticker
),
forecasts AS (
    SELECT *, sqrt(252 * {final_variance("returns[-window_size:]")}) AS vol
    FROM frozen JOIN histories USING (ticker) WHERE window_size BETWEEN 1 AND len(returns)
)
SELECT ticker, run_id, as_of, {finite_or_null("vol")} AS forecasted_vol,
       {raw_weight(finite_or_null("vol"))} AS weight_raw
FROM forecasts
"""

STREAM_RUN_METRICS = (
    f"WITH {DAYS} FROM {scores_subquery('days', 'run_id, ticker', {'': 'strat'})}"
)

STREAM_FORECAST_BREACHES = f"""
SELECT run_id, ticker, date, forecasted_vol, log_return,
       log_return / (forecasted_vol / sqrt(252)) AS z
FROM {CLEAN_FORECASTS} JOIN {CLEAN_PRICES} USING (ticker, date)
WHERE forecasted_vol > 0 AND abs(z) > 3
"""
