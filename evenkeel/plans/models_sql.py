"""DuckDB reference SQL for the model query results that do not depend on model fitting."""

from evenkeel.plans.inputs_sql import (
    CLEAN_FORECASTS,
    CLEAN_PRICES,
    CORRECTED_PRICES,
    SETTINGS,
    final_variance,
    finite_or_null,
    scores_subquery,
)
from evenkeel.plans.prices_sql import APPEND_NEW_BARS, INGEST_PRICES

HISTORY_CHECK = f"""
SELECT ticker, count(log_return) AS n_returns, n_returns > 756 AS enough,
       greatest(n_returns - 756, 0) AS n_forecasts,
       (list(date ORDER BY date) FILTER (log_return IS NOT NULL))[757] AS first_forecast_date
FROM {CLEAN_PRICES} GROUP BY ticker
"""

TRAINING_WINDOWS = """
WITH windows AS (
    SELECT ticker, date, (row_number() OVER (PARTITION BY ticker ORDER BY date) - 757)::INT AS step,
           min(date) OVER w AS window_start, max(date) OVER w AS window_end,
           avg(log_return * log_return) OVER w AS mean_square
    FROM prices WHERE isfinite(log_return)
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 756 PRECEDING AND 1 PRECEDING)
)
SELECT *, step % 5 = 0 AS refit_day, min(date) OVER (PARTITION BY ticker, step // 5) AS fit_date
FROM windows WHERE step >= 0
"""

REPLAY_FORECASTS = f"""
WITH returns AS (
    SELECT ticker, date, log_return, row_number() OVER (PARTITION BY ticker ORDER BY date) AS place
    FROM prices WHERE isfinite(log_return)
),
located AS (
    SELECT f.*, window_size, place
    FROM {CLEAN_FORECASTS} f JOIN backtest_runs USING (run_id, ticker)
    ASOF JOIN returns r ON r.ticker = f.ticker AND r.date < f.date
    WHERE window_size BETWEEN 1 AND place AND omega >= 0 AND alpha >= 0 AND beta >= 0
),
windows AS (
    SELECT located.*, history[place - window_size + 1:place] AS recent
    FROM located JOIN (SELECT ticker, list(log_return ORDER BY date) AS history
                       FROM returns GROUP BY ticker) USING (ticker)
)
SELECT run_id, ticker, date, forecasted_vol AS stored_vol, {finite_or_null("vol")} AS replayed_vol
FROM (SELECT *, sqrt(252 * {final_variance("recent")}) AS vol FROM windows)
"""

_DAYS_AFTER_LATEST_RUNS = f"""{SETTINGS},
resumed AS (
    SELECT run_id, ticker, window_size, max(date) AS last_date
    FROM settings JOIN garch_forecasts USING (run_id, ticker)
    WHERE is_latest AND window_size >= 1 AND refit_every >= 1 GROUP BY ALL
)
SELECT run_id, ticker, date FROM updated JOIN resumed USING (ticker)
WHERE isfinite(log_return)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date) > window_size AND date > last_date
"""

DAYS_THAT_EXTEND_RUNS = f"""
WITH {CORRECTED_PRICES}, updated AS (FROM corrected_prices), {_DAYS_AFTER_LATEST_RUNS}
"""

DAYS_ADDED_OVERNIGHT = f"""
WITH updated AS (FROM prices UNION ALL BY NAME ({APPEND_NEW_BARS})), {_DAYS_AFTER_LATEST_RUNS}
"""

FORECAST_DAYS_OF_LIQUID_TICKERS = f"""
SELECT ticker, date, log_return FROM ({INGEST_PRICES}) WHERE length(ticker) <= 10
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date) > 756
    AND avg(close * volume) OVER (PARTITION BY ticker) >= 1e7
"""

PRICES_WITH_INGESTED_BARS = f"""
WITH ingested AS (FROM ({INGEST_PRICES}) WHERE length(ticker) <= 10)
FROM ingested UNION ALL BY NAME FROM prices ANTI JOIN ingested USING (ticker, date)
"""

SPANS_AND_BENCHMARKS_FROM_BARS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS place FROM ({INGEST_PRICES})
    WHERE length(ticker) <= 10
),
spans AS (
    SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS n_forecasts
    FROM numbered WHERE place >= 757 GROUP BY ticker
),
days AS (FROM numbered WHERE place >= 758)
SELECT * REPLACE (coalesce(n_days, 0) AS n_days)
FROM spans LEFT JOIN {scores_subquery("days", "ticker", {"bh_": "log_return"})} USING (ticker)
"""
