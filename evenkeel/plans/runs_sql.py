"""DuckDB SQL equivalents of the store and run queries.

Where a job generates new run ids, the statement omits the `run_id` column.
"""

from evenkeel.plans.backtests_sql import EVALUATE_ALL_RUNS
from evenkeel.plans.inputs_sql import (
    CHECKED_FORECAST_FILES,
    CLEAN_FORECASTS,
    CORRECTED_PRICES,
    DAYS,
    LOADED_PRICES,
    SETTINGS,
    WEIGHTS,
    cleaned_subquery,
    file_scores_cte,
    finite_or_null,
    raw_weight,
    scores_subquery,
    strategy_log_return,
)
from evenkeel.sources.tables import FORECASTS, PRICES, RUNS

_STRATEGY = {"": "strat"}

CREATE_STORE = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_null FROM {table.name}"""
    for table in (PRICES, RUNS, FORECASTS)
    for column in table.columns
)


def _row_constraints_sql(table: str, key: str, required: str = "") -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split())
    required_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in f"{key} {required}".split()
    )
    return f"""
SELECT '{table}' AS table_name, 'not_null' AS rule, count(*) AS n_violations
FROM {table} WHERE NOT ({required_not_null})
UNION ALL SELECT '{table}', 'primary_key', count(*) - count(DISTINCT ({", ".join(key.split())}))
FROM {table} WHERE {key_not_null}
UNION ALL SELECT '{table}', 'ticker_length', count(*) FROM {table} WHERE length(ticker) > 10"""


CHECK_CONSTRAINTS = f"""
{_row_constraints_sql("prices", "ticker date")}
UNION ALL {_row_constraints_sql("daily_bars", "ticker date")}
UNION ALL {_row_constraints_sql("prices_staging", "batch_id ticker date")}
UNION ALL {_row_constraints_sql("backtest_runs", "run_id", "ticker window_size refit_every created_at")}
UNION ALL {_row_constraints_sql("garch_forecasts", "run_id ticker date")}
UNION ALL SELECT 'garch_forecasts', 'foreign_key', count(run_id)
FROM garch_forecasts ANTI JOIN backtest_runs USING (run_id)
UNION ALL SELECT 'run_edits', 'foreign_key', count(run_id)
FROM run_edits ANTI JOIN backtest_runs USING (run_id)
"""

LOADED_FORECASTS = f"""
WITH {CHECKED_FORECAST_FILES}
SELECT file_id, ticker, date, forecasted_vol, omega, alpha, beta, persistence, refit_day
FROM forecast_files_rows
"""

REGISTERED_RUNS = f"""
WITH {CHECKED_FORECAST_FILES}
SELECT file_id, f.ticker, window_size, refit_every, min(date) AS start_date, max(date) AS end_date,
       count(date) AS n_forecasts, NULL::DOUBLE AS target_vol, NULL::DOUBLE AS weight_clip,
       NULL::DOUBLE AS sharpe_ratio, NULL::DOUBLE AS max_drawdown, NULL::DOUBLE AS calmar_ratio
FROM forecast_files_checked f LEFT JOIN forecast_files_rows USING (file_id)
WHERE status = 'ok' GROUP BY file_id, f.ticker, window_size, refit_every
"""

SCORES_OF_LOADED_FILES = (
    f"WITH {LOADED_PRICES}, {file_scores_cte('loaded_prices')} FROM file_scores"
)


def _sized_forecasts_sql(settings_sql: str, shown: str = "forecasted_vol") -> str:
    return f"""
SELECT run_id, ticker, date, {shown}, weight_raw,
       lag(weight_raw) OVER (PARTITION BY run_id, ticker ORDER BY date) AS weight
FROM (SELECT *, {raw_weight("forecasted_vol")} AS weight_raw
      FROM {CLEAN_FORECASTS} JOIN ({settings_sql}) USING (run_id))"""


SIZE_LATEST_RUN = _sized_forecasts_sql(
    "SELECT max(run_id) AS run_id, 0.10 AS target_vol, 1.5 AS weight_clip FROM backtest_runs"
)

SIZE_ALL_RUNS = _sized_forecasts_sql(
    f"WITH {SETTINGS} SELECT run_id, target_vol, weight_clip FROM settings"
)

RESIZE_RUNS = _sized_forecasts_sql(
    f"""
    WITH {SETTINGS}
    SELECT run_id, coalesce({finite_or_null("e.target_vol")}, s.target_vol) AS target_vol,
           coalesce({finite_or_null("e.weight_clip")}, s.weight_clip) AS weight_clip
    FROM run_edits e JOIN settings s USING (run_id) WHERE kind = 'resize'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY edit_id DESC) = 1""",
    shown="target_vol, weight_clip",
)

PREVIEW_WEIGHTS = f"""
WITH {WEIGHTS}
SELECT run_id, position::INT AS position, ticker, date, forecasted_vol, weight_raw, weight
FROM weights WHERE position <= 5
"""

LATEST_POSITIONS = f"""
WITH {WEIGHTS},
newest AS (FROM weights QUALIFY date = max(date) OVER (PARTITION BY run_id))
SELECT s.ticker, run_id, s.window_size, s.refit_every, s.target_vol, s.weight_clip, date AS as_of,
       forecasted_vol, weight, weight_raw AS next_weight, weight_raw - weight AS trade
FROM settings s LEFT JOIN newest USING (run_id) WHERE s.is_latest
"""

DELETE_RUNS = """
SELECT run_id, r.ticker, count(date) AS n_forecasts
FROM backtest_runs r FULL JOIN garch_forecasts USING (run_id)
WHERE run_id NOT IN (
    SELECT run_id FROM run_edits JOIN backtest_runs USING (run_id) WHERE kind = 'delete')
GROUP BY ALL
"""

EVALUATE_LATEST_RUN = f"FROM ({EVALUATE_ALL_RUNS}) ORDER BY run_id DESC LIMIT 1"

LATEST_RUN = """
SELECT * EXCLUDE (start_date, end_date, created_at) FROM backtest_runs
QUALIFY run_id = max(run_id) OVER ()
"""

PERSIST_METRICS = f"""
WITH {DAYS}
SELECT run_id, ticker, window_size, refit_every, target_vol, weight_clip,
       sharpe AS sharpe_ratio, s.max_drawdown, calmar AS calmar_ratio
FROM backtest_runs LEFT JOIN {scores_subquery("days", "run_id", _STRATEGY)} s USING (run_id)
"""

RESCORE_AFTER_CORRECTIONS = f"""
WITH {DAYS}, {CORRECTED_PRICES},
new_days AS (
    SELECT run_id, ticker, date, log_return, {strategy_log_return()} AS strat
    FROM weights JOIN {cleaned_subquery("corrected_prices", "log_return")} USING (ticker, date)
    WHERE weight IS NOT NULL
),
changes AS (
    SELECT run_id, n.ticker, count(*) AS n_changed
    FROM new_days n LEFT JOIN days o USING (run_id, date)
    WHERE o.ticker IS NULL OR n.log_return IS DISTINCT FROM o.log_return GROUP BY ALL
)
SELECT run_id, ticker, n_changed, n.n_days, o.sharpe AS old_sharpe,
       n.sharpe, n.max_drawdown, n.annualized_return, n.calmar
FROM changes JOIN {scores_subquery("new_days", "run_id", _STRATEGY)} n USING (run_id)
LEFT JOIN {scores_subquery("days", "run_id", _STRATEGY)} o USING (run_id)
"""
