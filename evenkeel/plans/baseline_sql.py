"""DuckDB reference SQL for the realized-volatility queries."""

from evenkeel.plans.inputs_sql import (
    BOTH_LEGS,
    CLEAN_PRICES,
    NAIVE,
    NUMBER_PATTERN,
    file_lines_cte,
    finite_or_null,
    raw_weight,
    parse_date,
    score_columns,
    scores_subquery,
    strategy_log_return,
)


def _correlation_sql(x: str, y: str) -> str:
    pair_filter = f"FILTER ({y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"max({v}) {pair_filter} - min({v}) {pair_filter} > 1e-14" for v in (x, y)
    )
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


BASELINE_VOLATILITY = f"""
WITH {file_lines_cte("price_files")},
named AS (
    SELECT l.file_id, l.line_no::INT AS line_no, l.ticker,
           l.fields[list_position(h.fields, 'date')] AS date_text,
           nullif(l.fields[list_position(h.fields, 'log_return')], '') AS return_text
    FROM price_files_lines l JOIN price_files_lines h ON h.file_id = l.file_id AND h.line_no = 0
    WHERE l.line_no > 0 AND list_has_all(h.fields, ['date', 'log_return'])
),
typed AS (
    SELECT file_id, line_no, ticker, {parse_date("date_text")} AS date,
           {finite_or_null("try_cast(return_text AS DOUBLE)")} AS log_return
    FROM named WHERE file_id NOT IN (
        SELECT file_id FROM named WHERE NOT regexp_full_match(return_text, {NUMBER_PATTERN}))
)
SELECT * EXCLUDE (recent), sqrt(252) * list_stddev_samp(recent) AS realized_vol
FROM (SELECT *, list(log_return) OVER (
          PARTITION BY file_id ORDER BY line_no ROWS 20 PRECEDING) AS recent FROM typed)
WHERE list_count(recent) = 21
"""

REALIZED_VOLATILITY = f"""
SELECT ticker, date, log_return, sqrt(252) * list_stddev_samp(recent) AS realized_vol
FROM (SELECT *, list(log_return) OVER (
          PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING) AS recent FROM {CLEAN_PRICES})
WHERE list_count(recent) = 21
"""

NAIVE_FORECAST = f"""
WITH {NAIVE} SELECT ticker, date, log_return, naive_vol AS forecasted_vol FROM naive
"""

VOLATILITY_REPORT = f"""
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_obs,
       avg(realized_vol) AS mean_vol, min(realized_vol) AS min_vol, max(realized_vol) AS max_vol,
       arg_max(realized_vol, date) AS latest_vol,
       {_correlation_sql("realized_vol", "previous_vol")} AS vol_autocorr,
       {_correlation_sql("log_return", "previous_return")} AS return_autocorr
FROM (SELECT *, lag(realized_vol) OVER w AS previous_vol, lag(log_return) OVER w AS previous_return
      FROM ({REALIZED_VOLATILITY}) WINDOW w AS (PARTITION BY ticker ORDER BY date))
GROUP BY ticker
"""

VOLATILITY_CLUSTERING = f"""
WITH series AS (
    SELECT ticker, log_return AS r, row_number() OVER (PARTITION BY ticker ORDER BY date) AS place
    FROM prices WHERE isfinite(log_return)
)
SELECT a.ticker, lag_days::INT AS lag_days, count(*) AS n_pairs,
       {_correlation_sql("a.r", "b.r")} AS return_autocorr,
       {_correlation_sql("a.r * a.r", "b.r * b.r")} AS squared_autocorr
FROM (SELECT *, unnest(range(1, 22)) AS lag_days FROM series) a
JOIN series b ON b.ticker = a.ticker AND b.place = a.place - lag_days
GROUP BY ALL
"""

BASELINE_WINDOW_SWEEP = f"""
WITH scored AS (
    SELECT ticker, log_return, earlier, unnest([5, 10, 21, 63, 126, 252]) AS window_size
    FROM (SELECT *, list(log_return) OVER (
              PARTITION BY ticker ORDER BY date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING
          ) AS earlier FROM {CLEAN_PRICES})
    WHERE list_count(earlier) = 252 AND log_return IS NOT NULL
),
errors AS (
    SELECT ticker, window_size, count(*) AS n_days, avg(sqrt(252 * v)) AS mean_vol,
           avg(pow(log_return * log_return - v, 2)) AS mse
    FROM (SELECT *, list_var_samp(earlier[-window_size:]) AS v FROM scored) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY mse, window_size) = 1 AS is_best
FROM errors
"""

BASELINE_BACKTEST = f"""
WITH {NAIVE},
days AS (
    SELECT *, {strategy_log_return()} AS strat
    FROM (SELECT *, lag({raw_weight("naive_vol", "0.10", "1.5")}) OVER (
              PARTITION BY ticker ORDER BY date) AS weight FROM naive)
    WHERE weight IS NOT NULL
)
SELECT ticker, n_days, {score_columns()} FROM {scores_subquery("days", "ticker", BOTH_LEGS)}
"""
