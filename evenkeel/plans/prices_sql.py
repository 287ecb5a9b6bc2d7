"""DuckDB reference SQL for the price queries."""

from evenkeel.plans.inputs_sql import (
    BAR_RETURN,
    BAR_VALUES,
    CHECKED_PRICE_FILES,
    CLEAN_PRICES,
    CORRECTED_PRICES,
    CURRENT_BARS,
    LOADED_PRICES,
    PRICE_VALUES,
    cleaned_subquery,
    sample_stddev,
    finite_or_null,
)

_CELLS = ", ".join(
    f"{finite_or_null(f'bar.cells[list_position(names, {name!r})]')} AS {name}"
    for name in BAR_VALUES.split(", ")
)

FLATTEN_DOWNLOADS = f"""
WITH bars AS (
    SELECT download_id, ticker, list_transform(header, lambda levels: lower(levels[1])) AS names,
           generate_subscripts(bars, 1)::INT AS position, unnest(bars) AS bar
    FROM bar_downloads
),
cells AS (SELECT download_id, position, ticker, bar.date, {_CELLS} FROM bars)
FROM (SELECT * REPLACE (try_cast(trunc(volume) AS BIGINT) AS volume) FROM cells)
WHERE coalesce({BAR_VALUES}) IS NOT NULL
"""

SCAN_BARS = f"""
WITH {CURRENT_BARS}
SELECT ticker, date, bar_id, {BAR_VALUES} FROM current_bars
WHERE date >= DATE '2015-01-01' AND date < DATE '2025-06-02'
"""

INGEST_PRICES = f"""
WITH {CURRENT_BARS},
paired AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous
    FROM current_bars WHERE date >= DATE '2015-01-01'
)
SELECT ticker, date, {BAR_VALUES}, {BAR_RETURN} AS log_return
FROM paired WHERE log_return IS NOT NULL
"""

APPEND_NEW_BARS = f"""
WITH {CURRENT_BARS},
last_stored AS (FROM {CLEAN_PRICES} QUALIFY date = max(date) OVER (PARTITION BY ticker)),
new_bars AS (
    SELECT b.* FROM current_bars b LEFT JOIN last_stored s USING (ticker)
    WHERE length(ticker) <= 10 AND b.date > coalesce(s.date, DATE '2014-12-31')
),
paired AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous
    FROM (FROM new_bars UNION ALL BY NAME SELECT ticker, date, close FROM last_stored)
)
SELECT ticker, date, {BAR_VALUES}, {BAR_RETURN} AS log_return
FROM paired WHERE log_return IS NOT NULL
"""

AUDIT_PRICE_FILES = f"""
WITH {CHECKED_PRICE_FILES}
SELECT file_id, ticker, n_lines,
       file_id IN (
           SELECT file_id FROM price_files_lines WHERE line_no = 0
           AND lower(array_to_string(fields, ',')) = 'date,open,high,low,close,volume,log_return'
       ) AS header_ok,
       status
FROM price_files_checked
"""

LOAD_PRICES = f"WITH {LOADED_PRICES} SELECT * EXCLUDE (file_id) FROM loaded_prices"

UPSERT_PRICES = f"WITH {CORRECTED_PRICES} FROM corrected_prices"

_N_CHANGED = " + ".join(
    f"({name} IS DISTINCT FROM lag({name}) OVER history)::INT"
    for name in PRICE_VALUES.split(", ")
)

PRICE_REVISIONS = f"""
WITH {CORRECTED_PRICES},
versions AS (FROM prices UNION ALL BY NAME FROM accepted_batches),
compared AS (
    SELECT ticker, date, batch_id,
           CASE WHEN row_number() OVER history = 1 THEN 'insert' ELSE 'update' END AS change_kind,
           {_N_CHANGED} AS n_changed,
           lag(close) OVER history AS old_close, close AS new_close,
           lag(log_return) OVER history AS old_log_return, log_return AS new_log_return
    FROM {cleaned_subquery("versions", "open", "high", "low", "close", "log_return")}
    WINDOW history AS (PARTITION BY ticker, date ORDER BY batch_id NULLS FIRST)
)
FROM compared WHERE batch_id IS NOT NULL AND (change_kind = 'insert' OR n_changed > 0)
"""

QUALITY_REPORT = f"""
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
       count(*) - count(log_return) AS n_missing, avg(log_return) AS mean_return,
       {sample_stddev("log_return")} AS std_return, std_return * sqrt(252) AS annualized_vol,
       count(*) FILTER (abs(log_return) > 0.10) AS n_extreme
FROM {CLEAN_PRICES} GROUP BY ticker
"""

EXTREME_RETURNS = f"""
SELECT ticker, date, log_return, count(*) OVER (PARTITION BY ticker) AS n_extreme
FROM {CLEAN_PRICES} WHERE abs(log_return) > 0.10
"""

AUDIT_STORED_PRICES = f"""
WITH p AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM {CLEAN_PRICES}
)
SELECT ticker, date, 'missing_value' AS issue FROM p
WHERE open + high + low + close + volume + log_return IS NULL
UNION ALL SELECT ticker, date, 'non_positive' FROM p
WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL SELECT ticker, date, 'bad_range' FROM p
WHERE high < open OR high < low OR high < close OR low > open OR low > close
UNION ALL SELECT ticker, date, 'return_mismatch' FROM p
WHERE abs(log_return - {BAR_RETURN}) > 0.000001
"""

CALENDAR_GAPS = """
WITH steps AS (
    SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS last_date,
           date AS next_date
    FROM prices
)
SELECT ticker, last_date, next_date, count(*) AS n_missing
FROM steps JOIN (SELECT DISTINCT date FROM prices) ON date > last_date AND date < next_date
GROUP BY ALL
"""

SUSPECTED_SPLITS = f"""
SELECT ticker, date, log_return, pow(ratio, -sign(log_return)) AS shares_per_share,
       log_return + ln(shares_per_share) AS adjusted_return
FROM {CLEAN_PRICES}, unnest([2, 3, 4, 5, 6, 7, 8, 10, 15, 20, 25, 30, 40, 50, 100]) usual(ratio)
WHERE log_return <> 0 AND abs(adjusted_return) <= 0.05
"""

STALE_STRETCHES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER w AS place, lead(log_return) OVER w AS following
    FROM {CLEAN_PRICES} WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
       last(following ORDER BY date) AS next_return
FROM (SELECT *, place - row_number() OVER (PARTITION BY ticker ORDER BY date) AS island
      FROM numbered WHERE log_return = 0)
GROUP BY ticker, island HAVING count(*) >= 5
"""
