"""DuckDB expressions and common table expressions (CTEs) shared by the reference queries."""

BAR_VALUES = "open, high, low, close, volume"
PRICE_VALUES = f"{BAR_VALUES}, log_return"
METRIC_NAMES = ("sharpe", "max_drawdown", "annualized_return", "calmar")
BOTH_LEGS = {"bh_": "log_return", "strat_": "strat"}

NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|-inf)'"


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def cleaned_subquery(table: str, *columns: str) -> str:
    """Build a subquery that replaces non-finite values in the given columns with null."""
    return f"(SELECT * REPLACE ({', '.join(f'{finite_or_null(c)} AS {c}' for c in columns)}) FROM {table})"


def safe_ln(expr: str) -> str:
    """Build a natural logarithm expression that returns null for non-positive values."""
    return f"ln(CASE WHEN {expr} > 0 THEN {expr} END)"


def sample_stddev(expr: str) -> str:
    """Build a sample standard deviation aggregate that is exactly 0 for constant values."""
    return f"(stddev_samp({expr}) * (min({expr}) < max({expr}))::INT)"


def sharpe(expr: str) -> str:
    """Build an aggregate for the annualized Sharpe ratio."""
    return f"(sqrt(252) * avg({expr}) / nullif({sample_stddev(expr)}, 0))"


def raw_weight(
    forecast: str, target: str = "target_vol", clip: str = "weight_clip"
) -> str:
    """Build an expression for the volatility-targeting weight, capped at `clip`."""
    return f"""CASE WHEN coalesce({forecast}, 0) = 0 THEN {clip}::DOUBLE
                    ELSE least({target}::DOUBLE / {forecast}, {clip}::DOUBLE) END"""


def strategy_log_return(weight: str = "weight", log_return: str = "log_return") -> str:
    """Build an expression for the strategy's log return."""
    return safe_ln(f"1 + {weight} * (exp({log_return}) - 1)")


def scores_subquery(table: str, key: str, legs: dict[str, str]) -> str:
    """Build a subquery with `n_days` and each leg's four performance metrics, grouped by `key`."""
    window = f"OVER (PARTITION BY {key} ORDER BY date)"
    equity = ", ".join(
        f"exp(sum({r}) {window}) AS {leg}equity" for leg, r in legs.items()
    )
    drawdowns = ", ".join(
        f"{leg}equity / max({leg}equity) {window} - 1 AS {leg}fall" for leg in legs
    )
    metrics = ", ".join(
        f"""{sharpe(r)} AS {leg}sharpe, min({leg}fall) AS {leg}max_drawdown,
            exp(252 * avg({r})) - 1 AS {leg}annualized_return,
            (exp(252 * avg({r})) - 1) / nullif(abs(min({leg}fall)), 0) AS {leg}calmar"""
        for leg, r in legs.items()
    )
    return f"""(SELECT {key}, count(*) AS n_days, {metrics}
                FROM (SELECT *, {drawdowns} FROM (SELECT *, {equity} FROM {table})) GROUP BY {key})"""


def score_columns(template: str = "{}") -> str:
    """Build a select list of the eight metrics in report order, applying `template` to each."""
    columns = [leg + metric for metric in METRIC_NAMES for leg in BOTH_LEGS]
    return ", ".join(f"{template.format(name)} AS {name}" for name in columns)


def final_variance(returns: str) -> str:
    """Build the final GARCH variance of a list of returns from the row's omega, alpha and beta."""
    squares = f"list_transform({returns}, lambda r: r * r)"
    return f"""list_reduce(list_prepend(omega + (alpha + beta) * list_avg({squares}), {squares}),
                           lambda variance, square: omega + alpha * square + beta * variance)"""


CLEAN_PRICES = cleaned_subquery("prices", "open", "high", "low", "close", "log_return")
CLEAN_BARS = cleaned_subquery("daily_bars", "open", "high", "low", "close")
CLEAN_FORECASTS = cleaned_subquery(
    "garch_forecasts", "forecasted_vol", "omega", "alpha", "beta", "persistence"
)

CURRENT_BARS = f"""
current_bars AS (
    FROM (FROM {CLEAN_BARS} WHERE ticker IS NOT NULL AND date IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY ticker, date ORDER BY fetched_at DESC, bar_id DESC) = 1)
    WHERE coalesce({BAR_VALUES}) IS NOT NULL
)"""
BAR_RETURN = f"CASE WHEN previous > 0 THEN {safe_ln('close / previous')} END"

NAIVE = f"""
naive AS (
    SELECT ticker, date, log_return, sqrt(252) * list_stddev_samp(earlier) AS naive_vol
    FROM (SELECT *, list(log_return) OVER (
              PARTITION BY ticker ORDER BY date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING
          ) AS earlier FROM {CLEAN_PRICES})
    WHERE list_count(earlier) = 21
)"""

SETTINGS = f"""
settings AS (
    SELECT run_id, ticker, window_size, refit_every,
           coalesce({finite_or_null("target_vol")}, 0.10) AS target_vol,
           coalesce({finite_or_null("weight_clip")}, 1.5) AS weight_clip,
           run_id = max(run_id) OVER (PARTITION BY ticker) AS is_latest
    FROM backtest_runs
)"""

WEIGHTS = f"""{SETTINGS},
weights AS (
    SELECT *, lag(weight_raw) OVER run AS weight, lag(forecasted_vol) OVER run AS signal,
           row_number() OVER run AS position
    FROM (SELECT *, {raw_weight("forecasted_vol")} AS weight_raw
          FROM {CLEAN_FORECASTS} JOIN settings USING (run_id, ticker))
    WINDOW run AS (PARTITION BY run_id ORDER BY date)
)"""

DAYS = f"""{WEIGHTS},
days AS (
    SELECT weights.*, log_return, exp(log_return) - 1 AS simple_return, {strategy_log_return()} AS strat
    FROM weights JOIN {CLEAN_PRICES} USING (ticker, date) WHERE weight IS NOT NULL
)"""

CORRECTED_PRICES = f"""
accepted_batches AS (
    FROM prices_staging WHERE batch_id NOT IN (
        SELECT batch_id FROM prices_staging GROUP BY batch_id, ticker, date
        HAVING ticker IS NULL OR date IS NULL OR length(ticker) > 10 OR count(*) > 1)
),
corrected_prices AS (
    SELECT ticker, date, {PRICE_VALUES}, batch_id
    FROM (FROM prices UNION ALL BY NAME FROM accepted_batches)
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY batch_id DESC NULLS LAST) = 1
)"""


def file_lines_cte(table: str) -> str:
    """Build the `<table>_lines` CTE of trimmed `fields` per file and `line_no` (header is 0)."""
    return rf"""
{table}_lines AS (
    SELECT file_id, ticker, generate_subscripts(lines, 1) - 1 AS line_no,
           unnest(list_transform(lines, lambda line:
               list_transform(string_split(line, ','), lambda field: trim(field, ' ')))) AS fields
    FROM (SELECT *, list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda line: line <> '')
              AS lines FROM {table})
)"""


def parse_date(text: str) -> str:
    """Build an expression that parses a yyyy-MM-dd string, returning null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'
                     THEN try_cast({text} AS DATE) END"""


def _checked_files_ctes(
    table: str, columns: list[str], is_missing_setting: str = "false"
) -> str:
    """Build CTEs for file validation status (`<table>_checked`) and valid files' rows (`<table>_rows`)."""
    field_checks, select_exprs = [], []
    for position, name in enumerate(columns, start=1):
        text = f"fields[{position}]"
        if name == "date":
            expr = parse_date(text)
        elif name == "volume":
            expr = rf"try_cast(regexp_extract({text}, '^[+-]?\d+$') AS BIGINT)"
        elif name == "refit_day":
            expr = (
                f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"
            )
        else:
            expr = f"CASE WHEN regexp_full_match({text}, {NUMBER_PATTERN}) THEN {text}::DOUBLE END"
        field_checks.append(f"({text} = '' OR {expr} IS NOT NULL)")
        select_exprs.append(
            f"{finite_or_null(expr) if 'DOUBLE' in expr else expr} AS {name}"
        )
    return f"""{file_lines_cte(table)},
{table}_checked AS (
    SELECT f.*, coalesce(n_lines, 0) AS n_lines,
           CASE WHEN csv_text IS NULL THEN 'no_text'
                WHEN ticker IS NULL OR length(ticker) > 10 THEN 'bad_ticker'
                WHEN {is_missing_setting} THEN 'missing_setting'
                WHEN miscounted THEN 'field_count'
                WHEN malformed THEN 'bad_value'
                WHEN undated THEN 'missing_date'
                WHEN n_dates < n_lines THEN 'repeated_date'
                ELSE 'ok' END AS status
    FROM {table} f LEFT JOIN (
        SELECT file_id, count(*) AS n_lines, count(DISTINCT fields[1]) AS n_dates,
               bool_or(len(fields) <> {len(columns)}) AS miscounted,
               bool_or(NOT ({" AND ".join(field_checks)})) AS malformed, bool_or(fields[1] = '') AS undated
        FROM {table}_lines WHERE line_no > 0 GROUP BY file_id) USING (file_id)
),
{table}_rows AS (
    SELECT file_id, ticker, {", ".join(select_exprs)} FROM {table}_lines
    WHERE line_no > 0 AND file_id IN (SELECT file_id FROM {table}_checked WHERE status = 'ok')
)"""


_PRICE_FIELDS = ["date", *PRICE_VALUES.split(", ")]
_MODEL_FIELDS = ["forecasted_vol", "omega", "alpha", "beta", "refit_day", "persistence"]

CHECKED_PRICE_FILES = _checked_files_ctes("price_files", _PRICE_FIELDS)
CHECKED_FORECAST_FILES = _checked_files_ctes(
    "forecast_files",
    _PRICE_FIELDS + _MODEL_FIELDS,
    "window_size IS NULL OR refit_every IS NULL",
)

LOADED_PRICES = f"""{CHECKED_PRICE_FILES},
loaded_prices AS (
    SELECT ticker, date, {PRICE_VALUES}, file_id
    FROM (FROM prices UNION ALL BY NAME FROM price_files_rows)
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY file_id DESC NULLS LAST) = 1
)"""


def file_scores_cte(prices_table: str) -> str:
    """Build the `file_scores` CTE, scoring each valid forecast file with the default settings."""
    return f"""{CHECKED_FORECAST_FILES},
file_days AS (
    SELECT f.file_id, date, log_return, {strategy_log_return()} AS strat
    FROM (SELECT file_id, ticker, date, lag({raw_weight("forecasted_vol", "0.10", "1.5")}) OVER (
              PARTITION BY file_id ORDER BY date) AS weight
          FROM forecast_files_rows) f
    JOIN {cleaned_subquery(prices_table, "log_return")} USING (ticker, date) WHERE weight IS NOT NULL
),
file_scores AS (
    SELECT file_id, ticker, coalesce(n_days, 0) AS n_days, {score_columns()}
    FROM forecast_files_checked
    LEFT JOIN {scores_subquery("file_days", "file_id", BOTH_LEGS)} USING (file_id)
    WHERE status = 'ok'
)"""
