"""DuckDB reference SQL for the stored-forecast queries with exact results."""

from evenkeel.plans.inputs_sql import (
    CLEAN_FORECASTS,
    CLEAN_PRICES,
    NAIVE,
    PRICE_VALUES,
    finite_or_null,
)

_OWN = f"own AS (FROM {CLEAN_FORECASTS} SEMI JOIN backtest_runs USING (run_id, ticker))"

GARCH_REPORT = f"""
SELECT run_id, ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_forecasts,
       count(*) FILTER (refit_day) AS n_refits, avg(forecasted_vol) AS mean_vol,
       min(forecasted_vol) AS min_vol, max(forecasted_vol) AS max_vol,
       last(forecasted_vol ORDER BY date) AS latest_vol, avg(alpha) AS mean_alpha,
       avg(beta) AS mean_beta, avg(persistence) AS mean_persistence,
       count(*) FILTER (persistence >= 1) AS n_nonstationary, n_nonstationary = 0 AS stationary
FROM {CLEAN_FORECASTS} GROUP BY run_id, ticker
"""

NONSTATIONARY_FITS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, ticker ORDER BY date) AS place
    FROM {CLEAN_FORECASTS}
),
explosive AS (
    SELECT *, place - row_number() OVER (PARTITION BY run_id, ticker ORDER BY date) AS island
    FROM numbered WHERE persistence >= 1
)
SELECT run_id, ticker, date, alpha, beta, persistence,
       min(date) OVER spell AS spell_start, count(*) OVER spell AS spell_days
FROM explosive WINDOW spell AS (PARTITION BY run_id, ticker, island)
"""

VOLATILITY_OUTLOOK = f"""
WITH RECURSIVE latest AS (
    FROM {CLEAN_FORECASTS} WHERE forecasted_vol > 0 AND omega > 0 AND persistence > 0
    QUALIFY date = max(date) OVER (PARTITION BY run_id, ticker)
),
path AS (
    SELECT run_id, ticker, date, omega, persistence AS p, 1 AS horizon,
           forecasted_vol * forecasted_vol / 252 AS variance, variance AS total
    FROM latest
    UNION ALL
    SELECT run_id, ticker, date, omega, p, horizon + 1, omega + p * variance,
           total + omega + p * variance
    FROM path WHERE horizon < 63
)
SELECT run_id, ticker, horizon, date AS as_of,
       {finite_or_null("sqrt(252 * total / horizon)")} AS expected_vol,
       CASE WHEN p < 1 THEN sqrt(252 * omega / (1 - p)) END AS long_run_vol,
       CASE WHEN p < 1 THEN ln(0.5) / ln(p) END AS half_life
FROM path WHERE horizon IN (1, 5, 21, 63)
"""

AUDIT_REFIT_SETTINGS = f"""
WITH {_OWN},
numbered AS (
    SELECT run_id, refit_day, row_number() OVER (PARTITION BY run_id ORDER BY date) - 1 AS step
    FROM own
),
distances AS (
    SELECT run_id, step - lag(step) OVER (PARTITION BY run_id ORDER BY step) AS distance
    FROM numbered WHERE refit_day
),
commonest AS (
    SELECT run_id, first(distance ORDER BY n DESC, distance)::INT AS observed_refit
    FROM (SELECT *, count(*) AS n FROM distances WHERE distance IS NOT NULL GROUP BY ALL)
    GROUP BY run_id
)
SELECT run_id, ticker, refit_every, count(step) AS n_forecasts, observed_refit,
       CASE WHEN refit_every >= 1 THEN
           count(*) FILTER (refit_day <> (step % nullif(refit_every, 0) = 0)) END AS n_off_schedule
FROM backtest_runs LEFT JOIN numbered USING (run_id) LEFT JOIN commonest USING (run_id)
GROUP BY run_id, ticker, refit_every, observed_refit
"""

EXPORT_FORECAST_FILES = f"""
SELECT run_id, ticker, date, {PRICE_VALUES},
       forecasted_vol, omega, alpha, beta, refit_day, persistence
FROM {CLEAN_FORECASTS} JOIN {CLEAN_PRICES} USING (ticker, date)
"""

COMPARE_RUNS = f"""
WITH {_OWN},
pairs AS (
    SELECT run_id, ticker, lag(run_id) OVER (PARTITION BY ticker ORDER BY run_id) AS previous_run_id
    FROM backtest_runs QUALIFY previous_run_id IS NOT NULL
),
differences AS (
    SELECT p.run_id, a.forecasted_vol - b.forecasted_vol AS d
    FROM pairs p JOIN own a USING (run_id)
    JOIN own b ON b.run_id = previous_run_id AND b.date = a.date
)
SELECT run_id, ticker, previous_run_id, count(d) AS n_shared, avg(d) AS mean_diff,
       avg(abs(d)) AS mean_abs_diff, max(abs(d)) AS max_abs_diff
FROM pairs LEFT JOIN differences USING (run_id) GROUP BY ALL
"""

DUPLICATE_RUNS = f"""
WITH {_OWN},
contents AS (
    SELECT run_id, ticker, count(*) AS n_forecasts,
           list((date, forecasted_vol, omega, alpha, beta, persistence, refit_day) ORDER BY date)
               AS rows
    FROM own GROUP BY run_id, ticker
)
SELECT a.run_id, a.ticker, min(b.run_id) AS first_run_id, count(*) AS n_copies, a.n_forecasts
FROM contents a JOIN contents b ON a.ticker = b.ticker AND a.rows IS NOT DISTINCT FROM b.rows
GROUP BY ALL HAVING count(*) > 1
"""

_BESIDE_NAIVE = f"""{NAIVE},
examples AS (
    SELECT run_id, ticker, year(date)::INT AS year, log_return AS r, forecasted_vol AS garch,
           naive_vol AS naive, abs(log_return) * sqrt(252 * pi() / 2) AS target
    FROM {CLEAN_FORECASTS} JOIN naive USING (ticker, date)
    WHERE forecasted_vol > 0 AND naive_vol > 0 AND log_return IS NOT NULL
)"""

FORECAST_ACCURACY = f"""
WITH {_BESIDE_NAIVE}
SELECT run_id, ticker, count(*) AS n_days,
       avg(pow(r * r - g, 2)) AS garch_mse, avg(pow(r * r - n, 2)) AS naive_mse,
       avg(ln(g) + r * r / g) AS garch_qlike, avg(ln(n) + r * r / n) AS naive_qlike,
       garch_qlike < naive_qlike AS garch_wins
FROM (SELECT *, garch * garch / 252 AS g, naive * naive / 252 AS n FROM examples)
JOIN backtest_runs USING (run_id, ticker) GROUP BY run_id, ticker
"""

RESIDUAL_DIAGNOSTICS = f"""
WITH {_OWN},
residuals AS (
    SELECT run_id, ticker, date, log_return / (forecasted_vol / sqrt(252)) AS z
    FROM own JOIN {CLEAN_PRICES} USING (ticker, date)
    WHERE forecasted_vol > 0 AND log_return IS NOT NULL
)
SELECT run_id, ticker, count(*) AS n_days, avg(z) AS mean_z, avg(z * z) AS mean_z2,
       avg(pow(z, 4)) / nullif(pow(mean_z2, 2), 0) AS kurtosis,
       count(*) FILTER (z < -2.326348) AS n_breaches, n_breaches / n_days AS breach_rate,
       count(*) FILTER (z < -2.326348 AND previous < -2.326348) AS n_repeats
FROM (SELECT *, lag(z) OVER (PARTITION BY run_id ORDER BY date) AS previous FROM residuals)
GROUP BY run_id, ticker
"""

FORECAST_BLEND = f"""
WITH {_BESIDE_NAIVE},
training AS (
    SELECT tested.year, count(*) AS n_train, avg(garch) AS g, avg(naive) AS n, avg(target) AS t,
           var_pop(garch) AS gg, var_pop(naive) AS nn, covar_pop(garch, naive) AS gn,
           covar_pop(garch, target) AS gt, covar_pop(naive, target) AS nt
    FROM (SELECT DISTINCT year FROM examples) tested JOIN examples ON examples.year < tested.year
    GROUP BY tested.year
),
fits AS (
    SELECT year, n_train, (nn * gt - gn * nt) / (gg * nn - gn * gn) AS garch_coef,
           (gg * nt - gn * gt) / (gg * nn - gn * gn) AS naive_coef,
           t - garch_coef * g - naive_coef * n AS intercept
    FROM training WHERE gg * nn - gn * gn > 1e-10 * gg * nn
)
SELECT year, n_train, count(*) AS n_test, intercept, garch_coef, naive_coef,
       sqrt(avg(pow(intercept + garch_coef * garch + naive_coef * naive - target, 2)))
           AS blend_rmse,
       sqrt(avg(pow(garch - target, 2))) AS garch_rmse,
       sqrt(avg(pow(naive - target, 2))) AS naive_rmse
FROM examples JOIN fits USING (year) GROUP BY year, n_train, intercept, garch_coef, naive_coef
"""
