import numpy as np
import pytest

from evenkeel.operators.garch import RUNS_PER_BUCKET, pooled_garch, replay_forecasts
from evenkeel.plans import models
from evenkeel.sources.tables import FORECASTS, PRICES, RUNS
from tests.garch_by_hand import (
    best_likelihood,
    forecast_and_likelihood,
    series_by_ticker,
)
from tests.support import day, make_dataframe, simulate_garch_returns, make_price_rows


def collect_returns_by_ticker(spark, data_dir):
    series = series_by_ticker(PRICES.read(spark, data_dir))
    return {ticker: [row.log_return for row in rows] for ticker, rows in series.items()}


def test_next_day_fits_use_latest_window(spark, data_dir):
    series = series_by_ticker(PRICES.read(spark, data_dir))
    fits = models.next_day_garch(spark, data_dir).collect()
    assert sorted(fit.ticker for fit in fits) == sorted(
        t for t in series if len(series[t]) >= 756
    )
    for fit in fits:
        window = [row.log_return for row in series[fit.ticker][-756:]]
        assert fit.as_of == series[fit.ticker][-1].date
        if not any(window):
            assert fit[2:] == (None,) * 6
            continue
        expected = forecast_and_likelihood(window, fit.omega, fit.alpha, fit.beta)
        assert (fit.forecasted_vol, fit.log_likelihood) == pytest.approx(
            expected, rel=1e-10
        )
        assert fit.log_likelihood > best_likelihood(window) - 0.1


def test_pooled_fit_is_at_least_as_good_as_grid_search(spark, data_dir):
    nonzero_series = {
        t: r for t, r in collect_returns_by_ticker(spark, data_dir).items() if any(r)
    }
    fits = models.pooled_garch(spark, data_dir).collect()
    assert sorted(fit.ticker for fit in fits) == sorted(nonzero_series)
    ((alpha, beta),) = {(fit.alpha, fit.beta) for fit in fits}
    assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.9999

    def evaluate(returns, alpha, beta):
        omega = (1 - alpha - beta) * np.mean(np.square(returns))
        return omega, *forecast_and_likelihood(returns, omega, alpha, beta)

    for fit in fits:
        actual = (fit.omega, fit.forecasted_vol, fit.log_likelihood)
        assert actual == pytest.approx(
            evaluate(nonzero_series[fit.ticker], alpha, beta), rel=1e-9
        )
        assert fit.n_returns == len(nonzero_series[fit.ticker])
    persistence, alpha_share = np.meshgrid(
        1 - np.geomspace(1e-4, 1, 60), np.linspace(0, 1, 60) ** 2
    )
    grid = persistence * alpha_share, persistence * (1 - alpha_share)
    grid_max = sum(
        evaluate(returns, *grid)[2] for returns in nonzero_series.values()
    ).max()
    assert sum(fit.log_likelihood for fit in fits) >= grid_max - 1e-3


def test_pooled_fit_handles_single_return(spark):
    (fit,) = pooled_garch(
        make_dataframe(spark, PRICES, make_price_rows("A", [0.02]))
    ).collect()
    assert fit.forecasted_vol == pytest.approx(0.02 * 252**0.5)


def test_pooled_fit_warns_if_not_converged_within_max_steps(spark):
    prices = make_dataframe(
        spark, PRICES, make_price_rows("A", simulate_garch_returns(500, seed=1))
    )
    assert pooled_garch(prices).first().converged
    with pytest.warns(UserWarning, match="not converged"):
        assert not pooled_garch(prices, max_steps=0).first().converged


def test_replay_covers_all_runs_of_skewed_ticker(spark):
    run_ids = range(5 * RUNS_PER_BUCKET)
    runs = [{"run_id": run_id, "ticker": "A", "window_size": 3} for run_id in run_ids]
    parameters = {"omega": 5e-6, "alpha": 0.10, "beta": 0.85}
    forecasts = [
        run | parameters | {"date": day(offset)} for run in runs for offset in (2, 3, 4)
    ]
    replayed = replay_forecasts(
        make_dataframe(spark, RUNS, runs),
        make_dataframe(spark, FORECASTS, forecasts),
        make_dataframe(
            spark, PRICES, make_price_rows("A", [0.01, -0.02, 0.03, -0.01, 0.005])
        ),
    )
    expected = {day(3): 0.32510597, day(4): 0.31891377}
    actual = {(row.run_id, row.date): row.replayed_vol for row in replayed.collect()}
    assert actual == pytest.approx(
        {(i, date): expected[date] for i in run_ids for date in expected}
    )
