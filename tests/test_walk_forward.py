import math
import random

import pytest
from pyspark.sql.functions import col

from evenkeel.operators.forecast_reports import convergence_report
from evenkeel.operators.walk_forward import (
    continue_runs,
    walk_forward_garch,
    window_search,
)
from evenkeel.plans import models
from evenkeel.sources.tables import FORECASTS, PRICES, RUNS
from tests.garch_by_hand import (
    best_likelihood,
    best_parameters,
    forecast_and_likelihood,
    series_by_ticker,
)
from tests.support import (
    day,
    make_dataframe,
    simulate_garch_returns,
    make_price_rows,
    values,
)


def parameters(row):
    return row.omega, row.alpha, row.beta


def windows_by_day(prices, window_size):
    return {
        (ticker, rows[end].date): [
            row.log_return for row in rows[end - window_size : end]
        ]
        for ticker, rows in series_by_ticker(prices).items()
        for end in range(window_size, len(rows))
    }


@pytest.mark.parametrize(
    "query", [models.walk_forward_garch, models.walk_forward_weekly]
)
def test_forecasts_use_maximum_likelihood_fits_on_trailing_windows(
    spark, data_dir, query
):
    windows = windows_by_day(PRICES.read(spark, data_dir), 756)
    rows = sorted(query(spark, data_dir).collect())
    assert [(row.ticker, row.date) for row in rows] == sorted(windows)

    fitted_rows = [row for row in rows if row.omega is not None]
    assert all(
        any(windows[r.ticker, r.date]) == (r.omega is not None)
        for r in rows
        if r.refit_day
    )
    for row in fitted_rows:
        assert row.omega > 0 and row.alpha >= 0 and row.beta >= 0
        assert row.persistence == row.alpha + row.beta <= 1
    for row in random.Random(1).choices(fitted_rows, k=30):
        window = windows[row.ticker, row.date]
        forecast, likelihood = forecast_and_likelihood(window, *parameters(row))
        assert row.forecasted_vol == pytest.approx(forecast, rel=1e-10)
        assert not row.refit_day or likelihood > best_likelihood(window) - 0.1


def test_fits_reach_maximum_likelihood_with_splits_halts_and_white_noise(spark):
    rng, samples = random.Random(5), {}
    for seed in range(10):
        split_returns = simulate_garch_returns(251, seed)
        halt_returns = simulate_garch_returns(251, seed)
        split_returns[rng.randrange(250)] = -2.3
        halt_returns[100:160] = [0.0] * 60
        white_noise = simulate_garch_returns(251, seed, omega=1e-4, alpha=0.0, beta=0.0)
        samples |= {
            f"split{seed}": split_returns,
            f"halt{seed}": halt_returns,
            f"noise{seed}": white_noise,
        }
    prices = make_dataframe(
        spark,
        PRICES,
        [row for item in samples.items() for row in make_price_rows(*item)],
    )
    likelihood_gaps = [
        best_likelihood(samples[row.ticker][:-1])
        - forecast_and_likelihood(samples[row.ticker][:-1], *parameters(row))[1]
        for row in walk_forward_garch(prices, window=250).collect()
    ]
    assert len(likelihood_gaps) == 30
    assert sum(gap > 0.1 for gap in likelihood_gaps) <= 1


@pytest.mark.parametrize("window", [1, 2, 40])
def test_degenerate_series_produce_valid_parameters(spark, window):
    rng = random.Random(2)
    base_returns = simulate_garch_returns(120, seed=8)
    samples = {
        "halted": base_returns[:50] + [0.0] * 35 + base_returns[85:],
        "sparse": [value * (rng.random() < 0.05) for value in base_returns],
        "constant": [0.001] * 120,
        "absurd": [value * 10.0 ** rng.randint(-200, 200) for value in base_returns],
    }
    prices = make_dataframe(
        spark,
        PRICES,
        [row for item in samples.items() for row in make_price_rows(*item)],
    )
    windows = windows_by_day(prices, window)
    for row in walk_forward_garch(prices, window).collect():
        if any(windows.pop((row.ticker, row.date))):
            assert (
                row.omega > 0 and min(row.alpha, row.beta) >= 0 and row.persistence <= 1
            )
            assert row.forecasted_vol > 0
    assert not windows


def test_known_parameters_are_recovered(spark):
    returns = simulate_garch_returns(4001, seed=42)
    (fit,) = walk_forward_garch(
        make_dataframe(spark, PRICES, make_price_rows("A", returns)), 4000
    ).collect()
    assert (fit.alpha, fit.beta) == pytest.approx((0.13, 0.84), abs=0.03)
    assert fit.converged
    true_params_likelihood = forecast_and_likelihood(returns[:-1], 5e-6, 0.13, 0.84)[1]
    assert (
        forecast_and_likelihood(returns[:-1], *parameters(fit))[1]
        >= true_params_likelihood
    )


def test_persistence_can_reach_exactly_one(spark):
    rising_vol_returns = [
        value * 1.02**i for i, value in enumerate(simulate_garch_returns(201, seed=3))
    ]
    (fit,) = walk_forward_garch(
        make_dataframe(spark, PRICES, make_price_rows("A", rising_vol_returns)), 200
    ).collect()
    assert fit.persistence == 1.0


def test_forecasts_have_no_lookahead_bias(spark):
    returns = simulate_garch_returns(160, seed=1)
    shocked_returns = [*returns[:130], -0.5, *returns[131:]]
    baseline_forecasts, shocked_forecasts = (
        values(
            walk_forward_garch(
                make_dataframe(spark, PRICES, make_price_rows("A", r)), 100
            ),
            "forecasted_vol",
        )
        for r in (returns, shocked_returns)
    )
    assert baseline_forecasts[:31] == shocked_forecasts[:31]
    assert baseline_forecasts[31] != shocked_forecasts[31]


def test_results_do_not_depend_on_block_size_or_other_tickers(spark):
    target_rows = make_price_rows("A", simulate_garch_returns(150, seed=1))
    other_rows = make_price_rows(
        "B", simulate_garch_returns(300, seed=2)
    ) + make_price_rows("C", [0.01] * 20)
    single_ticker_df = walk_forward_garch(
        make_dataframe(spark, PRICES, target_rows), 100, refit_every=3, block_fits=1
    )
    multi_ticker_df = walk_forward_garch(
        make_dataframe(spark, PRICES, other_rows + target_rows), 100, refit_every=3
    )
    assert sorted(single_ticker_df.collect()) == sorted(
        multi_ticker_df.filter("ticker = 'A'").collect()
    )


def test_daily_fits_match_independent_single_window_fits(spark):
    returns = simulate_garch_returns(130, seed=9)
    single_window_rows = [
        row
        for n in range(30)
        for row in make_price_rows(f"T{n}", returns[n : n + 101], n)
    ]
    rolling_fits, independent_fits = (
        sorted(
            walk_forward_garch(make_dataframe(spark, PRICES, rows), 100)
            .drop("ticker")
            .collect()
        )
        for rows in (make_price_rows("A", returns), single_window_rows)
    )
    assert len(rolling_fits) == 30 and rolling_fits == independent_fits


def test_convergence_report_counts_fits_that_exhaust_max_steps(spark):
    prices = make_dataframe(
        spark, PRICES, make_price_rows("A", simulate_garch_returns(160, seed=1))
    )
    assert convergence_report(walk_forward_garch(prices, 100)).collect() == [
        ("A", 60, 0, None)
    ]
    step_limited_fits = walk_forward_garch(prices, 100, max_steps=1)
    failures = sorted(step_limited_fits.filter("NOT converged").collect())
    assert failures and all(row.forecasted_vol > 0 for row in failures)
    assert convergence_report(step_limited_fits).collect() == [
        ("A", 60, len(failures), failures[0].date)
    ]


def test_window_search_losses_match_brute_force_fits(spark):
    series = {f"T{seed}": simulate_garch_returns(192, seed) for seed in range(4)}
    prices = make_dataframe(
        spark,
        PRICES,
        [row for item in series.items() for row in make_price_rows(*item)],
    )
    for row in window_search(prices, (100, 150), refit_every=21).collect():
        returns, losses = series[row.ticker], []
        for step, log_return in enumerate(returns[150:]):
            window = returns[150 + step - row.window_size : 150 + step]
            if step % 21 == 0:
                fitted_params = best_parameters(window)
            variance = forecast_and_likelihood(window, *fitted_params)[0] ** 2 / 252
            losses.append(math.log(variance) + log_return**2 / variance)
        assert row.qlike == pytest.approx(sum(losses) / 42, abs=0.05)


def test_continued_runs_refit_to_maximum_likelihood(spark):
    returns = simulate_garch_returns(290, seed=5)
    run = {"run_id": 1, "ticker": "A"}
    new_forecasts = continue_runs(
        make_dataframe(spark, RUNS, [run | {"window_size": 250, "refit_every": 5}]),
        make_dataframe(spark, FORECASTS, [run | {"date": day(249)}]),
        make_dataframe(spark, PRICES, make_price_rows("A", returns)),
    )
    rows = sorted(new_forecasts.collect())
    refits = [
        (returns[n : n + 250], row) for n, row in enumerate(rows) if row.refit_day
    ]
    assert len(refits) == 9
    for window, row in refits:
        assert (
            forecast_and_likelihood(window, *parameters(row))[1]
            > best_likelihood(window) - 0.1
        )


def test_parameters_carry_forward_between_refits_and_are_null_for_all_zero_windows(
    spark,
):
    returns = [
        0.0,
        0.0,
        None,
        0.0,
        math.nan,
        0.01,
        -0.02,
        0.03,
        -0.01,
        math.inf,
        0.005,
        0.02,
        0.01,
    ]
    fits = walk_forward_garch(
        make_dataframe(spark, PRICES, make_price_rows("A", returns)), 3, refit_every=3
    )
    rows = fits.orderBy("date").collect()
    assert [row.refit_day for row in rows] == [
        True,
        False,
        False,
        True,
        False,
        False,
        True,
    ]
    assert [row.forecasted_vol is None for row in rows] == [True] * 3 + [False] * 4
    assert (
        parameters(rows[3])
        == parameters(rows[4])
        == parameters(rows[5])
        != parameters(rows[6])
    )
    assert convergence_report(fits).collect() == [("A", 3, 1, day(5))]


def test_invalid_arguments_and_insufficient_history(spark):
    prices = make_dataframe(spark, PRICES, make_price_rows("A", [0.01, 0.02, 0.03]))
    assert walk_forward_garch(prices, window=3).isEmpty()
    with pytest.raises(ValueError, match="A has 3 returns"):
        walk_forward_garch(prices, window=3, strict=True)
    with pytest.raises(ValueError, match="refit_every"):
        walk_forward_garch(prices, refit_every=0)
    with pytest.raises(ValueError, match="log_return"):
        walk_forward_garch(prices.drop("log_return"))


def test_window_search_scores_all_windows_on_the_same_days(spark):
    returns = [0.0] * 65 + simulate_garch_returns(135, seed=4)
    prices = make_dataframe(
        spark,
        PRICES,
        make_price_rows("A", returns) + make_price_rows("FLAT", [0.0] * 70),
    )
    scores = {
        (r.ticker, r.window_size): r
        for r in window_search(prices, (40, 60), 7).collect()
    }
    for window_size in (40, 60):
        aligned_prices = prices.filter(
            (col("ticker") == "A") & (col("date") >= day(60 - window_size))
        )
        rows = (
            walk_forward_garch(aligned_prices, window_size, 7)
            .dropna(subset="omega")
            .collect()
        )
        variance_return_pairs = [
            (row.forecasted_vol**2 / 252, row.log_return) for row in rows
        ]
        losses = [math.log(v) + r * r / v for v, r in variance_return_pairs]
        assert scores["A", window_size].n_days == len(losses) == 133
        assert scores["A", window_size].qlike == pytest.approx(
            sum(losses) / len(losses)
        )
        assert scores["FLAT", window_size][2:] == (0, None, False)
    best, worst = sorted((scores["A", 40], scores["A", 60]), key=lambda row: row.qlike)
    assert best.is_best and not worst.is_best


def expected_resumed_forecasts(
    returns, window, refit_every, n_stored, last_day, has_parameters
):
    """Return the expected (date, refit_day, has_parameters) for each new forecast of a resumed run."""
    expected = []
    for end in range(max(last_day + 1, window), len(returns)):
        is_refit_day = (
            n_stored + len(expected)
        ) % refit_every == 0 or not has_parameters
        has_parameters = (
            any(returns[end - window : end]) if is_refit_day else has_parameters
        )
        expected.append((day(end), is_refit_day, has_parameters))
    return expected


@pytest.mark.parametrize("block_fits", [1, 256])
def test_continued_runs_preserve_their_refit_schedules(spark, block_fits):
    returns = (
        simulate_garch_returns(30, seed=6)
        + [0.0] * 19
        + simulate_garch_returns(30, seed=7)
    )
    cases = [
        (10, 5, 3, 20, 0.1),
        (10, 5, 5, 20, 0.1),
        (10, 7, 3, 20, None),
        (10, 7, 3, 41, -0.1),
        (25, 4, 2, 5, 0.1),
        (10, 2**31 - 1, 2, 20, math.nan),
        (2**31 - 1, 1, 2, 20, 0.1),
        (10, 1, 3, 78, 0.1),
    ]
    runs, stored_forecasts, prices = [], [], []
    for run_id, (window, refit_every, n_stored, last_day, alpha) in enumerate(cases):
        run = {"run_id": run_id, "ticker": f"T{run_id}"}
        runs.append(run | {"window_size": window, "refit_every": refit_every})
        prices += make_price_rows(run["ticker"], returns)
        stored_forecasts += [
            run
            | {
                "date": day(last_day - offset),
                "omega": 1e-5,
                "alpha": alpha,
                "beta": 0.8,
            }
            for offset in range(n_stored)
        ]
    tables = (
        make_dataframe(spark, RUNS, runs),
        make_dataframe(spark, FORECASTS, stored_forecasts),
        make_dataframe(spark, PRICES, prices),
    )
    new_forecasts = (
        continue_runs(*tables, block_fits=block_fits).orderBy("date").collect()
    )

    for run_id, (window, *schedule, alpha) in enumerate(cases):
        rows = [row for row in new_forecasts if row.run_id == run_id]
        expected = expected_resumed_forecasts(
            returns, window, *schedule, has_parameters=alpha == 0.1
        )
        assert [
            (row.date, row.refit_day, row.omega is not None) for row in rows
        ] == expected
        last_params = (1e-5, alpha, 0.8)
        for end, row in enumerate(rows, start=len(returns) - len(rows)):
            assert row.refit_day or parameters(row) == last_params
            last_params = parameters(row)
            if row.omega is not None:
                expected_vol = forecast_and_likelihood(
                    returns[end - window : end], *last_params
                )[0]
                assert row.forecasted_vol == pytest.approx(expected_vol, rel=1e-10)
