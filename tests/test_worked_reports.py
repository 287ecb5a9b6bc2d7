"""Check the reports on small inputs against results calculated by hand or in plain Python."""

import datetime
import itertools
import math
import random
from statistics import NormalDist, fmean, stdev

import numpy as np
import pytest

from evenkeel.functions.tails import normal_tail
from evenkeel.operators import (
    backtest,
    forecast_accuracy,
    forecast_reports,
    frictions,
    hindsight,
    performance,
    price_quality,
    run_comparison,
    significance,
    tuning,
)
from evenkeel.sources.tables import (
    BILL_RATES,
    DAILY_BARS,
    FORECASTS,
    PRICES,
    RUNS,
    SIZING_GRID,
)
from tests.support import day, make_dataframe, simulate_garch_returns, make_price_rows

SQRT_252 = math.sqrt(252)
RUN = {"run_id": 1, "ticker": "A"}


def make_run_inputs(spark, forecasts, log_returns, first_day=0, **settings):
    indexed_forecasts = enumerate(forecasts, first_day)
    return (
        make_dataframe(spark, RUNS, [RUN | settings]),
        make_dataframe(
            spark,
            FORECASTS,
            [RUN | {"date": day(n), "forecasted_vol": v} for n, v in indexed_forecasts],
        ),
        make_dataframe(spark, PRICES, make_price_rows("A", log_returns, first_day)),
    )


def make_run_with_weights(spark, weights, simple_returns, first_day=1):
    """Build run inputs that produce the given weights and asset returns, starting on `first_day`."""
    forecasts = [0.1 / weight for weight in weights] + [1.0]
    return make_run_inputs(
        spark, forecasts, [0.0, *map(math.log1p, simple_returns)], first_day - 1
    )


def annualised_vol(*gross_returns):
    return SQRT_252 * stdev(map(math.log, gross_returns))


def sharpe_ratio(*gross_returns):
    return 252 * fmean(map(math.log, gross_returns)) / annualised_vol(*gross_returns)


def assert_rows_approx_equal(actual_df, *expected):
    rows = sorted(actual_df.drop("run_id", "ticker").collect())
    assert rows == [pytest.approx(row, abs=1e-9) for row in expected]


def test_drawdown_episodes(spark):
    # The equity curve is 1.1, 0.99, 0.891, 1.1583, 1.2741 and 1.0193.
    days = backtest.get_evaluation_days(
        *make_run_with_weights(spark, [1] * 6, [0.1, -0.1, -0.1, 0.3, 0.1, -0.2])
    )
    episodes = performance.drawdown_episodes(days)
    assert_rows_approx_equal(
        episodes, (day(1), day(3), day(4), -0.19, 2), (day(5), day(6), None, -0.2, 1)
    )


def test_period_performance(spark):
    # The run covers the last two weekdays of 2023 and the first of 2024.
    days = backtest.get_evaluation_days(
        *make_run_with_weights(spark, [0.5] * 3, [0.1, 0.2, -0.5], first_day=-3)
    )
    expected_2023 = (
        2,
        0.32,
        0.155,
        annualised_vol(1.1, 1.2),
        annualised_vol(1.05, 1.1),
    )
    expected_2024 = (1, -0.5, -0.25, None, None)
    assert_rows_approx_equal(
        performance.period_performance(days),
        *[
            ("2023", *expected_2023),
            ("2023-12", *expected_2023),
            ("2024", *expected_2024),
            ("2024-01", *expected_2024),
        ],
        (
            "all",
            3,
            -0.34,
            -0.13375,
            annualised_vol(1.1, 1.2, 0.5),
            annualised_vol(1.05, 1.1, 0.75),
        ),
    )


def test_regime_performance(spark):
    days = backtest.get_evaluation_days(
        *make_run_with_weights(spark, [0.5, 1, 0.25, 1.25], [0.2, 0.1, -0.4, 0.04])
    )
    # The same-day (unlagged) forecasts are 0.1, 0.4, 0.08 and 1.
    high_vol_stats = (
        math.log(1.1 * 1.04) / 2,
        math.log(1.1 * 1.05) / 2,
        annualised_vol(1.1, 1.04),
        annualised_vol(1.1, 1.05),
    )
    low_vol_stats = (
        math.log(1.2 * 0.6) / 2,
        math.log(1.1 * 0.9) / 2,
        annualised_vol(1.2, 0.6),
        annualised_vol(1.1, 0.9),
    )
    regimes = performance.regime_performance(days, regimes=2)
    assert_rows_approx_equal(
        regimes,
        (1, 2, 0.09, 0.375, *low_vol_stats),
        (2, 2, 0.7, 1.125, *high_vol_stats),
    )


def test_portfolio_backtest(spark):
    first_run_df = backtest.get_evaluation_days(
        *make_run_with_weights(spark, [1, 0.5], [0.1, -0.2])
    )
    second_run_df = backtest.get_evaluation_days(
        *make_run_with_weights(spark, [0.5], [0.3])
    )
    portfolio = performance.portfolio_backtest(first_run_df.union(second_run_df))
    assert_rows_approx_equal(
        portfolio,
        (day(1), 2, 0.2, 0.125, 1.2, 1.125, 0, 0),
        (day(2), 1, -0.2, -0.1, 0.96, 1.0125, -0.2, -0.1),
    )


def test_timing_attribution(spark):
    # The mean weight is 0.75. Mean returns are -0.02 for the asset and 0.005 for the strategy.
    days = backtest.get_evaluation_days(
        *make_run_with_weights(spark, [1.25, 0.25], [0.02, -0.06])
    )
    expected = (2, 0.75, 252 * 0.005, 252 * 0.02, 1.25, 0.25, -0.015, -0.045)
    assert_rows_approx_equal(performance.timing_attribution(days), expected)


def test_scorecard(spark):
    sharpe_pairs = [(1.0, 1.5), (0.5, 0.5), (2.0, 1.0), (0.0, 2.0), (None, 9.0)]
    schema = ", ".join(f"{name} double" for name in backtest.SCORE_COLUMNS)
    scorecard = performance.scorecard(
        spark.createDataFrame([(*p, *[None] * 6) for p in sharpe_pairs], schema)
    )
    unscored_rows = [
        (name, 0, 0, 0, *[None] * 5) for name in sorted(backtest.FIGURES[1:])
    ]
    assert_rows_approx_equal(
        scorecard, *unscored_rows, ("sharpe", 4, 2, 1, 0.75, 1.25, -0.25, 0.25, 0.875)
    )


def test_net_of_costs(spark):
    days = backtest.get_evaluation_days(
        *make_run_with_weights(spark, [1.5, 0.5], [0.1, -0.1])
    )
    # Day 1 has turnover of 1.5 and borrows 0.5; day 2 has turnover of 1.
    growth_factors = 1 + 0.15 - 0.015 - 0.0005, 1 - 0.05 - 0.01
    annualized_return = math.prod(growth_factors) ** 126 - 1
    net_scores = frictions.score_net_of_costs(
        days, trade_cost=0.01, borrow_rate=0.252
    ).first()
    assert net_scores[2:] == pytest.approx(
        (
            2,
            2.5,
            sharpe_ratio(*growth_factors),
            -0.06,
            annualized_return,
            annualized_return / 0.06,
        )
    )


def test_excess_sharpe(spark):
    days = backtest.get_evaluation_days(
        *make_run_with_weights(spark, [0.5, 0.5, 1.5], [0.02, -0.04, 0.06])
    )
    rate_rows = [{"rate_date": day(2), "annual_rate": 0.252}, {"rate_date": day(3)}]
    bh_sharpe = sharpe_ratio(1.02, 0.96 / 1.001, 1.06 / 1.001)
    strat_sharpe = sharpe_ratio(1.01, 0.9805 / 1.001, 1.0895 / 1.001)
    actual_df = frictions.excess_sharpe(
        days, make_dataframe(spark, BILL_RATES, rate_rows)
    )
    assert_rows_approx_equal(actual_df, (3, 0.168, bh_sharpe, strat_sharpe))


def test_lag_sensitivity(spark):
    # The forecasts imply target weights of 1, 0.5, 0.25 and 1.25.
    inputs = make_run_inputs(
        spark, [0.1, 0.2, 0.4, 0.08], map(math.log1p, [0.5, 0.5, 0.004, -0.008])
    )
    growth_by_lag = {0: (1.001, 0.99), 2: (1.004, 0.996)}
    expected = [
        (lag, 2, sharpe_ratio(*g), math.prod(g) ** 126 - 1)
        for lag, g in growth_by_lag.items()
    ]
    assert_rows_approx_equal(
        frictions.lag_sensitivity(backtest.build_positions(*inputs), lags=(0, 2)),
        *expected,
    )


def test_sizing_walk_forward(spark):
    # Setting 1 has a constant weight of 0.25. Setting 2 outperforms in 2023 with 1 and 0.25, then holds 0.5.
    returns = map(math.log1p, [0.0, 0.04, -0.04, 0.02, -0.06])
    inputs = make_run_inputs(spark, [0.1, 0.4, 0.2, 0.2, 0.2], returns, first_day=-4)
    grid = spark.createDataFrame([(1, 0.1, 0.25), (2, 0.1, 1.0)], SIZING_GRID.schema)
    expected = (
        2024,
        2,
        sharpe_ratio(1.04, 0.99),
        2,
        sharpe_ratio(1.01, 0.97),
        1.01 * 0.97 - 1,
    )
    assert_rows_approx_equal(tuning.sizing_walk_forward(*inputs, grid), expected)


def test_calibrate_target_vol(spark):
    # Both returns annualize to 10% volatility. A 0.2 target gives weights 1.4 (capped) and 0.2: 1.96 + 0.04 = 2.
    inputs = make_run_inputs(
        spark, [0.05, 1.0, 1.0], [math.log1p(0.1 / SQRT_252)] * 3, weight_clip=1.4
    )
    assert_rows_approx_equal(tuning.calibrate_target_vol(*inputs), (2, True, 0.2, 0.1))
    assert_rows_approx_equal(
        tuning.calibrate_target_vol(*inputs, 0.5),
        (2, False, 1.0, 0.1 * math.sqrt(1.48)),
    )


def test_forecast_accuracy_blend_and_significance(spark):
    # The naive forecast starts on the 22nd day, and 2024 starts on the 41st.
    returns = simulate_garch_returns(48, seed=1)
    garch_forecasts = [0.1 + n % 7 / 50 for n in range(48)]
    inputs = make_run_inputs(spark, garch_forecasts, returns, first_day=-41)
    r = np.array(returns[21:])
    garch_vol = np.array(garch_forecasts[21:])
    naive_vol = np.array(
        [SQRT_252 * stdev(returns[end - 21 : end]) for end in range(21, 48)]
    )

    mse = [fmean((r * r - f * f / 252) ** 2) for f in (garch_vol, naive_vol)]
    garch_qlike, naive_qlike = (
        np.log(f * f / 252) + 252 * r * r / (f * f) for f in (garch_vol, naive_vol)
    )
    expected = (
        27,
        *mse,
        garch_qlike.mean(),
        naive_qlike.mean(),
        bool(garch_qlike.mean() < naive_qlike.mean()),
    )
    assert forecast_accuracy.forecast_accuracy(*inputs).first()[2:] == pytest.approx(
        expected
    )

    features = np.column_stack([np.ones(27), garch_vol, naive_vol])
    target = abs(r) * math.sqrt(126 * math.pi)
    coefficients = np.linalg.lstsq(features[:19], target[:19])[0]
    rmse = [
        math.sqrt(fmean((f - target)[19:] ** 2))
        for f in (features @ coefficients, garch_vol, naive_vol)
    ]
    assert_rows_approx_equal(
        forecast_accuracy.forecast_blend(*inputs[1:]),
        (2024, 19, 8, *coefficients, *rmse),
    )

    mean_gain = fmean(naive_qlike - garch_qlike)
    centered_gains = naive_qlike - garch_qlike - fmean(naive_qlike - garch_qlike)
    bartlett_weights = np.maximum(
        0, 1 - abs(np.subtract.outer(range(27), range(27))) / 4
    )
    std_error = math.sqrt(centered_gains @ bartlett_weights @ centered_gains) / 27
    p_value = NormalDist().cdf(-mean_gain / std_error)
    expected = (
        27,
        3,
        mean_gain,
        std_error,
        mean_gain / std_error,
        p_value,
        p_value < 0.05,
    )
    assert_rows_approx_equal(significance.forecast_gain_significance(*inputs), expected)

    single_day_df = significance.forecast_gain_significance(
        *make_run_inputs(spark, garch_forecasts[:22], returns)
    )
    assert_rows_approx_equal(
        single_day_df, (1, 1, naive_qlike[0] - garch_qlike[0], 0, None, None, False)
    )


def test_residual_diagnostics_and_var_backtests(spark):
    inputs = make_run_inputs(
        spark, [0.01 * SQRT_252] * 5, [0.01 * z for z in (-3, -3, 1, 2, 0)]
    )
    diagnostics = forecast_accuracy.residual_diagnostics(*inputs)
    assert_rows_approx_equal(diagnostics, (5, -0.6, 4.6, 35.8 / 4.6**2, 2, 0.4, 1))

    # A breach follows one of the two breach days and neither of the two non-breach days.
    coverage_lr = 2 * math.log(0.4**2 * 0.6**3 / (0.01**2 * 0.99**3))
    independence_lr = 2 * math.log(0.5**2 / (0.25 * 0.75**3))
    coverage_p, independence_p = (
        math.erfc(math.sqrt(lr / 2)) for lr in (coverage_lr, independence_lr)
    )
    expected = (
        5,
        2,
        coverage_lr,
        coverage_p,
        independence_lr,
        independence_p,
        coverage_lr + independence_lr,
        math.exp(-(coverage_lr + independence_lr) / 2),
    )
    assert_rows_approx_equal(significance.run_var_backtests(*inputs), expected)


def test_normal_tail(spark):
    z_scores = spark.range(-100, 101).selectExpr("id / 10 AS z")
    for z, tail in z_scores.withColumn("tail", normal_tail("z")).collect():
        assert 0 <= tail <= 1 and tail == pytest.approx(
            NormalDist().cdf(-z), rel=0, abs=1e-14
        )


def test_volatility_outlook(spark):
    # Daily variances are 4e-4, 3e-4 and 2.5e-4, converging to 2e-4.
    latest_forecast = {
        "date": day(0),
        "forecasted_vol": 0.02 * SQRT_252,
        "omega": 1e-4,
        "persistence": 0.5,
    }
    outlook = forecast_reports.volatility_outlook(
        make_dataframe(spark, FORECASTS, [RUN | latest_forecast]), (3,)
    )
    assert_rows_approx_equal(
        outlook, (3, day(0), math.sqrt(252 * 9.5e-4 / 3), math.sqrt(252 * 2e-4), 1)
    )


def test_run_comparison_and_duplicate_detection(spark):
    vols_by_run = {1: [0.1, 0.2], 5: [0.4, 0.1, 0.3], 9: [0.1, 0.2], 12: [0.2, 0.1]}
    rows = [
        RUN | {"run_id": run_id, "date": day(n), "forecasted_vol": value}
        for run_id in vols_by_run
        for n, value in enumerate(vols_by_run[run_id])
    ]
    tables = make_dataframe(spark, RUNS, rows).distinct(), make_dataframe(
        spark, FORECASTS, rows
    )
    expected_diffs = (1, 2, 0.1, 0.2, 0.3), (5, 2, -0.1, 0.2, 0.3), (9, 2, 0, 0.1, 0.1)
    assert_rows_approx_equal(run_comparison.compare_runs(*tables), *expected_diffs)
    duplicates = sorted(run_comparison.find_duplicate_runs(*tables).collect())
    assert duplicates == [(1, "A", 1, 2, 2), (9, "A", 1, 2, 2)]


def test_calendar_gaps_count_only_observed_trading_days(spark):
    trading_days = {"A": [0, 4, 5], "B": [0, 1, 3, 4]}
    rows = [
        {"ticker": ticker, "date": day(n)}
        for ticker in trading_days
        for n in trading_days[ticker]
    ]
    gaps = price_quality.find_calendar_gaps(make_dataframe(spark, PRICES, rows))
    assert gaps.collect() == [("A", day(0), day(4), 2)]


def test_find_stale_periods(spark):
    returns = [0.0] * 5 + [0.3] + [0.0] * 4 + [None] + [0.0] * 6
    stale_periods = price_quality.find_stale_periods(
        make_dataframe(spark, PRICES, make_price_rows("A", returns))
    )
    assert_rows_approx_equal(
        stale_periods, (day(0), day(4), 5, 0.3), (day(11), day(16), 6, None)
    )


def test_split_detection_flags_only_plausible_ratios(spark):
    returns = [
        -math.log(ratio) for ratio in (2, 10 / 1.01, 1 / 3, 12.5, 17.5, 1.5, 1, 1e6)
    ]
    splits = price_quality.find_suspected_splits(
        make_dataframe(spark, PRICES, make_price_rows("A", returns))
    )
    expected = (day(0), 2, 0), (day(1), 10, math.log(1.01)), (day(2), 1 / 3, 0)
    assert_rows_approx_equal(splits.drop("log_return"), *expected)


def test_hindsight_audit_matches_point_in_time_replay(spark):
    rng, feed = random.Random(4), []
    for bar_id in range(400):
        date, offset_hours = day(rng.randrange(50)), rng.choice(
            [-30, 20, 20, 23.9, 24, 100, 900]
        )
        midnight = datetime.datetime.combine(date, datetime.time(), datetime.UTC)
        close = rng.choices([rng.uniform(90, 110), 100.0, None, -1.0], [12, 3, 3, 1])[0]
        bar = {
            "ticker": rng.choice("AB"),
            "date": date,
            "close": close,
            "bar_id": bar_id,
        }
        fetched_at = midnight + datetime.timedelta(hours=offset_hours)
        feed.append(bar | {"volume": rng.choice([1, None]), "fetched_at": fetched_at})

    def compute_volatility_as_of(ticker, date, as_of):
        sorted_bars = sorted(
            feed, key=lambda bar: (bar["date"], bar["fetched_at"], bar["bar_id"])
        )
        ticker_bars = (
            bar
            for bar in sorted_bars
            if bar["ticker"] == ticker and bar["date"] <= date
        )
        latest_bars = {
            bar["date"]: bar for bar in ticker_bars if bar["fetched_at"].date() <= as_of
        }
        closes = [
            bar["close"] or 0
            for bar in latest_bars.values()
            if bar["close"] or bar["volume"]
        ]
        gross_returns = [
            curr / prev
            for prev, curr in itertools.pairwise(closes)
            if min(prev, curr) > 0
        ]
        return annualised_vol(*gross_returns[-4:]) if len(gross_returns) >= 4 else None

    audit_rows = sorted(
        hindsight.hindsight_audit(
            make_dataframe(spark, DAILY_BARS, feed * 2), 4
        ).collect()
    )
    assert [row[:2] for row in audit_rows] == sorted(
        {(bar["ticker"], bar["date"]) for bar in feed}
    )
    for ticker, date, *actual in audit_rows:
        expected = [
            compute_volatility_as_of(ticker, date, as_of)
            for as_of in (date, datetime.date.max)
        ]
        assert actual == pytest.approx(expected)
