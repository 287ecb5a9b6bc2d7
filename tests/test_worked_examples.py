"""Check the formulas against hand-calculated expected values."""

import math

import pytest
from pyspark.sql.functions import col

from evenkeel.jobs.loading import upsert_prices
from evenkeel.operators import backtest, bars, price_quality, tuning, volatility
from evenkeel.sources.tables import (
    DAILY_BARS,
    FORECASTS,
    PRICES,
    PRICES_STAGING,
    RUNS,
    SIZING_GRID,
)
from tests.support import (
    assert_same_rows,
    day,
    make_dataframe,
    simulate_garch_returns,
    make_price_rows,
    values,
)


def approx(expected):
    return pytest.approx(expected, abs=1e-7)


def make_daily_bars(spark, *closes, volume=1):
    rows = [
        {"ticker": "A", "date": day(i), "close": close}
        for i, close in enumerate(closes)
    ]
    return make_dataframe(spark, DAILY_BARS, [row | {"volume": volume} for row in rows])


def make_run_inputs(spark, forecasts, simple_returns, **settings):
    run = {"run_id": 1, "ticker": "A"}
    rows = [
        run | {"date": day(i), "forecasted_vol": vol} for i, vol in enumerate(forecasts)
    ]
    prices = make_dataframe(
        spark, PRICES, make_price_rows("A", map(math.log1p, simple_returns))
    )
    return (
        make_dataframe(spark, RUNS, [run | settings]),
        make_dataframe(spark, FORECASTS, rows),
        prices,
    )


def test_returns_volatility_and_their_reports(spark):
    returns = bars.with_log_returns(
        make_daily_bars(spark, 100.0, 102.0, 99.0, 101.0, 88.0, 90.0, 91.0)
    )
    expected_returns = [
        0.01980263,
        -0.02985296,
        0.02000067,
        -0.13778370,
        0.02247286,
        0.01104984,
    ]
    assert values(returns, "log_return") == approx(expected_returns)
    quality = price_quality.quality_report(returns).first()
    assert quality[3:] == approx((6, 0, -0.01571845, 0.06294828, 0.99927296, 1))

    realized_vol_df = volatility.realized_volatility(returns, window=3)
    expected_vols = [0.45601124, 1.28034140, 1.45757871, 1.41932767]
    assert values(realized_vol_df, "realized_vol") == approx(expected_vols)
    naive_forecast_df = volatility.naive_forecast(returns, window=3)
    assert values(naive_forecast_df, "forecasted_vol") == approx(expected_vols[:3])
    assert volatility.volatility_report(realized_vol_df).first()[-2:] == approx(
        (0.93120367, -0.54304580)
    )


def test_invalid_close_drops_two_returns_and_empty_bar_drops_one(spark):
    closes = (100.0, None, 102.0, 103.0, 0.0, 104.0, 105.0)
    for volume, expected in [(1, []), (None, [0.01980263])]:
        returns = bars.with_log_returns(
            bars.drop_empty_bars(make_daily_bars(spark, *closes, volume=volume))
        )
        assert values(returns, "log_return") == approx(
            [*expected, 0.00975617, 0.00956945]
        )
    assert (
        bars.with_log_returns(
            make_daily_bars(spark, *closes), drop_undefined=False
        ).count()
        == 7
    )


def test_position_sizing_and_backtest_metrics(spark):
    inputs = make_run_inputs(
        spark,
        [0.2, 0.05, 0.0, None, 0.1, 0.25],
        [0.03, -0.02, 0.01, -0.01, 0.02, 0.005],
    )
    curves = backtest.with_equity_and_drawdown(backtest.get_evaluation_days(*inputs))
    assert values(curves, "weight") == [0.5, 1.5, 1.5, 1.5, 1.0]
    expected_equity = [0.99, 1.00485, 0.98977725, 1.01947057, 1.02456792]
    assert values(curves, "strat_equity") == approx(expected_equity)
    assert values(curves, "strat_drawdown") == approx([0, 0, -0.015, 0, 0])

    scores = backtest.evaluate(*inputs).first()
    assert scores.n_days == 5
    assert scores[4::2] == approx((4.22293471, -0.015, 2.39823956, 159.88263759))
    assert scores[3::2] == approx((0.89168947, -0.01, 0.25378604, 25.37860418))


def test_total_loss_is_counted_but_not_compounded(spark):
    inputs = make_run_inputs(spark, [0.01] * 4, [0.0, 0.01, -0.70, 0.02])
    curves = backtest.with_equity_and_drawdown(backtest.get_evaluation_days(*inputs))
    assert values(curves, "strat_equity") == approx([1.015, 1.015, 1.04545])
    scores = backtest.evaluate(*inputs).first()
    assert (scores.n_days, scores.strat_max_drawdown, scores.strat_calmar) == (
        3,
        0,
        None,
    )
    assert backtest.return_stats(*inputs).first().n_ruin_days == 1


def test_lag_includes_forecasts_without_matching_price(spark):
    runs, forecasts, prices = make_run_inputs(spark, [0.1, 0.2, 0.4], [0.01] * 3)
    days = backtest.get_evaluation_days(
        runs, forecasts, prices.filter(col("date") != day(1))
    )
    assert values(days, "weight") == [0.5]


def test_unit_weight_matches_buy_and_hold(spark):
    scores = backtest.evaluate(
        *make_run_inputs(spark, [0.1] * 50, simulate_garch_returns(50, seed=1))
    ).first()
    assert scores[4::2] == approx(scores[3::2])


def test_multi_page_sizing_sweep_matches_single_run_scores(spark):
    forecasts = [0.02 + abs(value) * 10 for value in simulate_garch_returns(60, seed=2)]
    runs, *tables = make_run_inputs(
        spark, forecasts, simulate_garch_returns(60, seed=3)
    )
    n_settings = 3 * tuning.SETTINGS_PER_PAGE
    grid = [
        {"setting_id": i, "target_vol": i / 500, "weight_clip": 2.0}
        for i in range(n_settings)
    ]
    sweep_scores = tuning.sizing_sweep(
        runs, *tables, make_dataframe(spark, SIZING_GRID, grid)
    )
    assert values(sweep_scores, "setting_id", order="setting_id") == list(
        range(n_settings)
    )

    single_run_scores = backtest.evaluate(
        runs.fillna({"target_vol": 0.2, "weight_clip": 2.0}), *tables
    )
    setting_scores = sweep_scores.filter("setting_id = 100").drop("setting_id")
    assert_same_rows(
        setting_scores, backtest.select_strategy_metrics(single_run_scores)
    )


def test_upsert_overwrites_with_null_and_is_idempotent(spark, location):
    def upsert(batch_id, rows):
        staging_df = make_dataframe(
            spark, PRICES_STAGING, [row | {"batch_id": batch_id} for row in rows]
        )
        return values(upsert_prices(staging_df, location), "log_return")

    assert upsert(1, make_price_rows("A", [0.1, 0.2])) == [0.1, 0.2]
    for _ in range(2):
        assert upsert(2, make_price_rows("A", [None, 0.3], first_day=1)) == [
            0.1,
            None,
            0.3,
        ]
