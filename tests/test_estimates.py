"""Test approximate and bootstrapped estimates against exact values and a reference bootstrap."""

import bisect
import math

import numpy as np
import pytest

from evenkeel.plans import backtests, forecasts
from evenkeel.plans.backtests_sql import STRATEGY_RETURNS
from tests.support import run_sql


def assert_percentiles_within_rank_error(row, sorted_values, rank_error):
    levels = {name: int(name[1:]) / 100 for name in row.asDict() if name[1:].isdigit()}
    assert [row[name] for name in levels] == sorted(row[name] for name in levels)
    for name, level in levels.items():
        n_below = bisect.bisect_left(sorted_values, row[name] - 1e-12)
        n_at_or_below = bisect.bisect_right(sorted_values, row[name] + 1e-12)
        assert n_below < n_at_or_below
        assert n_below <= (level + rank_error) * len(sorted_values) + 1
        assert n_at_or_below >= (level - rank_error) * len(sorted_values) - 1


def test_forecast_quantiles(spark, data_dir):
    sql = """
        SELECT coalesce(month, 'all') AS period, list(vol ORDER BY vol) AS vols
        FROM (SELECT strftime(date, '%Y-%m') AS month, forecasted_vol AS vol FROM garch_forecasts)
        WHERE isfinite(vol) GROUP BY ROLLUP (month)"""
    exact = {row["period"]: row["vols"] for row in run_sql(sql, data_dir).to_pylist()}
    rows = forecasts.forecast_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (p, len(vols)) for p, vols in exact.items()
    )
    for row in rows:
        assert_percentiles_within_rank_error(row, exact[row.period], 0.005)


def test_return_tail_quantiles(spark, data_dir):
    exact = {}
    for row in run_sql(STRATEGY_RETURNS, data_dir).to_pylist():
        for leg in ("bh", "strat"):
            if (value := row[f"{leg}_log_return"]) is not None:
                exact.setdefault((leg, str(row["date"].year)), []).append(value)
                exact.setdefault((leg, "all"), []).append(value)
    rows = backtests.return_tail_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(v)) for key, v in exact.items()
    )
    for row in rows:
        assert_percentiles_within_rank_error(
            row, sorted(exact[row.leg, row.period]), 0.001
        )


def test_forecast_coverage(spark, data_dir):
    sql = """
        SELECT coalesce(year(date)::VARCHAR, 'all') AS period, count(*) AS n_forecasts,
               count(DISTINCT ticker) AS n_tickers, count(DISTINCT run_id) AS n_runs,
               count(DISTINCT (ticker, date)) AS n_ticker_days
        FROM garch_forecasts WHERE isfinite(forecasted_vol) AND forecasted_vol > 0
        GROUP BY ROLLUP (year(date)) ORDER BY period"""
    exact = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    rows = sorted(forecasts.forecast_coverage(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    for row, expected in zip(rows, exact):
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def sharpe_gain(strategy, benchmark):
    def sharpe(returns):
        return math.sqrt(252) * returns.mean(axis=-1) / returns.std(axis=-1, ddof=1)

    return sharpe(strategy) - sharpe(benchmark)


def test_sharpe_gain_interval(spark, data_dir):
    sql = f"""
        SELECT run_id, list([strat_log_return, bh_log_return] ORDER BY date) AS legs
        FROM ({STRATEGY_RETURNS})
        WHERE strat_log_return IS NOT NULL
          AND run_id IN (SELECT max(run_id) FROM backtest_runs GROUP BY ticker)
        GROUP BY run_id HAVING count(*) >= 63
           AND count(DISTINCT strat_log_return) > 1 AND count(DISTINCT bh_log_return) > 1"""
    samples = {
        row["run_id"]: np.array(row["legs"]).T
        for row in run_sql(sql, data_dir).to_pylist()
    }
    rows = sorted(backtests.sharpe_gain_interval(spark, data_dir).collect())
    assert sorted(row.run_id for row in rows) == sorted(samples)
    assert rows == sorted(backtests.sharpe_gain_interval(spark, data_dir).collect())

    for row in rows:
        legs = samples[row.run_id]
        assert (row.n_days, row.sharpe_gain) == pytest.approx(
            (legs.shape[1], sharpe_gain(*legs))
        )
        starts = np.random.default_rng(9).integers(
            row.n_days, size=(4000, row.n_days // 21 + 1, 1)
        )
        day_indices = (starts + np.arange(21)).reshape(4000, -1)[
            :, : row.n_days
        ] % row.n_days
        resampled = legs[:, day_indices]
        gains = sharpe_gain(*resampled[:, np.ptp(resampled, axis=2).all(axis=0)])
        lower_min, lower_max, upper_min, upper_max = np.quantile(
            gains, [0.005, 0.05, 0.95, 0.995]
        )
        assert lower_min - 1e-9 <= row.gain_low <= lower_max + 1e-9
        assert upper_min - 1e-9 <= row.gain_high <= upper_max + 1e-9
