"""Test that named queries handle empty tables and produce scalable physical plans."""

import pytest

from evenkeel.execution import session_default
from evenkeel.plans import backtests, baseline, forecasts, models, prices
from evenkeel.plans.catalog import named_queries
from tests.support import results_ahead

JOBS_REQUIRING_BARS = {
    "scan_bars",
    "ingest_prices",
    "bars_to_evaluation",
    "study_chosen_tickers",
    "load_job_output",
}
FIXED_ROW_COUNTS = {
    "create_store": 29,
    "check_constraints": 17,
    "strategy_scorecard": 4,
}


@pytest.fixture(scope="module")
def result_on_nothing(request, spark, empty_data):
    with results_ahead(request, spark, empty_data) as get_result:
        yield get_result


@pytest.mark.parametrize("query", named_queries().values())
def test_empty_tables(result_on_nothing, query):
    if query.__name__ in JOBS_REQUIRING_BARS:
        with pytest.raises(ValueError, match="No bars"):
            result_on_nothing(query)
    else:
        assert result_on_nothing(query).num_rows == FIXED_ROW_COUNTS.get(
            query.__name__, 0
        )


@pytest.fixture
def plan_at_scale(spark, awkward_data, capsys):
    """Capture a query's physical plan with auto-broadcast disabled to simulate large tables."""

    def get_physical_plan(query) -> str:
        with session_default(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            query(spark, awkward_data).explain()
        return capsys.readouterr().out

    return get_physical_plan


# A backtest needs four shuffles: forecasts and prices for the join, then its result and runs by run.
@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (prices.audit_price_files, 0),
        (baseline.volatility_report, 1),
        (baseline.volatility_clustering, 1),
        (baseline.baseline_window_sweep, 1),
        (baseline.baseline_backtest, 1),
        (models.training_windows, 1),
        (models.walk_forward_weekly, 2),
        (forecasts.nonstationary_fits, 1),
        (backtests.equity_drawdowns, 4),
        (backtests.drawdown_episodes, 4),
        (backtests.period_performance, 4),
        (backtests.regime_performance, 4),
        (backtests.rolling_performance, 4),
        (backtests.net_of_costs, 4),
        (backtests.timing_attribution, 4),
        (backtests.lag_sensitivity, 4),
        (backtests.calibrate_target_vol, 4),
    ],
)
def test_windows_and_aggregates_reuse_partitioning(plan_at_scale, query, shuffles):
    plan = plan_at_scale(query)
    assert plan.count("Exchange ") == shuffles
    assert not any(
        node in plan for node in ("SinglePartition", "Broadcast", "Cartesian")
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_at_scale):
    assert "GreaterThanOrEqual(date,2015-01-01)" in plan_at_scale(prices.scan_bars)
    plan = plan_at_scale(backtests.evaluate_all_runs)
    assert "struct<ticker:string,date:date,log_return:double>" in plan
    assert "struct<run_id:bigint,ticker:string,date:date,forecasted_vol:double>" in plan
