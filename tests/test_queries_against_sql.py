"""Compare every named query that can be expressed in SQL against its reference SQL."""

import pytest

from evenkeel.plans import (
    backtests,
    backtests_sql,
    baseline,
    baseline_sql,
    forecasts,
    forecasts_sql,
    models,
    models_sql,
    prices,
    prices_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, results_ahead, run_sql

SQL_MODULES = {
    backtests: backtests_sql,
    baseline: baseline_sql,
    forecasts: forecasts_sql,
    models: models_sql,
    prices: prices_sql,
    runs: runs_sql,
    streams: streams_sql,
}
QUERY_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in SQL_MODULES.items()
    for name, query in vars(module).items()
    if callable(query) and hasattr(sql_module, name.upper())
]
NEW_RUN_ID_CASES = [
    pytest.param(query, sql, id=query.__name__)
    for query, sql in [
        (runs.load_forecasts, runs_sql.LOADED_FORECASTS),
        (runs.register_runs, runs_sql.REGISTERED_RUNS),
        (runs.files_to_evaluation, runs_sql.SCORES_OF_LOADED_FILES),
        (streams.stream_forecast_files, streams_sql.SCORES_OF_STREAMED_FILES),
    ]
]


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    with results_ahead(request, spark, data_dir) as get_result:
        yield get_result


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(result_of, data_dir, query, sql):
    assert_same_rows(result_of(query), run_sql(sql, data_dir))


@pytest.mark.parametrize(("query", "sql"), NEW_RUN_ID_CASES)
def test_assigns_one_new_run_id_per_file_in_file_order(result_of, data_dir, query, sql):
    result = result_of(query)
    assert_same_rows(result.drop_columns("run_id"), run_sql(sql, data_dir))

    file_ids, run_ids = zip(
        *sorted({(row["file_id"], row["run_id"]) for row in result.to_pylist()})
    )
    max_stored_id = run_sql("SELECT max(run_id) FROM backtest_runs", data_dir)[0][
        0
    ].as_py()
    assert len(set(file_ids)) == len(run_ids)
    assert list(run_ids) == sorted(set(run_ids))
    assert run_ids[0] > max_stored_id


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (models.extend_runs, models_sql.DAYS_THAT_EXTEND_RUNS),
        (models.bars_to_evaluation, models_sql.SPANS_AND_BENCHMARKS_FROM_BARS),
        (models.study_chosen_tickers, models_sql.FORECAST_DAYS_OF_LIQUID_TICKERS),
        (models.load_job_output, models_sql.PRICES_WITH_INGESTED_BARS),
        (models.nightly_update, models_sql.DAYS_ADDED_OVERNIGHT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_fit_independent_columns_match_reference_sql(result_of, data_dir, query, sql):
    expected = run_sql(sql, data_dir)
    assert_same_rows(result_of(query).select(expected.schema.names), expected)
