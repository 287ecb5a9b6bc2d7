"""Streams produce the same tables regardless of input batching, arrival order and restarts."""

import datetime
import itertools
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from evenkeel.jobs.end_to_end import get_scores_by_file
from evenkeel.operators.backtest import select_strategy_metrics
from evenkeel.plans import streams_sql
from evenkeel.plans.inputs import create_scratch_store
from evenkeel.sources.store import Store
from evenkeel.sources.tables import (
    DAILY_BARS,
    FORECAST_FILES,
    FORECASTS,
    PRICE_FILES,
    PRICES,
    RUNS,
)
from evenkeel.streaming import bars, files, runs, weights
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    day,
    make_price_rows,
    run_sql,
    sample_data_dir,
)

STREAMS = [
    (files.stream_price_files, [PRICE_FILES], files.SOURCED_PRICES),
    (bars.stream_log_returns, [DAILY_BARS], bars.LIVE_RETURNS),
    (bars.stream_realized_volatility, [DAILY_BARS], bars.LIVE_VOLATILITY),
    (bars.stream_feed_health, [DAILY_BARS], bars.FEED_HEALTH),
    (weights.stream_next_day_weights, [PRICES], weights.NEXT_DAY_WEIGHTS),
    (runs.stream_run_metrics, [FORECASTS], runs.LIVE_SCORES),
    (runs.stream_forecast_breaches, [PRICES, FORECASTS], runs.BREACHES),
]


@pytest.fixture
def feed(spark, awkward_data, tmp_path, stop_at_commit):
    """Run a stream over three random splits of its input, interrupting it at two commits."""

    def run_stream(stream, inputs) -> Store:
        location = create_scratch_store(spark, awkward_data, PRICES, RUNS, FORECASTS)
        Store(spark, location).compact()

        def ingest_split(split_id: int) -> None:
            for table in inputs:
                rows = pq.read_table(table.path(awkward_data))
                split_ids = np.random.default_rng(1).integers(3, size=rows.num_rows)
                add_parquet_file(tmp_path, table, rows.filter(split_ids == split_id))
            source_dfs = [
                table.read_stream(spark, str(tmp_path), 1) for table in inputs
            ]
            stream(*source_dfs, location).awaitTermination()

        with stop_at_commit(1, published=False):
            ingest_split(0)
        with stop_at_commit(2, published=True):
            ingest_split(1)
        ingest_split(2)
        return Store(spark, location)

    return run_stream


@pytest.mark.parametrize(
    ("stream", "inputs", "result"),
    STREAMS,
    ids=[stream.__name__ for stream, _, _ in STREAMS],
)
def test_interrupted_stream_matches_reference_sql(
    feed, awkward_data, stream, inputs, result
):
    expected = run_sql(getattr(streams_sql, stream.__name__.upper()), awkward_data)
    assert expected.num_rows
    assert_same_rows(feed(stream, inputs).read(result), expected)


def test_each_streamed_forecast_file_gets_exactly_one_run(spark, feed, awkward_data):
    store = feed(files.stream_forecast_files, [FORECAST_FILES])
    scores = select_strategy_metrics(get_scores_by_file(store))
    expected = run_sql(streams_sql.SCORES_OF_STREAMED_FILES, awkward_data)
    assert_same_rows(scores.drop("run_id"), expected)
    run_ids = [run.run_id for run in store.read(RUNS).collect()]
    assert (
        len(run_ids)
        == len(set(run_ids))
        == RUNS.read(spark, awkward_data).count() + scores.count()
    )


@pytest.mark.parametrize(
    ("stream", "_", "result"), STREAMS[1:3], ids=["returns", "volatility"]
)
def test_incremental_in_order_bars_match_reference_sql(
    spark, awkward_data, tmp_path, stream, _, result
):
    rows = pq.read_table(DAILY_BARS.path(awkward_data)).sort_by("date")
    location = str(tmp_path / "store")
    for batch_indices in np.array_split(np.arange(rows.num_rows), 6):
        add_parquet_file(tmp_path, DAILY_BARS, rows.take(batch_indices))
        stream(
            DAILY_BARS.read_stream(spark, str(tmp_path)), location
        ).awaitTermination()
    expected = run_sql(getattr(streams_sql, stream.__name__.upper()), awkward_data)
    assert_same_rows(Store(spark, location).read(result), expected)


@pytest.mark.parametrize(
    ("stream", "inputs"),
    [case[:2] for case in STREAMS] + [(files.stream_forecast_files, [FORECAST_FILES])],
    ids=lambda value: getattr(value, "__name__", "inputs"),
)
def test_single_row_batch_reads_one_bucket_per_table(
    spark, tmp_path, buckets_read, stream, inputs
):
    source_dir = sample_data_dir("sf0.01")
    location = create_scratch_store(spark, source_dir, PRICES, RUNS, FORECASTS)

    def ingest_rows(tables, row_slice: slice) -> None:
        for table in tables:
            add_parquet_file(
                tmp_path,
                table,
                pq.read_table(table.path(source_dir)).drop_null()[row_slice],
            )
        stream(
            *[t.read_stream(spark, str(tmp_path)) for t in inputs], location
        ).awaitTermination()

    ingest_rows(inputs, slice(1, None))
    with buckets_read() as buckets_by_table:
        ingest_rows(inputs[-1:], slice(0, 1))
    assert buckets_by_table and not any(source_dir in name for name in buckets_by_table)
    assert all(len(buckets) == 1 for buckets in buckets_by_table.values())


def test_retracted_bar_can_remove_ticker_from_live_volatility(
    spark, tmp_path, location
):
    bar_ids = itertools.count()

    def ingest_and_get_tickers(*closes: tuple[int, float | None]) -> list[str]:
        bar = {"ticker": "A", "fetched_at": datetime.datetime(2024, 6, 1)}
        rows = [
            bar | {"bar_id": next(bar_ids), "date": day(n), "close": c}
            for n, c in closes
        ]
        add_parquet_file(tmp_path, DAILY_BARS, rows)
        source_df = DAILY_BARS.read_stream(spark, str(tmp_path))
        bars.stream_realized_volatility(
            source_df, location, window=2
        ).awaitTermination()
        return [
            row.ticker
            for row in Store(spark, location).read(bars.LIVE_VOLATILITY).collect()
        ]

    assert ingest_and_get_tickers((0, 10.0), (1, 11.0), (2, 13.0)) == ["A"]
    assert ingest_and_get_tickers((1, None)) == []
    assert ingest_and_get_tickers((3, 12.0)) == ["A"]


def test_run_metrics_scan_each_batch_at_most_three_times(spark, awkward_data):
    location = create_scratch_store(spark, awkward_data, RUNS, PRICES)
    query = runs.stream_run_metrics(
        FORECASTS.read_stream(spark, awkward_data), location
    )
    query.awaitTermination()
    n_input_rows = sum(progress.numInputRows for progress in query.recentProgress)
    # Allow one scan each for the batch's runs, history and scores.
    assert 0 < n_input_rows <= 3 * FORECASTS.read(spark, awkward_data).count()


def test_run_metrics_prune_model_parameter_columns(spark, awkward_data):
    location = create_scratch_store(spark, awkward_data, RUNS, PRICES)
    source_df = FORECASTS.read_stream(spark, awkward_data)
    fail_on_read = raise_error("omega was read").cast("double")
    runs.stream_run_metrics(
        source_df.withColumn("omega", fail_on_read), location
    ).awaitTermination()
    expected = run_sql(streams_sql.STREAM_RUN_METRICS, awkward_data)
    assert_same_rows(Store(spark, location).read(runs.LIVE_SCORES), expected)


def test_run_metrics_handle_null_keys_duplicates_and_empty_batch(spark, tmp_path):
    add_parquet_file(
        tmp_path, RUNS, [{"run_id": 1, "ticker": "A"}, {"run_id": 2}, {"ticker": "A"}]
    )
    add_parquet_file(
        tmp_path,
        PRICES,
        make_price_rows("A", [0.01] * 4) + make_price_rows(None, [0.01] * 4),
    )
    location = create_scratch_store(spark, str(tmp_path), RUNS, PRICES)

    def ingest_and_get_scores(*keys: tuple[int | None, str | None, int]) -> list[tuple]:
        rows = [{"run_id": r, "ticker": t, "date": day(n)} for r, t, n in keys]
        add_parquet_file(
            tmp_path, FORECASTS, [row | {"forecasted_vol": 0.1} for row in rows]
        )
        source_df = FORECASTS.read_stream(spark, str(tmp_path))
        runs.stream_run_metrics(source_df, location).awaitTermination()
        scores = Store(spark, location).read(runs.LIVE_SCORES)
        return [
            (row.run_id, row.n_days, row.annualized_return) for row in scores.collect()
        ]

    unmatched_keys = [
        (*run, n)
        for run in [(2, None), (None, "A"), (1, "B"), (3, "A")]
        for n in (0, 1)
    ]
    annualized_return = pytest.approx(math.expm1(252 * 0.01))
    assert ingest_and_get_scores(
        (1, "A", 0), (1, "A", 1), (1, "A", 1), *unmatched_keys
    ) == [(1, 2, annualized_return)]
    assert ingest_and_get_scores() == [(1, 2, annualized_return)]
    assert ingest_and_get_scores(
        (1, "A", 1), (1, "A", 2), (1, "A", 3), *unmatched_keys
    ) == [(1, 3, annualized_return)]
