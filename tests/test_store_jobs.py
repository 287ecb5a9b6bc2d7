"""Tests for jobs that modify the store: written data, unaffected data and restart behavior."""

import datetime
import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from evenkeel.checks import InvalidInputError
from evenkeel.jobs import end_to_end, forecast, ingest, loading, runs
from evenkeel.operators import backtest, sizing
from evenkeel.plans import prices_sql, runs_sql
from evenkeel.plans.inputs import read_tables, create_scratch_store
from evenkeel.sources import tables
from evenkeel.sources.store import Store
from evenkeel.sources.tables import FORECASTS, PRICES, RUNS
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    make_bar_rows,
    csv_rows,
    day,
    make_dataframe,
    run_sql,
)


@pytest.fixture
def given(spark, awkward_data):
    return lambda table: table.read(spark, awkward_data)


@pytest.fixture
def seeded(spark, awkward_data) -> str:
    return create_scratch_store(spark, awkward_data, *loading.CORE_TABLES)


@pytest.fixture
def stored(spark, seeded):
    return lambda table: Store(spark, seeded).read(table)


def quarantine_reasons(quarantine_df) -> set[str]:
    return {row.reason for row in quarantine_df.collect()}


def test_create_store_validates_schema_and_creates_missing_tables(
    spark, given, location
):
    prices, registry, forecasts = map(given, loading.CORE_TABLES)
    for invalid_prices in (prices.drop("low"), prices.withColumn("volume", lit(1.0))):
        with pytest.raises(ValueError, match="prices needs the columns"):
            loading.create_store(invalid_prices, registry, forecasts, location)
    Store(spark, location).create(PRICES)
    store = loading.create_store(prices, registry, forecasts, location)
    assert store.read(PRICES).isEmpty()
    assert_same_rows(store.read(RUNS), registry)


def test_load_prices_quarantines_bad_files_and_is_idempotent(
    given, seeded, stored, awkward_data
):
    for _ in range(2):
        loaded = loading.load_prices(given(tables.PRICE_FILES), seeded)
    assert_same_rows(
        loaded.drop("file_id"), run_sql(prices_sql.LOAD_PRICES, awkward_data)
    )
    audit_sql = (
        f"SELECT file_id, status AS reason FROM ({prices_sql.AUDIT_PRICE_FILES})"
    )
    assert_same_rows(
        stored(loading.REJECTED_PRICE_FILES).select("file_id", "reason"),
        run_sql(f"{audit_sql} WHERE status <> 'ok'", awkward_data),
    )


def test_batch_upserts_are_atomic(given, seeded, stored, stop_at_commit, awkward_data):
    with stop_at_commit(1):
        loading.upsert_prices(given(tables.PRICES_STAGING), seeded)
    assert_same_rows(stored(PRICES), given(PRICES))
    for _ in range(2):
        merged = loading.upsert_prices(given(tables.PRICES_STAGING), seeded)
    assert_same_rows(merged, run_sql(prices_sql.UPSERT_PRICES, awkward_data))
    rejected = stored(loading.REJECTED_BATCHES)
    expected = given(tables.PRICES_STAGING).join(rejected, "batch_id", "left_semi")
    assert rejected.groupBy("batch_id").count().drop("batch_id").collect() == [(9,)] * 4
    assert_same_rows(rejected.drop("reason"), expected)
    assert quarantine_reasons(rejected) == {"missing_key", "bad_ticker", "repeated_key"}


def test_merged_revisions_are_not_logged_again(given, seeded):
    assert not loading.log_price_revisions(
        given(tables.PRICES_STAGING), seeded
    ).isEmpty()
    loading.upsert_prices(given(tables.PRICES_STAGING), seeded)
    assert loading.log_price_revisions(given(tables.PRICES_STAGING), seeded).isEmpty()


def test_append_new_bars_is_idempotent(given, seeded, stored):
    first, second = (
        ingest.append_new_bars(given(tables.DAILY_BARS), seeded) for _ in range(2)
    )
    assert second.isEmpty()
    assert_same_rows(stored(PRICES), given(PRICES).union(first))
    assert stored(ingest.SKIPPED_TICKERS).collect() == [
        ("FAR-TOO-LONG", "ticker_too_long")
    ]


def test_no_forecast_file_is_registered_twice(given, seeded, stored, stop_at_commit):
    files = given(tables.FORECAST_FILES)
    with stop_at_commit(1):
        loading.load_forecasts(files, seeded)
    assert_same_rows(stored(RUNS), given(RUNS))

    partial_load = loading.load_forecasts(files.filter("file_id > 0"), seeded).collect()
    loaded = loading.load_forecasts(files, seeded).collect()
    assert set(partial_load) < set(loaded)
    assert len({row.run_id for row in loaded}) == len(loaded)
    assert len({row.file_id for row in loaded}) == len(loaded)
    assert (
        min(row.run_id for row in loaded)
        > given(FORECASTS).agg(F.max("run_id")).first()[0]
    )
    assert stored(RUNS).dropna(subset="created_at").count() == given(
        RUNS
    ).count() + len(loaded)
    n_added = sum(row.n_forecasts for row in loaded)
    assert stored(FORECASTS).count() == given(FORECASTS).count() + n_added
    assert "missing_setting" in quarantine_reasons(
        stored(loading.REJECTED_FORECAST_FILES)
    )


def test_only_latest_run_is_sized_and_scored(spark, given, seeded, stored, caplog):
    with caplog.at_level("INFO", logger="evenkeel"):
        weights = runs.size_latest_run(spark, seeded, target_vol=0.2, weight_clip=2)
        report = runs.evaluate_latest_run(spark, seeded).first()
    assert "weight_raw" in caplog.text and "sharpe_ratio" in caplog.text

    is_latest_run = col("run_id") == report.run_id
    run = stored(RUNS).filter(is_latest_run).first()
    assert (run.target_vol, run.weight_clip) == (0.2, 2.0)
    assert run.sharpe_ratio != round(run.sharpe_ratio, 4) == report.strat_sharpe
    assert weights.agg(F.max("weight")).first()[0] == 2.0
    assert_same_rows(stored(FORECASTS).filter("weight_raw IS NOT NULL"), weights)
    for table in (RUNS, FORECASTS):
        other_runs = stored(table).filter(~is_latest_run).select(*table.columns)
        assert_same_rows(other_runs, given(table).filter(~is_latest_run))


def test_size_all_runs_records_defaults_and_preserves_forecasts(
    spark, given, seeded, stored
):
    runs.size_all_runs(spark, seeded)
    assert (
        stored(RUNS).dropna(subset=list(tables.SIZING)).count() == given(RUNS).count()
    )
    assert stored(FORECASTS).count() == given(FORECASTS).count()


def test_edits_affect_only_specified_runs(spark, given, seeded, stored):
    before = runs.size_all_runs(spark, seeded)
    runs.evaluate_all_runs(spark, seeded)
    resized = runs.resize_runs(given(tables.RUN_EDITS), seeded)
    assert (
        before.join(resized, "run_id", "left_anti")
        .exceptAll(stored(FORECASTS))
        .isEmpty()
    )
    assert stored(FORECASTS).count() == given(FORECASTS).count()

    for _ in range(2):
        runs.delete_runs(given(tables.RUN_EDITS), seeded)
    deleted_runs = given(RUNS).join(stored(RUNS), "run_id", "left_anti")
    assert not deleted_runs.isEmpty()
    for table in (FORECASTS, runs.RUN_SCORES):
        assert stored(table).join(deleted_runs, "run_id", "left_semi").isEmpty()


def test_incremental_rescoring_matches_full_evaluation(spark, given, seeded, stored):
    runs.evaluate_all_runs(spark, seeded)
    rescored = runs.rescore_after_corrections(given(tables.PRICES_STAGING), seeded)
    assert 0 < rescored.count() < given(RUNS).count()
    assert_same_rows(stored(RUNS), runs.evaluate_all_runs(spark, seeded))
    assert runs.rescore_after_corrections(
        given(tables.PRICES_STAGING), seeded
    ).isEmpty()


def test_extend_runs_is_idempotent_and_updates_end_dates(spark, given, seeded, stored):
    new_forecasts = forecast.extend_runs(spark, seeded)
    assert not new_forecasts.isEmpty() and forecast.extend_runs(spark, seeded).isEmpty()
    assert_same_rows(stored(FORECASTS), given(FORECASTS).union(new_forecasts))
    assert_same_rows(
        stored(RUNS).select("run_id", "end_date").dropna(),
        new_forecasts.groupBy("run_id").agg(F.max("date").alias("end_date")),
    )


@pytest.mark.parametrize(("nth", "published"), [(1, True), (2, False), (2, True)])
def test_files_pipeline_is_restartable(
    spark, awkward_data, seeded, stop_at_commit, nth, published
):
    files = read_tables(spark, awkward_data, tables.PRICE_FILES, tables.FORECAST_FILES)
    n_runs = Store(spark, seeded).read(RUNS).count()
    with stop_at_commit(nth, published):
        end_to_end.run_files_pipeline(*files, seeded)
    scores = end_to_end.run_files_pipeline(*files, seeded)
    assert_same_rows(
        scores.drop("run_id"), run_sql(runs_sql.SCORES_OF_LOADED_FILES, awkward_data)
    )

    store = Store(spark, seeded)
    assert store.read(RUNS).count() == n_runs + scores.count()
    for run in store.read(RUNS).join(scores, "run_id").collect():
        assert (run.target_vol, run.weight_clip, run.calmar_ratio) == (
            0.1,
            1.5,
            run.strat_calmar,
        )
    assert (
        store.read(FORECASTS)
        .join(scores, "run_id")
        .filter("weight_raw IS NULL")
        .isEmpty()
    )


def test_bars_pipeline_skips_completed_steps(spark, given, tmp_path, stop_at_commit):
    def run_pipeline(**options):
        bars = given(tables.DAILY_BARS)
        start = datetime.date(2014, 1, 1)
        return end_to_end.bars_to_evaluation(
            bars, str(tmp_path), start, window=20, **options
        )

    def list_csv_files():
        return sorted(tmp_path.rglob("*.csv"))

    with stop_at_commit(4):
        run_pipeline()
    written_files = list_csv_files()
    scores = run_pipeline()
    assert_same_rows(run_pipeline(), scores)
    store = Store(spark, str(tmp_path / "store"))
    rescored = backtest.evaluate(
        *[store.read(table) for table in (RUNS, FORECASTS, PRICES)]
    )
    assert scores.count() > 5
    assert_same_rows(scores.select(*rescored.columns), rescored)
    assert all(row.n_days == row.n_forecasts - 1 for row in scores.collect())
    (excluded_dir,) = tmp_path.rglob("left_out_tickers")
    assert [row["ticker"] for row in csv_rows(excluded_dir)] == ["FAR-TOO-LONG"]

    assert run_pipeline(target_vol=0.2).join(scores, "run_id").isEmpty()
    assert list_csv_files() == written_files


def test_duplicate_file_ids_are_rejected(given, seeded, stored):
    for table, load in [
        (tables.PRICE_FILES, loading.load_prices),
        (tables.FORECAST_FILES, loading.load_forecasts),
    ]:
        with pytest.raises(InvalidInputError, match="several have the file_id 7"):
            load(given(table).withColumn("file_id", lit(7).cast("bigint")), seeded)
    assert_same_rows(stored(RUNS), given(RUNS))


def test_single_correction_reads_only_affected_buckets(
    spark, given, seeded, buckets_read
):
    Store(spark, seeded).compact()
    one_run_tickers = given(RUNS).groupBy("ticker").count().filter("count = 1")
    forecasts = (
        given(FORECASTS)
        .join(given(RUNS), ["run_id", "ticker"])
        .join(one_run_tickers, "ticker")
    )
    row = forecasts.orderBy(desc("date"), "run_id").first().asDict()
    row |= {"batch_id": 1, "log_return": 0.5}
    with buckets_read() as scanned_buckets:
        rescored = runs.rescore_after_corrections(
            make_dataframe(spark, tables.PRICES_STAGING, [row]), seeded
        )
    assert [(run.run_id, run.n_changed) for run in rescored.collect()] == [
        (row["run_id"], 1)
    ]
    assert [len(scanned_buckets[table.name]) for table in loading.CORE_TABLES] == [
        1,
        1,
        1,
    ]


def make_bar_feed(spark, **n_bars):
    return make_dataframe(spark, tables.DAILY_BARS, make_bar_rows(**n_bars)).coalesce(1)


def test_bars_pipeline_fits_selected_tickers_and_ingests_new_bars(
    spark, tmp_path, seeded, stored
):
    def run_pipeline(**n_bars):
        options = {"window": 20, "tickers": ["P", "Q", "NONE"], "location": seeded}
        scores = end_to_end.bars_to_evaluation(
            make_bar_feed(spark, **n_bars), str(tmp_path), **options
        )
        return {row.ticker: row for row in scores.collect()}

    n_runs = stored(RUNS).count()
    first = run_pipeline(P=40, Q=40, R=40)
    second = run_pipeline(P=50, Q=40, R=40)
    assert first.keys() == second.keys() == {"P", "Q"} and first["Q"] == second["Q"]
    assert (first["P"].end_date, second["P"].end_date) == (day(39), day(49))
    assert (
        stored(RUNS).count() == n_runs + 3
        and stored(PRICES).filter("ticker = 'R'").isEmpty()
    )
    excluded_tickers = csv_rows(next(tmp_path.rglob("left_out_tickers")))
    assert excluded_tickers == [{"ticker": "NONE", "reason": "no_bars"}]


def test_nightly_update_matches_full_recompute(spark, tmp_path, stop_at_commit):
    initial_bars = make_bar_feed(spark, P=40, Q=40)
    all_bars = make_bar_feed(spark, P=50, Q=40)
    for name, feed in {"updated": initial_bars, "whole": all_bars}.items():
        end_to_end.bars_to_evaluation(
            feed, str(tmp_path / name), window=20, refit_every=3
        )
    with stop_at_commit(2):
        end_to_end.nightly_update(all_bars, str(tmp_path / "updated/store"))
    for expected in ([("P", day(40), 10)], []):
        extended = end_to_end.nightly_update(all_bars, str(tmp_path / "updated/store"))
        assert [row[1:] for row in extended.collect()] == expected
    for table in loading.CORE_TABLES:
        stores = (
            Store(spark, str(tmp_path / name / "store"))
            for name in ("updated", "whole")
        )
        assert_same_rows(
            *[store.read(table).drop("run_id", "created_at") for store in stores]
        )


def test_new_forecasts_are_sized_once(spark, awkward_data, seeded, monkeypatch):
    lag_weights_spy = Mock(wraps=sizing.lag_weights)
    for module in (sizing, backtest):
        monkeypatch.setattr(module, "lag_weights", lag_weights_spy)
    files = read_tables(spark, awkward_data, tables.PRICE_FILES, tables.FORECAST_FILES)
    assert not end_to_end.run_files_pipeline(*files, seeded).isEmpty()
    lag_weights_spy.assert_called_once()


@pytest.fixture
def next_run_id(spark, tmp_path):
    """Seed a store's runs and forecasts with the given run IDs and return the next ID assigned."""

    def get_next_run_id(
        registered: list[int | None], with_forecasts: list[int | None]
    ) -> int:
        add_parquet_file(tmp_path, RUNS, [{"run_id": run_id} for run_id in registered])
        add_parquet_file(
            tmp_path, FORECASTS, [{"run_id": run_id} for run_id in with_forecasts]
        )
        store = Store(
            spark, create_scratch_store(spark, str(tmp_path), RUNS, FORECASTS)
        )
        with loading.assign_run_ids(
            store, spark.range(1, numPartitions=1), "id"
        ) as new_runs:
            return new_runs.first().run_id

    return get_next_run_id


def test_run_id_assignment_pushes_down_filter_on_max_registered_id(
    spark, next_run_id, monkeypatch, capsys
):
    dataframe_cls = type(spark.range(0))
    original_first = dataframe_cls.first

    def explain_and_run(df):
        df.explain("formatted")
        return original_first(df)

    monkeypatch.setattr(dataframe_cls, "first", explain_and_run)
    assert next_run_id(registered=[3, 41], with_forecasts=[3, 3, 41]) == 42
    scan_pattern = (
        r"garch_forecasts\.parquet]\nPushedFilters: .*GreaterThan\(run_id,41\)"
    )
    assert re.search(scan_pattern, capsys.readouterr().out)


@pytest.mark.parametrize(
    ("registered", "with_forecasts", "expected"),
    [
        ([5], [5, 9, 9, None], 10),
        ([5, 5, None], [2, None], 6),
        ([5], [], 6),
        ([], [7], 8),
        ([-3], [-2], 1),
        ([None], [None], 1),
        ([], [], 1),
    ],
)
def test_new_run_id_exceeds_all_stored_ids(
    next_run_id, registered, with_forecasts, expected
):
    assert next_run_id(registered, with_forecasts) == expected
