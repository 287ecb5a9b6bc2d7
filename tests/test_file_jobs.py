"""Tests for jobs that write files, checking the contents of their output directories."""

import datetime

import pytest
from pyspark.sql.functions import lit

from evenkeel.jobs import baseline, forecast, ingest
from evenkeel.operators.bars import scan_bars
from evenkeel.sources import deliveries
from evenkeel.sources.csv_files import read_returns_csv
from evenkeel.sources.tables import (
    BAR_DOWNLOADS,
    DAILY_BARS,
    FORECASTS,
    PRICE_FILES,
    PRICES,
)
from tests.support import (
    csv_rows,
    day,
    make_dataframe,
    simulate_garch_returns,
    make_price_rows,
)

FETCHED_AT = datetime.datetime(2024, 6, 1, tzinfo=datetime.UTC)


def make_bar_rows(ticker, closes, first_id=0):
    base_row = {"ticker": ticker, "fetched_at": FETCHED_AT}
    return [
        base_row | {"bar_id": first_id + i, "date": day(i), "close": close}
        for i, close in enumerate(closes)
    ]


def test_ingest_filters_bars_writes_reports_and_replaces_output(spark, tmp_path):
    rows = make_bar_rows("A", [100.0, 101.0, 50.0, 51.0]) + make_bar_rows(
        "B", [5.0, 5.1], first_id=10
    )
    bars = make_dataframe(spark, DAILY_BARS, rows)
    (tmp_path / "notes.txt").write_text("not the job's")
    assert ingest.ingest_prices(bars, str(tmp_path)).count() == 4

    ingest.ingest_prices(bars, str(tmp_path), ["A"], start=day(1), end=day(3))
    assert [(r["ticker"], r["date"]) for r in csv_rows(tmp_path / "prices")] == [
        ("A", str(day(2)))
    ]
    assert [row["n_extreme"] for row in csv_rows(tmp_path / "quality_report")] == ["1"]
    assert [row["date"] for row in csv_rows(tmp_path / "extreme_returns")] == [
        str(day(2))
    ]

    with pytest.raises(ValueError, match="No bars"):
        ingest.ingest_prices(bars, str(tmp_path), ["UNKNOWN"])
    assert len(csv_rows(tmp_path / "prices")) == 1
    assert (tmp_path / "notes.txt").exists()
    (backup_dir,) = tmp_path.glob("_replaced/prices-*")
    assert len(csv_rows(backup_dir)) == 4


def test_scan_fails_only_if_all_bars_are_withdrawn(spark):
    bars = make_bar_rows("A", [1.0, 2.0])
    tombstones = make_bar_rows("A", [None, None], first_id=10)
    for tombstone in tombstones:
        assert (
            scan_bars(make_dataframe(spark, DAILY_BARS, [*bars, tombstone])).count()
            == 1
        )
    with pytest.raises(ValueError, match="No bars"):
        scan_bars(make_dataframe(spark, DAILY_BARS, bars + tombstones))


def test_downloads_without_bars_are_reported_as_errors(spark, awkward_data, tmp_path):
    downloads = BAR_DOWNLOADS.read(spark, awkward_data)
    ok_ids = {
        r.download_id
        for r in ingest.flatten_downloads(downloads, str(tmp_path)).collect()
    }
    error_ids = [int(row["download_id"]) for row in csv_rows(tmp_path / "errors")]
    assert sorted([*ok_ids, *error_ids]) == list(range(downloads.count()))


def test_baseline_preserves_all_input_columns(spark, tmp_path):
    # Synthetic files; two are intentionally malformed.
    csv_texts = [
        'log_return,Note,date,Close\n1,a,2024-01-02,7\n2,b,2024-01-03,8\n9,c",bad,9',
        "date,close,log_return,ticker\n2024-01-02,1,0,x\n2024-01-02,2,0,y\n2024-01-01,n/a,,z",
        "date,close\n2024-01-02,1",
        "date,log_return\n2024-01-02,oops",
    ]
    rows = [
        {"file_id": i, "ticker": "A,B", "csv_text": text}
        for i, text in enumerate(csv_texts)
    ]
    files = make_dataframe(spark, PRICE_FILES, rows)
    baseline.baseline_from_files(files, str(tmp_path), window=2, as_forecast=True)

    rows_by_layout = map(csv_rows, tmp_path.glob("baseline_vol/layout=*"))
    (first,), (second,) = sorted(rows_by_layout, key=lambda rows: rows[0]["file_id"])
    assert (first["date"], first["close"], first["Note"]) == ("", "9", 'c"')
    assert float(first["realized_vol"]) == pytest.approx((252 / 2) ** 0.5)
    assert (second["close"], second["realized_vol"]) == ("n/a", "0.0")
    assert (second["ticker"], second["ticker_4"]) == (
        "A,B",
        "z",
    ) and "Note" not in second
    assert len(csv_rows(tmp_path / "volatility_report")) == 2
    reasons = {
        row["file_id"]: row["reason"] for row in csv_rows(tmp_path / "rejected_files")
    }
    assert reasons == {"2": "no_log_return_column", "3": "bad_value"}


def test_forecast_job_writes_reports(spark, tmp_path):
    series = {
        "A": simulate_garch_returns(110, seed=1),
        "FLAT": [0.0] * 102,
        "SHORT": [0.01] * 100,
    }
    prices = make_dataframe(
        spark,
        PRICES,
        [row for item in series.items() for row in make_price_rows(*item)],
    )
    forecast.walk_forward_garch(prices, str(tmp_path), window=50)
    assert (
        forecast.walk_forward_garch(prices, str(tmp_path), 100, refit_every=4).count()
        == 12
    )

    header = list(csv_rows(tmp_path / "garch_forecasts")[0])
    assert header == ["ticker", *deliveries.FORECAST_LAYOUT]
    assert csv_rows(tmp_path / "short_history") == [
        {"ticker": "SHORT", "n_returns": "100"}
    ]
    refits = {
        row["ticker"]: row["n_refits"] for row in csv_rows(tmp_path / "garch_report")
    }
    assert refits == {"A": "3", "FLAT": "1"}
    convergence = csv_rows(tmp_path / "convergence_report")
    failures = {row["ticker"]: row["first_not_converged"] for row in convergence}
    assert failures == {"A": "", "FLAT": str(day(100))}


def test_export_writes_one_loadable_file_per_run_sorted_by_date(
    spark, awkward_data, tmp_path
):
    forecasts = FORECASTS.read(spark, awkward_data)
    prices = PRICES.read(spark, awkward_data)
    forecast.export_forecast_files(
        forecasts.withColumn("run_id", lit(77)), prices, str(tmp_path)
    )
    exported = forecast.export_forecast_files(forecasts, prices, str(tmp_path))

    paths = list(tmp_path.glob("forecast_files/*/*.csv"))
    assert len(paths) == exported.select("run_id", "ticker").distinct().count()
    for path in paths:
        header, *lines = path.read_text().splitlines()
        assert header.split(",") == list(deliveries.FORECAST_LAYOUT)
        assert lines == sorted(lines)
    largest = max(
        paths, key=lambda path: path.stat().st_size * path.parent.name.endswith("_LONG")
    )
    delivery = deliveries.read_delivery(
        spark, str(largest), 1, "A", window_size=5, refit_every=1
    )
    validation_result = deliveries.check_forecast_files(delivery).first()
    assert (validation_result.status, validation_result.header_ok) == ("ok", True)


def test_read_returns_csv_resolves_columns_by_name(spark, tmp_path):
    # Synthetic files; the last two are intentionally malformed.
    path = tmp_path / "prices.csv"
    path.write_text(
        "Close,Date,log_return,refit_day,note\n7.5,2024-01-02,-inf,True,x\n"
    )
    assert read_returns_csv(spark, str(path), "A").first() == (
        7.5,
        day(0),
        None,
        True,
        "x",
        "A",
    )
    path.write_text("date,close\n2024-01-02,1\n")
    with pytest.raises(ValueError, match="log_return"):
        read_returns_csv(spark, str(path))
    path.write_text("date,log_return\n2024-01-02,oops\n")
    with pytest.raises(Exception, match="Not a value of log_return: oops"):
        read_returns_csv(spark, str(path)).collect()
