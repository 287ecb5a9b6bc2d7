import pytest

from evenkeel import cli
from evenkeel.jobs.ingest import SKIPPED_TICKERS
from evenkeel.jobs.loading import CORE_TABLES
from evenkeel.operators.constraints import check_constraints
from evenkeel.sources.store import Store
from evenkeel.sources.tables import DAILY_BARS, RUNS
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    make_bar_rows,
    sample_data_dir,
)


@pytest.fixture
def run(spark, caplog):
    def run_command(command_line: str) -> str:
        caplog.clear()
        with caplog.at_level("INFO", logger="evenkeel"):
            cli.main(command_line.split(), spark)
        return caplog.text

    return run_command


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert cli.COMMANDS[command].__doc__[:20] in capsys.readouterr().out


def test_pipeline_writes_forecast_files_from_bars(run, tmp_path):
    assert "log_return" in run(
        f"ingest --data {sample_data_dir('sf0.001')} --output {tmp_path}"
    )
    run(f"baseline --csv {tmp_path}/prices --output {tmp_path} --days 5 --as-forecast")
    model_args = "--window 500 --refit-every 21"
    logs = run(f"forecast --csv {tmp_path}/prices --output {tmp_path} {model_args}")
    assert "forecasted_vol" in logs
    assert {"baseline_vol", "garch_report"} < {
        folder.name for folder in tmp_path.iterdir()
    }


def test_individual_csv_steps_match_end_to_end_job(spark, run, tmp_path, location):
    add_parquet_file(tmp_path, DAILY_BARS, make_bar_rows(A=60, FAR_TOO_LONG=60))
    model_args = "--window 30 --refit-every 2"
    run(f"ingest --data {tmp_path} --output {tmp_path}")
    run(f"forecast --csv {tmp_path}/prices --output {tmp_path} {model_args}")
    run(f"load-price-csv --csv {tmp_path}/prices --store {location}")
    for _ in range(2):
        run(
            f"load-forecast-csv --csv {tmp_path}/garch_forecasts --store {location} {model_args}"
        )
    run(f"size --store {location}")
    run(f"evaluate --store {location}")
    assert "bh_sharpe" in run(
        f"bars-to-evaluation --data {tmp_path} --output {tmp_path}/b {model_args}"
    )

    stores = Store(spark, location), Store(spark, f"{tmp_path}/b/store")
    for table in CORE_TABLES:
        assert_same_rows(*[store.read(table).drop("created_at") for store in stores])
    assert stores[0].read(SKIPPED_TICKERS).collect() == [
        ("FAR_TOO_LONG", "ticker_too_long")
    ]


@pytest.mark.parametrize(
    ("line", "options", "reason"),
    [
        ("A,2024-01-02,1,1,1,1,1,0", "", "repeated_key at A, 2024-01-02"),
        ("A,2024-01-03,1,1,1,1,1.5,0", "", "bad_value in volume"),
        ("A,2024-01-03,1,1", "", "field_count"),
        (",2024-01-03,1,1,1,1,1,0", "", "missing_key"),
        ("", "--ticker A --file-id 1", "cannot name 2 files"),
        ("", "--ticker A", "needs both"),
    ],
)
def test_rejects_invalid_csv_directory_with_reason(
    spark, run, tmp_path, line, options, reason
):
    # Synthetic rows; the second is deliberately invalid.
    header = "ticker,date,Open,High,Low,Close,Volume,log_return"
    (tmp_path / "1.csv").write_text(f"{header}\nA,2024-01-02,1,1,1,1,1,0\n")
    (tmp_path / "2.csv").write_text(f"{header}\n{line}\n")
    with pytest.raises(SystemExit, match=reason):
        run(f"load-price-csv --csv {tmp_path} --store {tmp_path}/store {options}")
    assert not Store(spark, f"{tmp_path}/store").tables()


@pytest.mark.parametrize("command", ["load-price-csv", "load-forecast-csv"])
def test_exits_with_reason_when_file_is_quarantined(run, tmp_path, location, command):
    (tmp_path / "cut.csv").write_text("header\n2024-01-02,1")
    with pytest.raises(SystemExit, match="quarantined: field_count"):
        run(
            f"{command} --csv {tmp_path}/cut.csv --ticker A --file-id 1 --store {location}"
        )


def test_pipeline_evaluates_run_from_single_files(spark, run, tmp_path, location):
    # Synthetic price and forecast files for one ticker.
    lines = [
        "2024-01-02,1,1,1,1,1,0",
        "2024-01-03,1,1,1,1,1,0.02",
        "2024-01-04,1,1,1,1,1,-0.01",
    ]
    (tmp_path / "p.csv").write_text("\n".join(["header", *lines]))
    (tmp_path / "f.csv").write_text(
        "\n".join(["header", *[f"{p},0.2,,,,True," for p in lines]])
    )
    run(
        f"load-price-csv --csv {tmp_path}/p.csv --ticker A --file-id 1 --store {location}"
    )
    run(
        f"load-forecast-csv --csv {tmp_path}/f.csv --ticker A --file-id 1 --store {location}"
    )
    assert "Earliest weights" in run(f"size --store {location} --target-vol 0.2")
    assert "strat_sharpe" in run(f"evaluate --store {location}")
    run(f"compact --store {location}")
    assert Store(spark, location).read(RUNS).first().sharpe_ratio == pytest.approx(
        14**0.5
    )

    run(f"export-tables --store {location} --output {tmp_path}/tables")
    logs = run(
        f"report --query exposure_report --data {tmp_path}/tables --output {tmp_path}/out"
    )
    assert "mean_weight" in logs


def test_daily_store_maintenance(spark, run, tmp_path, location):
    data_dir = sample_data_dir("sf0.001")
    for command in ("create-store", "append-bars", "correct-prices", "edit-runs"):
        run(f"{command} --data {data_dir} --store {location}")
    run(f"follow --stream price-files --data {data_dir} --store {location}")
    for command in ("extend", "size-all", "evaluate-all"):
        run(f"{command} --store {location}")
    run(f"export-forecasts --store {location} --output {tmp_path}")

    store = Store(spark, location)
    violations_df = check_constraints(
        {table: store.read(table) for table in CORE_TABLES}
    )
    assert violations_df.filter("n_violations > 0").isEmpty()
    assert not store.read(RUNS).dropna(subset="sharpe_ratio").isEmpty()
    assert any(tmp_path.glob("forecast_files/run=*"))
