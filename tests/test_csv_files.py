import pytest
from pyspark.sql.functions import raise_error

from evenkeel.checks import InvalidInputError
from evenkeel.sources import csv_files
from evenkeel.sources.filesystem import Folder
from tests.support import day

COLUMN_TYPES = {"date": "date", "close": "double", "volume": "bigint"}


def test_read_checked_caches_parsed_rows(spark, tmp_path, capsys):
    # Synthetic input file.
    (tmp_path / "a.csv").write_text("ticker,date,close,volume\nA, 2024-01-02,-inf,7\n")
    with csv_files.read_checked(spark, str(tmp_path), COLUMN_TYPES) as df:
        df.explain()
        assert df.collect() == [("A", day(0), None, 7)]
    outer_plan, cached_plan = capsys.readouterr().out.split("InMemoryRelation", 1)
    assert "cast(" not in outer_plan and "cast(" in cached_plan


@pytest.mark.parametrize(
    ("lines", "reason"),
    [
        # Synthetic rows, deliberately invalid.
        ("A,2024-01-02,1,1", "field_count"),
        ("A,2024-01-02,1,1,x,y", "field_count"),
        ("A,2024-01-02,1,99999999999999999999,x", "bad_value in volume"),
        ("A,2024-01-02,1,z,x\nA,2024-01-02,1d,1,x", "bad_value in close"),
        ("A,2024-01-02,nan,1,x\nA,2024-01-02,1,1,x", "repeated_key"),
    ],
)
def test_reports_validation_errors_in_files_with_extra_columns(
    spark, tmp_path, lines, reason
):
    (tmp_path / "a.csv").write_text(f"ticker,date,close,volume,note\n{lines}\n")
    expect_error = pytest.raises(InvalidInputError, match=f"{reason} at A, 2024-01-02")
    with expect_error, csv_files.read_checked(spark, str(tmp_path), COLUMN_TYPES):
        pass


def make_series_df(spark):
    keys = ["A", " a ", "^I/X=%41", "..", 'q"\\:*?#{}[]\n', "", "B+\x7f"]
    values = [(1e-7, "x,y"), (None, ""), (-0.0, ' "z"\n'), (1e22, None)]
    rows = [(key, day(-n), *value) for key in keys for n, value in enumerate(values)]
    return spark.createDataFrame(
        rows, "run string, date date, close double, note string"
    )


def read_csv_bytes(output_dir):
    return sorted(
        (file.parent.name, file.read_bytes()) for file in output_dir.glob("*/*.csv")
    )


def test_write_to_mount_creates_one_file_per_series_identical_to_spark_output(
    spark, tmp_path, monkeypatch
):
    df = make_series_df(spark)
    mounted_dir = tmp_path / "a mount"
    spark_output_dir = tmp_path / "other"
    csv_files.write_csv_per_series(df, str(mounted_dir), ["run"])
    assert len(list(mounted_dir.glob("*/*"))) == 7
    monkeypatch.setattr(Folder, "mounted_path", lambda _: None)
    csv_files.write_csv_per_series(df, str(spark_output_dir), ["run"])
    assert read_csv_bytes(mounted_dir) == read_csv_bytes(spark_output_dir)


def test_failed_write_to_mount_preserves_existing_files(spark, tmp_path):
    df = make_series_df(spark)
    output_dir = tmp_path / "files"
    csv_files.write_csv_per_series(df, str(output_dir), ["run"])
    original_files = read_csv_bytes(output_dir)
    failing_df = df.withColumn(
        "note", raise_error("cut off for the test").cast("string")
    )
    with pytest.raises(Exception, match="cut off for the test"):
        csv_files.write_csv_per_series(failing_df, str(output_dir), ["run"])
    assert read_csv_bytes(output_dir) == original_files
    assert list(tmp_path.iterdir()) == [output_dir]
