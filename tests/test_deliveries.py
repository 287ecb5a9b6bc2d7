"""Fuzz and large-file tests for delivered CSV files. All test data is synthetic."""

import datetime
import random

import pytest

from evenkeel.plans import baseline, baseline_sql, prices, prices_sql
from evenkeel.sources import deliveries
from evenkeel.sources.tables import PRICE_FILES, PRICES
from tests.awkward_data import PRICE_HEADER
from tests.support import add_parquet_file, assert_same_rows, run_sql

FUZZ_TOKENS = [*",,,  \n\r\t.-+e0199", "", "", "\r\n", "nan", "inf", "\u0663", "\u2028"]


def make_price_csv(n_lines: int) -> str:
    dates = (datetime.date(1900, 1, 1) + datetime.timedelta(i) for i in range(n_lines))
    lines = [f"{date},1.5,2,1,1e1,{i},0.0{i % 7}" for i, date in enumerate(dates)]
    return "\n".join([PRICE_HEADER, *lines])


@pytest.fixture(scope="module")
def damaged_files(spark, tmp_path_factory) -> str:
    rng = random.Random(7)
    data_dir = tmp_path_factory.mktemp("damaged")
    files = []
    for file_id in range(1500):
        text = make_price_csv(23)
        offset = rng.randrange(len(text))
        text = (
            text[:offset]
            + rng.choice(FUZZ_TOKENS)
            + text[offset + rng.choice([0, 1, 3, 10]) :]
        )
        files.append(
            {"file_id": file_id, "ticker": f"T{file_id % 500}", "csv_text": text}
        )
    add_parquet_file(data_dir, PRICE_FILES, files)
    add_parquet_file(data_dir, PRICES, [])
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (prices.audit_price_files, prices_sql.AUDIT_PRICE_FILES),
        (prices.load_prices, prices_sql.LOAD_PRICES),
        (baseline.baseline_volatility, baseline_sql.BASELINE_VOLATILITY),
    ],
    ids=["audit", "load", "baseline"],
)
def test_query_matches_reference_sql_on_fuzzed_files(spark, damaged_files, query, sql):
    assert_same_rows(query(spark, damaged_files), run_sql(sql, damaged_files))


def test_large_file_is_fully_validated_and_parsed(spark, tmp_path):
    texts = [make_price_csv(100_000), make_price_csv(100_000) + "x"]
    rows = [
        {"file_id": i, "ticker": "A", "csv_text": text} for i, text in enumerate(texts)
    ]
    add_parquet_file(tmp_path, PRICE_FILES, rows)
    files_df = PRICE_FILES.read(spark, str(tmp_path))
    checked_df = deliveries.check_price_files(files_df)
    assert [file.status for file in checked_df.select("status").collect()] == [
        "ok",
        "bad_value",
    ]
    assert (
        deliveries.parse_rows_by_position(checked_df, deliveries.PRICE_LAYOUT).count()
        == 100_000
    )
    assert (
        deliveries.parse_rows_by_name(deliveries.check_return_files(files_df)).count()
        == 100_000
    )
