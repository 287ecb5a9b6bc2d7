"""Helpers for building test data and comparing results."""

import csv
import datetime
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.sources import tables
from evenkeel.sources.tables import Table

INPUT_TABLES = [value for value in vars(tables).values() if isinstance(value, Table)]


def sample_data_dir(scale: str) -> str:
    """Return the generated data directory for a scale factor such as `sf0.01`."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: int, start: str = "2024-01-02") -> datetime.date:
    """Return the date `offset` weekdays after `start`."""
    return np.busday_offset(start, offset).item()


def simulate_garch_returns(
    count: int, seed: int, omega=5e-6, alpha=0.13, beta=0.84
) -> list[float]:
    """Simulate returns from a zero-mean GARCH(1,1) process with normal innovations."""
    variance, returns = omega / (1 - alpha - beta), []
    for shock in np.random.default_rng(seed).standard_normal(count):
        returns.append(float(math.sqrt(variance) * shock))
        variance = omega + alpha * returns[-1] ** 2 + beta * variance
    return returns


def make_price_rows(
    ticker: str, returns: Iterable[float | None], first_day: int = 0
) -> list[dict]:
    """Build price rows for consecutive weekdays with only ticker, date and log return set."""
    return [
        {"ticker": ticker, "date": day(first_day + i), "log_return": value}
        for i, value in enumerate(returns)
    ]


def make_bar_rows(**bar_counts: int) -> list[dict]:
    """Build the given number of daily bars per ticker. A larger count extends the same series."""
    return [
        {
            "ticker": ticker,
            "date": day(n),
            "close": close,
            "volume": 2**53 + 1,
            "bar_id": n,
        }
        for ticker, count in bar_counts.items()
        for n, close in enumerate(
            np.exp(np.cumsum(simulate_garch_returns(count, ord(ticker[0])))).tolist()
        )
    ]


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of `table`, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the schema of `table`, reversing rows to expose order dependence."""
    records = [tuple(row.get(name) for name in table.columns) for row in rows]
    return spark.createDataFrame(records[::-1], table.schema)


def add_parquet_file(
    data_dir: Path, table: Table, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append a Parquet part file to a table under `data_dir`."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    )


def csv_rows(folder: Path) -> list[dict]:
    """Read all CSV part files in `folder` into dicts of strings, keyed by header name."""
    parts = sorted(folder.glob("part-*"))
    return [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = table.path(data_dir)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


@contextmanager
def results_ahead(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[Callable[[Callable], pa.Table]]:
    """Precompute query results and yield a function that returns the result for a query.

    Runs the `query` parameter of every selected test that uses the requesting fixture.
    Queries run concurrently because a single query on small tables leaves most cores idle.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    queries = dict.fromkeys(item.callspec.params["query"] for item in tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            q: pool.submit(lambda q: q(spark, data_dir).toArrow(), q) for q in queries
        }
        yield lambda query: futures[query].result()
        pool.shutdown(cancel_futures=True)


def values(df: DataFrame, column: str, order: str = "date") -> list:
    """Collect the values of `column`, sorted by the `order` column."""
    return [row[column] for row in df.orderBy(order).collect()]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"
