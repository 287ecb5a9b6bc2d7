"""Readers and writers for directories of CSV files with headers, with lossless round trips."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    format_string,
    get,
    lit,
    pmod,
    posexplode,
    raise_error,
    row_number,
    struct,
    to_csv,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from evenkeel.checks import InvalidInputError, require_columns
from evenkeel.execution import cached, session_default, spread, get_parallelism
from evenkeel.functions import csv_text
from evenkeel.functions.numeric import nullify_non_finite
from evenkeel.functions.series import TICKER_DATE_KEY
from evenkeel.kernels import series_files
from evenkeel.sources.deliveries import FORECAST_LAYOUT, Layout
from evenkeel.sources.filesystem import Folder
from evenkeel.sources.tables import ddl

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_DIALECT = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    **_DIALECT,
    # Whitespace in a ticker is significant.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Override the session config so a series is never split across files.
    "maxRecordsPerFile": 0,
}
_READ_OPTIONS = {
    **_DIALECT,
    "mode": "FAILFAST",
    "multiLine": True,
    # Empty fields are null regardless; an unused sentinel keeps a quoted "" as an empty string.
    "nullValue": "\0",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV with a header, archiving any existing content at `path` first."""
    Folder(df.sparkSession, path).vacate()
    df.write.options(**_WRITE_OPTIONS).csv(path)


def write_csv_per_series(df: DataFrame, path: str, key_cols: Sequence[str]) -> None:
    """Like `write_csv`, but partition by `key_cols` and write one date-sorted file per series."""
    output_dir = Folder(df.sparkSession, path)
    if output_dir.mounted_path():
        with output_dir.replacement() as staging_dir:
            _write_series_to_mount(df, staging_dir.mounted_path(), key_cols)
            staging_dir.publish_text("_SUCCESS", "")
    else:
        sorted_df = spread(df, *key_cols).sortWithinPartitions(*key_cols, "date")
        output_dir.vacate()
        sorted_df.write.options(**_WRITE_OPTIONS).partitionBy(*key_cols).csv(path)


def _write_series_to_mount(df: DataFrame, root: str, key_cols: Sequence[str]) -> None:
    """Group and format the rows in Spark, then write the files directly from the tasks.

    On a mounted file system, Hadoop without its native library spawns three processes per series
    to set permissions, then moves the directories one by one on commit. That overhead exceeds the
    cost of writing the data.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    header_expr = to_csv(struct(*map(lit, value_cols)), _WRITE_OPTIONS)
    header = df.sparkSession.range(1).select(header_expr).first()[0]

    def write_series(
        key_values: tuple[pa.Scalar, ...], series_table: pa.Table
    ) -> pa.Table:
        key = {name: value.as_py() for name, value in zip(key_cols, key_values)}
        return series_files.write_lines(series_table, root, key, header)

    line = to_csv(struct(*value_cols), _WRITE_OPTIONS).alias("line")
    string_keys_df = df.withColumns(
        {name: col(name).cast("string") for name in key_cols}
    )
    grouped = (
        spread(string_keys_df, *key_cols)
        .select(*key_cols, "date", line)
        .groupBy(*key_cols)
    )
    grouped.applyInArrow(write_series, "n_days bigint").write.format("noop").mode(
        "overwrite"
    ).save()


def write_csv_per_header(
    df: DataFrame, path: str, key_cols: Sequence[str], order_col: str
) -> None:
    """Like `write_csv`, but for rows with their own `header` and `values` string arrays.

    Output is partitioned by the hash of the header, and a series is not split across files.
    Spark's CSV writer supports only one header per job, so this uses the text writer and the file
    names end in `.txt`.
    """
    num_partitions = get_parallelism(df.sparkSession)
    lines_df = df.select(
        pmod(F.hash(*key_cols), lit(num_partitions)).alias("part"),
        format_string("%016x", xxhash64("header")).alias("layout"),
        struct(*key_cols, order_col).alias("place"),
        "header",
        csv_text.to_csv_line("values").alias("line"),
    ).repartitionById(num_partitions, "part")
    is_first_row = (
        row_number().over(Window.partitionBy("part", "layout").orderBy("place")) == 1
    )
    header_expr = when(col("opens_file"), csv_text.to_csv_line("header"))
    sorted_df = (
        lines_df.withColumn("opens_file", is_first_row)
        .select(
            "layout", "place", posexplode(array_compact(array(header_expr, "line")))
        )
        .sortWithinPartitions("layout", "place", "pos")
        .select("layout", "col")
    )
    Folder(df.sparkSession, path).vacate()
    sorted_df.write.partitionBy("layout").text(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv` or `write_csv_per_series`."""
    # By default, Spark lists thousands of small directories with one task each.
    with session_default(
        spark, _LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
    ):
        return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def read_returns_csv(
    spark: SparkSession, path: str, ticker: str | None = None
) -> DataFrame:
    """Read CSV files that share a header, matching columns by case-insensitive name.

    `date` and `log_return` are required. Price and forecast columns are cast to their types, and
    an invalid value raises an error; other columns remain strings. Pass `ticker` to label a single
    series that has no ticker column.
    """
    raw_df = spark.read.options(**_READ_OPTIONS, enforceSchema=False).csv(path)
    raw_df = raw_df.toDF(*[name.strip().lower() for name in raw_df.columns])
    require_columns(raw_df, "date", "log_return")
    known_cols = [name for name in FORECAST_LAYOUT if name in raw_df.columns]
    typed_df = raw_df.withColumns(
        {name: _cast_or_fail(name, FORECAST_LAYOUT[name]) for name in known_cols}
    )
    return typed_df if ticker is None else typed_df.withColumn("ticker", lit(ticker))


@contextmanager
def read_checked(spark: SparkSession, path: str, layout: Layout) -> Iterator[DataFrame]:
    """Read and validate CSV files that share a header.

    Yields `ticker` and the layout's columns, cached for the duration of the `with` block.
    Raises InvalidInputError for a missing column, a line with the wrong field count, a value that
    is invalid for its type, or a null or duplicate (ticker, date) key.
    """
    permissive_options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_torn",
        "enforceSchema": False,
    }
    # Disable column pruning: the reader only detects a wrong field count if it parses every field.
    reader = spark.read.options(
        **_READ_OPTIONS | permissive_options, columnPruning=False
    )
    header = [*reader.csv(path).columns, "_torn"]
    raw_df = reader.schema(ddl(dict.fromkeys(header, "string"))).csv(path)
    raw_df = raw_df.toDF(*[name.strip().lower() for name in header])
    if missing_cols := [
        name for name in ("ticker", *layout) if name not in raw_df.columns
    ]:
        raise InvalidInputError(
            f"{path} is refused: it has no column {', '.join(missing_cols)}."
        )

    casts = {
        f"_{name}": csv_text.try_cast_field(trim(name), dtype)
        for name, dtype in layout.items()
    }
    parsed_df = raw_df.select("ticker", *layout, "_torn").withColumns(casts)
    error_checks = {"field_count": col("_torn").isNotNull()} | {
        f"bad_value in {name}": _is_invalid(trim(name), dtype, col(f"_{name}"))
        for name, dtype in layout.items()
    }
    # Encode errors as integers, since aggregating a string would force a sort-based aggregation.
    reasons = sorted(error_checks)
    error_code = coalesce(
        *[when(failed, reasons.index(name)) for name, failed in error_checks.items()]
    )
    typed_cols = [col(f"_{name}").alias(name) for name in layout]
    checked_df = nullify_non_finite(
        parsed_df.select("ticker", *typed_cols, error_code.alias("fault"))
    )
    with cached(checked_df, at_once=False) as cached_df:
        keys_df = cached_df.groupBy(*TICKER_DATE_KEY).agg(
            F.min("fault").alias("fault"), count("*").alias("n")
        )
        has_null_key = col("ticker").isNull() | col("date").isNull()
        key_error = when(has_null_key, "missing_key").when(col("n") > 1, "repeated_key")
        reason = coalesce(get(lit(reasons), "fault"), key_error)
        invalid_df = keys_df.withColumn("fault", reason).dropna(subset="fault")
        if invalid_row := invalid_df.orderBy(*TICKER_DATE_KEY).first():
            raise InvalidInputError(
                f"{path} is refused: {invalid_row.fault} at {invalid_row.ticker}, {invalid_row.date}."
            )
        yield cached_df.drop("fault")


def _is_invalid(raw_value: Column, dtype: str, parsed_value: Column) -> Column:
    return (raw_value != "") & (
        csv_text.is_malformed(raw_value, dtype) | parsed_value.isNull()
    )


def _cast_or_fail(name: str, dtype: str) -> Column:
    # Tools without nullable integers write a volume column that contains nulls as floats.
    raw_value = trim(name)
    source_dtype = "double" if dtype == "bigint" else dtype
    error = raise_error(concat(lit(f"Not a value of {name}: "), raw_value))
    parsed_value = csv_text.parse_field(raw_value, source_dtype).cast(dtype)
    return when(
        _is_invalid(raw_value, source_dtype, raw_value.try_cast(source_dtype)), error
    ).otherwise(parsed_value)
