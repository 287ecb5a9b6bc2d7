"""Validation and parsing of delivered CSV files, stored one file per DataFrame row.

Each file is validated within its own row, so accepting or rejecting a whole file does not
require a shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode,
    format_string,
    get,
    lit,
    lower,
    posexplode,
    size,
    transform,
    when,
)

from evenkeel.checks import InvalidInputError
from evenkeel.functions import csv_text
from evenkeel.functions.finance import ticker_too_long
from evenkeel.sources.tables import BAR_VALUES, PARAMETERS, PRICE_VALUES

# Column names and data types for each file type, in file order.
Layout = Mapping[str, str]
PRICE_LAYOUT: Layout = {"date": "date", **PRICE_VALUES}
FORECAST_LAYOUT: Layout = {
    **PRICE_LAYOUT,
    "forecasted_vol": "double",
    **PARAMETERS,
    "refit_day": "boolean",
    "persistence": "double",
}

OK = "ok"


def read_delivery(
    spark: SparkSession, path: str, file_id: int, ticker: str, **settings: int
) -> DataFrame:
    """Read a single-ticker CSV file into one row. Forecast files also need model `settings`."""
    raw_df = spark.read.text(path, wholetext=True)
    if (n_files := len(raw_df.inputFiles())) != 1:
        raise InvalidInputError(
            f"{path} is refused: one file id cannot name {n_files} files."
        )
    return raw_df.select(
        lit(file_id).cast("bigint").alias("file_id"),
        lit(ticker).cast("string").alias("ticker"),
        *[lit(value).cast("int").alias(name) for name, value in settings.items()],
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("csv_text"),
    )


def require_distinct_ids(files_df: DataFrame) -> None:
    """Raise InvalidInputError on a duplicate `file_id`, which makes a row's source ambiguous."""
    if duplicate := files_df.groupBy("file_id").count().filter("count > 1").first():
        raise InvalidInputError(
            f"The files are refused: several have the file_id {duplicate.file_id}."
        )


def _status(error_checks: Mapping[str, Column]) -> Column:
    """Return the name of the first failed check, or `ok`."""
    return coalesce(
        *[when(failed, name) for name, failed in error_checks.items()], lit(OK)
    )


def _check_by_position(
    files_df: DataFrame, layout: Layout, **metadata_checks: Column
) -> DataFrame:
    def extract_column(index: int) -> Column:
        return transform("lines", lambda line: csv_text.nth_field(line, index))

    def fails_cast_to(dtype: str) -> Callable[[Column], Column]:
        return lambda text: (text != "") & text.try_cast(dtype).isNull()

    # One regex validates most of a line, but cannot detect invalid dates or out-of-range numbers.
    malformed_lines = F.filter(
        "lines", lambda line: ~csv_text.matches_patterns(line, layout.values())
    )
    has_cast_failure = exists("dates", fails_cast_to("date")) | exists(
        extract_column(list(layout).index("volume")), fails_cast_to("bigint")
    )
    error_checks = {
        "no_text": col("csv_text").isNull(),
        "bad_ticker": col("ticker").isNull() | ticker_too_long(),
        **metadata_checks,
        "field_count": exists(
            "odd", lambda line: size(csv_text.split_fields(line)) != len(layout)
        ),
        "bad_value": (size("odd") > 0) | has_cast_failure,
        "missing_date": array_contains("dates", ""),
        "repeated_date": size(array_distinct("dates")) < size("dates"),
    }
    header = csv_text.header_names(lower(csv_text.header_line("csv_text")))
    result_cols = {
        "n_lines": coalesce(array_size("lines"), lit(0)).cast("bigint"),
        "start_date": array_min("dates").try_cast("date"),
        "end_date": array_max("dates").try_cast("date"),
        "header_ok": header.eqNullSafe(lit(list(layout))),
        "status": _status(error_checks),
    }
    return (
        files_df.withColumn("lines", csv_text.data_lines("csv_text"))
        .withColumns({"odd": malformed_lines, "dates": extract_column(0)})
        .withColumns(result_cols)
        .drop("lines", "odd", "dates")
    )


def check_price_files(files_df: DataFrame) -> DataFrame:
    """Validate each price file, adding its `status`, `n_lines`, date range and `header_ok`.

    Fields are mapped by position, so a file can be `ok` while `header_ok` is false. Loading such
    a file would put its values in the wrong columns.
    """
    return _check_by_position(files_df, PRICE_LAYOUT)


def check_forecast_files(files_df: DataFrame) -> DataFrame:
    """Validate forecast files as in `check_price_files`, also requiring their model settings."""
    is_missing_setting = col("window_size").isNull() | col("refit_every").isNull()
    return _check_by_position(
        files_df, FORECAST_LAYOUT, missing_setting=is_missing_setting
    )


def filter_accepted_files(checked_df: DataFrame) -> DataFrame:
    """Return the files that passed validation."""
    return checked_df.filter(col("status") == OK)


def filter_rejected_files(checked_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their full content and a `reason`."""
    rejected_df = checked_df.filter(col("status") != OK).drop("start_date", "end_date")
    return rejected_df.withColumnRenamed("status", "reason")


def parse_rows_by_position(checked_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse the accepted files into typed rows, tagged with their `file_id` and `ticker`."""
    lines_df = filter_accepted_files(checked_df).withColumn(
        "line", explode(csv_text.data_lines("csv_text"))
    )
    typed_cols = [
        csv_text.parse_field(csv_text.field("fields", index), dtype).alias(name)
        for index, (name, dtype) in enumerate(layout.items())
    ]
    return lines_df.withColumn("fields", csv_text.split_fields("line")).select(
        "file_id", "ticker", *typed_cols
    )


def check_return_files(files_df: DataFrame) -> DataFrame:
    """Validate each returns file, adding its `header` names and `status`.

    The header must include `date` and `log_return`, in any position. Only the `log_return` values
    are validated.
    """

    def has_non_numeric_value(index: Column) -> Column:
        def is_non_numeric(line: Column) -> Column:
            return csv_text.is_malformed(csv_text.nth_field(line, index), "double")

        return exists(csv_text.data_lines("csv_text"), is_non_numeric)

    # Wrap the index in a single-element array so it is evaluated once per file, not once per line.
    return_index = array(csv_text.index_of("header", "log_return"))
    error_checks = {
        "no_text": col("csv_text").isNull(),
        "no_header": col("header").isNull(),
        "no_date_column": ~array_contains("header", "date"),
        "no_log_return_column": ~array_contains("header", "log_return"),
        "bad_value": exists(return_index, has_non_numeric_value),
    }
    header = csv_text.header_names(csv_text.header_line("csv_text"))
    return files_df.withColumn("header", header).withColumn(
        "status", _status(error_checks)
    )


def parse_rows_by_name(
    checked_df: DataFrame, reserved: Sequence[str] = ()
) -> DataFrame:
    """Parse the accepted returns files into rows with all their columns and 1-based line numbers.

    `date` (null if unparseable) and `log_return` are typed. The five OHLCV columns are matched
    case-insensitively and remain strings, since they have not been validated. Extra columns go
    into the `other_names` and `other_values` arrays. An extra column's name is suffixed with its
    position if it collides with a standard column, a `reserved` name or an earlier header name.
    """
    lowercase_header = transform("header", lambda name: lower(name))
    col_indices = {
        name: csv_text.index_of(
            lowercase_header if name in BAR_VALUES else "header", name
        )
        for name in PRICE_LAYOUT
    }
    all_indices = transform("header", lambda _, index: index)
    files_df = filter_accepted_files(checked_df).withColumns(
        {
            **col_indices,
            "others": array_except(all_indices, array(*col_indices.values())),
        }
    )
    used_names = lit(["file_id", "line_no", "ticker", *col_indices, *reserved])

    def disambiguate_name(index: Column) -> Column:
        name = get("header", index)
        preceding_names = F.slice(lowercase_header, 1, index)
        has_collision = array_contains(concat(used_names, preceding_names), lower(name))
        return when(has_collision, format_string("%s_%d", name, index + 1)).otherwise(
            name
        )

    files_df = files_df.withColumn(
        "other_names", transform("others", disambiguate_name)
    )
    indexed_lines = posexplode(csv_text.data_lines("csv_text")).alias("index", "line")
    lines_df = files_df.select("*", indexed_lines).withColumn(
        "fields", csv_text.split_fields("line")
    )

    value_cols = {name: csv_text.field("fields", col(name)) for name in col_indices}
    has_date_format = ~csv_text.is_malformed(value_cols["date"], "date")
    value_cols["date"] = when(
        has_date_format, csv_text.parse_field(value_cols["date"], "date")
    )
    value_cols["log_return"] = csv_text.parse_field(value_cols["log_return"], "double")
    value_cols["other_values"] = transform(
        "others", lambda index: csv_text.field("fields", index)
    )
    line_no = (col("index") + 1).alias("line_no")
    return lines_df.withColumns(value_cols).select(
        "file_id", line_no, "ticker", *value_cols, "other_names"
    )
