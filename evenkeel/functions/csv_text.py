"""Strict parsing of unquoted CSV stored in a string column.

Spark's casts are far more lenient than the input format allows (`1d` as a number, `2024` as a date),
so a field must match its type's pattern before it is cast.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    concat,
    get,
    lit,
    nullif,
    replace,
    split,
    split_part,
    transform,
    trim,
    when,
)

from evenkeel.functions.numeric import finite

# Regex that a non-empty field must match, by data type.
PATTERNS = {
    "date": r"(?!0000)\d{4}-\d{2}-\d{2}",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|-?inf)",
    "boolean": r"(?i:true|false)",
}

_MAX_SLICE_LENGTH = 2**30


def _split_lines(text: Column | str) -> Column:
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def header_line(text: Column | str) -> Column:
    """Return the first non-empty line of a file."""
    return get(_split_lines(text), 0)


def data_lines(text: Column | str) -> Column:
    """Return the non-empty lines after the header."""
    return F.slice(_split_lines(text), 2, _MAX_SLICE_LENGTH)


def split_fields(line: Column | str) -> Column:
    """Split a line into untrimmed fields. Use `field` to extract one."""
    return split(line, ",")


def header_names(line: Column) -> Column:
    """Return the trimmed column names from a header line."""
    return transform(split_fields(line), lambda name: trim(name))


def index_of(header: Column | str, name: str) -> Column:
    """Return the zero-based index of the first occurrence of `name` in `header`, or -1."""
    return (array_position(header, name) - 1).cast("int")


def field(fields: Column | str, index: Column | int) -> Column:
    """Return the trimmed field at a zero-based index of `split_fields` output, or null if missing."""
    return trim(get(fields, index))


def nth_field(line: Column, index: Column | int) -> Column:
    """Return the trimmed field at a zero-based index of a raw line, or an empty string if missing."""
    return trim(split_part(line, lit(","), lit(index) + 1))


def is_malformed(text: Column, data_type: str) -> Column:
    """Check whether a field is non-empty and does not match its type's pattern."""
    return ~matches_patterns(text, [data_type])


def matches_patterns(line: Column, data_types: Iterable[str]) -> Column:
    """Check whether a line has one field per type, each empty or matching its type's pattern."""
    return line.rlike(
        r"\A"
        + ",".join(f" *+(?:{PATTERNS[data_type]})? *+" for data_type in data_types)
        + r"\z"
    )


def try_cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to `data_type`, returning null if it is empty or the cast fails."""
    return nullif(text, lit("")).try_cast(data_type)


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a well-formed field as `data_type`. Empty fields and non-finite numbers become null."""
    value = try_cast_field(text, data_type)
    return finite(value) if data_type == "double" else value


def to_csv_line(values: Column | str) -> Column:
    """Serialize a string array as a CSV line, quoting where needed. Nulls become empty fields."""

    def quote_if_needed(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike('[",\r\n]|^$'), quoted).otherwise(text)

    return array_join(transform(values, quote_if_needed), ",", "")
