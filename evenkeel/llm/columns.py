"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    crc32,
    lit,
    make_valid_utf8,
    transform,
    translate,
)

from evenkeel.llm.kernels.blocks import make_block_udf


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(F.col(name).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, n_folds: int) -> Column:
    """Test if the CRC-32 of the `doc_id` string, mod `n_folds`, is `fold`. Null ids never match."""
    return (crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def apply_kernel(
    kernel: Callable[[pa.Array], pa.Array], col: Column, return_type: str
) -> Column:
    """Apply a kernel to a string or array column as an Arrow UDF, in blocks of bounded size."""
    return arrow_udf(make_block_udf(kernel), return_type)(col)


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named struct fields as columns, overwriting existing columns of the same name."""
    temp_col = unused_column_name(df)
    fields = {name: F.col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)
