"""Statistics that return null when undefined, instead of raising or returning NaN."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    lit,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

# Relative tolerance below which variation is treated as floating-point error.
_STDDEV_TOLERANCE = 1e-13


def as_column(value: Column | str | float) -> Column:
    """Coerce a Column, column name or numeric literal to a Column."""
    return col(value) if isinstance(value, str) else lit(value)


def finite(value: Column | str) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column."""
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({name: finite(name) for name in double_columns})


def sample_stddev(value: Column | str) -> Column:
    """Aggregate: sample standard deviation, exactly 0 when all values are equal.

    Merging partial aggregates can introduce a small rounding error, which would turn an undefined
    ratio into a very large one.
    """
    return stddev_samp(value) * (F.min(value) < F.max(value)).cast("int")


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation over non-null pairs, or null if either column is constant.

    The built-in `corr` raises on a constant column in ANSI mode.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)

    def stddev_or_null(column: Column) -> Column:
        stddev = stddev_pop(column)
        return when(stddev > F.abs(avg(column)) * _STDDEV_TOLERANCE, stddev)

    return finite(try_divide(covar_pop(x, y), stddev_or_null(x) * stddev_or_null(y)))
