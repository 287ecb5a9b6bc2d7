"""Check database-style table constraints and count the rows that violate them."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from evenkeel.functions.finance import ticker_too_long
from evenkeel.sources.tables import (
    DAILY_BARS,
    FORECASTS,
    PRICES,
    PRICES_STAGING,
    RUN_EDITS,
    RUNS,
    Table,
)


class RowConstraints(NamedTuple):
    """A table's primary key columns and its other non-nullable columns."""

    key: tuple[str, ...]
    required: tuple[str, ...] = ()


ROW_CONSTRAINTS = {
    PRICES: RowConstraints(("ticker", "date")),
    PRICES_STAGING: RowConstraints(("batch_id", "ticker", "date")),
    DAILY_BARS: RowConstraints(("ticker", "date")),
    RUNS: RowConstraints(
        ("run_id",), ("ticker", "window_size", "refit_every", "created_at")
    ),
    FORECASTS: RowConstraints(("run_id", "ticker", "date")),
}
RUN_CHILD_TABLES = (FORECASTS, RUN_EDITS)


def _any_null(columns: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [col(name).isNull() for name in columns])


def _count_row_violations(df: DataFrame, constraints: RowConstraints) -> DataFrame:
    counts_by_key = df.groupBy(*constraints.key).agg(
        count_if(_any_null(constraints.key + constraints.required)).alias("not_null"),
        when(~_any_null(constraints.key), count("*") - 1).alias("primary_key"),
        count_if(ticker_too_long()).alias("ticker_length"),
    )
    return _sum_violations(counts_by_key.drop(*constraints.key))


def _count_orphans(df: DataFrame, runs: DataFrame) -> DataFrame:
    counts_by_run = (
        df.dropna(subset="run_id")
        .groupBy("run_id")
        .agg(count("*").alias("foreign_key"))
    )
    return _sum_violations(
        counts_by_run.join(runs, "run_id", "left_anti").drop("run_id")
    )


def _sum_violations(counts: DataFrame) -> DataFrame:
    totals = counts.agg(
        *[coalesce(F.sum(rule), lit(0)).alias(rule) for rule in counts.columns]
    )
    return totals.unpivot([], counts.columns, "rule", "n_violations")


def check_constraints(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the violating rows for each given table and rule.

    The rules are `not_null`, `primary_key` (duplicates after the first row per key),
    `ticker_length` and, if the runs table is given, `foreign_key` (rows with an unknown `run_id`).
    """
    counts = [
        (t, _count_row_violations(tables[t], ROW_CONSTRAINTS[t]))
        for t in ROW_CONSTRAINTS
        if t in tables
    ]
    if RUNS in tables:
        counts += [
            (t, _count_orphans(tables[t], tables[RUNS]))
            for t in RUN_CHILD_TABLES
            if t in tables
        ]
    labeled = [
        violations.select(lit(table.name).alias("table_name"), "*")
        for table, violations in counts
    ]
    return reduce(DataFrame.unionByName, labeled)


def null_counts(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the row count and null count for each declared column of the given tables."""

    def count_nulls(table: Table, df: DataFrame) -> DataFrame:
        null_aggs = [count_if(col(name).isNull()).alias(name) for name in table.columns]
        table_name = lit(table.name).alias("table_name")
        counts = df.agg(table_name, count("*").alias("n_rows"), *null_aggs)
        return counts.unpivot(["table_name", "n_rows"], None, "column_name", "n_null")

    counts = reduce(
        DataFrame.unionByName, [count_nulls(*entry) for entry in tables.items()]
    )
    return counts.select("table_name", "column_name", "n_rows", "n_null")
