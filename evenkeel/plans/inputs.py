"""Input helpers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.execution import new_scratch_path
from evenkeel.sources.store import Store
from evenkeel.sources.tables import FORECASTS, PRICES, RUNS, Table


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the tables and return their DataFrames in the given order."""
    return [table.read(spark, data_dir) for table in tables]


def read_backtest_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read runs, forecasts and prices, in the order the backtest operators expect."""
    return read_tables(spark, data_dir, RUNS, FORECASTS, PRICES)


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> str:
    """Create a scratch store that links the tables without copying, and return its location."""
    location = new_scratch_path(spark, "store")
    Store(spark, location).link({table: table.path(data_dir) for table in tables})
    return location
