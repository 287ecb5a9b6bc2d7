"""Schema definitions and readers for all input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.filesystem import Folder

BAR_VALUES = {
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
}
PRICE_VALUES = {**BAR_VALUES, "log_return": "double"}
PARAMETERS = {"omega": "double", "alpha": "double", "beta": "double"}
SIZING = {"target_vol": "double", "weight_clip": "double"}
MODEL_SETTINGS = {"window_size": "int", "refit_every": "int"}
_TICKER_DAY = {"ticker": "string", "date": "date"}


def ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, column types and upsert key.

    A store buckets the table by its first key column, or by `bucket_by`, which must be
    functionally dependent on the key.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    bucket_by: str | None = None

    @property
    def address(self) -> list[str]:
        """The columns used to look up a stored row: the bucketing column, then the key."""
        return list(dict.fromkeys([self.bucket_by or self.key[0], *self.key]))

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ddl(self.columns)

    def path(self, data_dir: str) -> str:
        """Return the table's Parquet path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from `data_dir` using its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 10_000
    ) -> DataFrame:
        """Read the table's files as a stream, including files added later."""
        path = self.path(data_dir)
        if Folder(spark, path).is_file():
            # The file source requires a directory or glob, so use a glob matching only this file.
            path = f"{data_dir}/{{{self.name}}}.parquet"
        reader = spark.readStream.schema(self.schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


DAILY_BARS = Table(
    "daily_bars",
    {"bar_id": "bigint", **_TICKER_DAY, **BAR_VALUES, "fetched_at": "timestamp"},
)
BAR_DOWNLOADS = Table(
    "bar_downloads",
    {
        "download_id": "bigint",
        "ticker": "string",
        "header": "array<array<string>>",
        "bars": "array<struct<date:date,cells:array<double>>>",
    },
)
PRICES = Table("prices", {**_TICKER_DAY, **PRICE_VALUES}, key=("ticker", "date"))
PRICES_STAGING = Table(
    "prices_staging", {"batch_id": "bigint", **PRICES.columns, "staged_at": "timestamp"}
)
PRICE_FILES = Table(
    "price_files",
    {
        "file_id": "bigint",
        "ticker": "string",
        "received_at": "timestamp",
        "csv_text": "string",
    },
)
FORECAST_FILES = Table(
    "forecast_files",
    {
        "file_id": "bigint",
        "ticker": "string",
        **MODEL_SETTINGS,
        "received_at": "timestamp",
        "csv_text": "string",
    },
)
RUNS = Table(
    "backtest_runs",
    {
        "run_id": "bigint",
        "ticker": "string",
        **MODEL_SETTINGS,
        "start_date": "date",
        "end_date": "date",
        **SIZING,
        "sharpe_ratio": "double",
        "max_drawdown": "double",
        "calmar_ratio": "double",
        "created_at": "timestamp_ntz",
    },
    key=("run_id",),
    bucket_by="ticker",
)
# Keyed by run_id because all of a run's forecasts are replaced or deleted together.
FORECASTS = Table(
    "garch_forecasts",
    {
        "run_id": "bigint",
        **_TICKER_DAY,
        "forecasted_vol": "double",
        **PARAMETERS,
        "persistence": "double",
        "refit_day": "boolean",
    },
    key=("run_id",),
)
RUN_EDITS = Table(
    "run_edits",
    {
        "edit_id": "bigint",
        "run_id": "bigint",
        "kind": "string",
        **SIZING,
        "edited_at": "timestamp",
    },
)
SIZING_GRID = Table("sizing_grid", {"setting_id": "bigint", **SIZING})
BILL_RATES = Table("bill_rates", {"rate_date": "date", "annual_rate": "double"})
