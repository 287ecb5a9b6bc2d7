"""Jobs that load existing tables, CSV files and staged corrections into the store."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenkeel.defaults import REFIT_EVERY, TRAINING_WINDOW
from evenkeel.execution import broadcast_if_small, cached, frozen
from evenkeel.functions.finance import ticker_too_long
from evenkeel.jobs.ingest import SKIPPED_TICKERS
from evenkeel.operators import bars, corrections, registry
from evenkeel.sources import deliveries
from evenkeel.sources.csv_files import read_checked
from evenkeel.sources.store import Change, Store, append, upsert
from evenkeel.sources.tables import (
    FORECASTS,
    MODEL_SETTINGS,
    PRICES,
    PRICES_STAGING,
    RUNS,
    Table,
)

CORE_TABLES = (PRICES, RUNS, FORECASTS)

_REJECTED_FILE = {
    "file_id": "bigint",
    "ticker": "string",
    "reason": "string",
    "csv_text": "string",
}
REJECTED_PRICE_FILES = Table("rejected_price_files", _REJECTED_FILE, ("file_id",))
REJECTED_FORECAST_FILES = Table("rejected_forecast_files", _REJECTED_FILE, ("file_id",))
REJECTED_BATCHES = Table(
    "rejected_batches", {**PRICES_STAGING.columns, "reason": "string"}, ("batch_id",)
)
# Maps each forecast file to its run. Rows survive run deletion, so no file is registered twice.
LOADED_FILES = Table(
    "loaded_forecast_files",
    {"file_id": "bigint", "run_id": "bigint", "n_forecasts": "bigint"},
    ("file_id",),
)
# The equivalent for multi-ticker loads: maps each forecast version (`edition`) to its run.
LOADED_VERSIONS = Table(
    "loaded_editions",
    {
        "ticker": "string",
        "edition": "bigint",
        "run_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "n_forecasts": "bigint",
    },
    ("ticker", "edition"),
)


def create_store(
    prices: DataFrame, runs: DataFrame, forecasts: DataFrame, location: str
) -> Store:
    """Create any missing price, run and forecast tables from the given DataFrames.

    Each table is created atomically, so rerunning after an interruption completes the store.
    Raises ValueError if an input's columns or types do not match the declared schema.
    """
    inputs = dict(zip(CORE_TABLES, (prices, runs, forecasts)))
    for table, df in inputs.items():
        if sorted(df.dtypes) != sorted(table.columns.items()):
            raise ValueError(
                f"{table.name} needs the columns {table.schema}, not {df.dtypes}."
            )
    store = Store(prices.sparkSession, location)
    if changes := [
        append(table, df) for table, df in inputs.items() if not store.has(table)
    ]:
        store.commit(*changes)
    return store


def export_tables(spark: SparkSession, location: str, data_dir: str) -> None:
    """Export the current rows of each store table to a new plain Parquet table in `data_dir`."""
    store = Store(spark, location)
    for table in store.tables():
        store.read(table).write.parquet(table.path(data_dir))


def get_latest_delivered_prices(checked_files: DataFrame) -> DataFrame:
    """Parse prices from accepted files and deduplicate them, keeping the highest `file_id`."""
    prices = deliveries.parse_rows_by_position(checked_files, deliveries.PRICE_LAYOUT)
    return corrections.deduplicate_by_delivery(prices, "file_id")


def load_prices(files: DataFrame, location: str) -> DataFrame:
    """Upsert valid price files, quarantine invalid ones and return the price table.

    All files in a call are committed atomically. Reloading the same files is a no-op.
    """
    store = Store(files.sparkSession, location)
    with cached(deliveries.check_price_files(files), at_once=False) as checked_files:
        deliveries.require_distinct_ids(checked_files)
        store.commit(
            upsert(PRICES, get_latest_delivered_prices(checked_files)),
            upsert(
                REJECTED_PRICE_FILES, deliveries.filter_rejected_files(checked_files)
            ),
        )
    return store.read(PRICES)


def load_price_folder(spark: SparkSession, path: str, location: str) -> DataFrame:
    """Upsert CSV prices with a `ticker` column, as written by `ingest_prices`; return the table.

    Any invalid line raises RefusedInput and nothing is loaded. Tickers that exceed the store's
    length limit are recorded in its `left_out_tickers` table.
    """
    store = Store(spark, location)
    with read_checked(spark, path, deliveries.PRICE_LAYOUT) as prices:
        skipped_upsert = upsert(SKIPPED_TICKERS, bars.find_overlong_tickers(prices))
        store.commit(upsert(PRICES, prices.filter(~ticker_too_long())), skipped_upsert)
    return store.read(PRICES)


@contextmanager
def judged_batches(staged: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the price rows of valid batches, and all rows of rejected batches with the reason."""
    with cached(
        corrections.find_rejected_batches(staged), at_once=False
    ) as rejection_reasons:
        rejected = broadcast_if_small(rejection_reasons)
        yield corrections.get_accepted_rows(staged, rejected), staged.join(
            rejected, "batch_id"
        )


def upsert_prices(staged: DataFrame, location: str) -> DataFrame:
    """Merge valid correction batches, quarantine invalid ones and return the price table."""
    store = Store(staged.sparkSession, location)
    with judged_batches(staged) as (accepted, rejected):
        corrected = corrections.deduplicate_by_delivery(accepted, "batch_id")
        store.commit(upsert(PRICES, corrected), upsert(REJECTED_BATCHES, rejected))
    return store.read(PRICES)


def log_price_revisions(staged: DataFrame, location: str) -> DataFrame:
    """Record the changes in staged batches to `price_revisions` before they are merged.

    Rows already applied by an earlier merge are not logged again.
    """
    store = Store(staged.sparkSession, location)
    stored_prices = store.read(PRICES, within=staged.select(*PRICES.key))
    with judged_batches(staged) as (accepted, _):
        pending = corrections.filter_newer_than_stored(
            accepted, stored_prices, "batch_id"
        )
        revisions = corrections.price_revisions(stored_prices, pending)
        log_table = Table(
            "price_revisions", dict(revisions.dtypes), ("ticker", "date", "batch_id")
        )
        store.commit(upsert(log_table, revisions))
    return store.last_written(log_table)


def assign_run_ids(
    store: Store, candidates: DataFrame, order: str
) -> AbstractContextManager:
    """Assign new run IDs, ascending by the `order` column and stable within the `with` block.

    IDs start above the store's high-water mark, which covers orphaned forecasts and deleted runs.
    """
    max_run_id = store.highest(FORECASTS, at_least=store.highest(RUNS))
    return frozen(registry.assign_run_ids(candidates, order, max_run_id))


class NewRuns(NamedTuple):
    """Runs ready to be stored, their forecasts, and the load metadata to commit with them."""

    runs: DataFrame
    forecasts: DataFrame
    records: list[Change]


@contextmanager
def new_runs_from_files(store: Store, files: DataFrame) -> Iterator[NewRuns]:
    """Yield new runs for valid forecast files not yet loaded. Commit inside the `with` block."""
    already_loaded = store.read(LOADED_FILES, within=files.select("file_id"))
    new_files = files.join(already_loaded, "file_id", "left_anti")
    with cached(
        deliveries.check_forecast_files(new_files), at_once=False
    ) as checked_files:
        deliveries.require_distinct_ids(checked_files)
        parsed_rows = deliveries.parse_rows_by_position(
            checked_files, deliveries.FORECAST_LAYOUT
        )
        run_cols = ["file_id", "ticker", *MODEL_SETTINGS, "start_date", "end_date"]
        n_forecasts = col("n_lines").alias("n_forecasts")
        candidates = deliveries.filter_accepted_files(checked_files).select(
            *run_cols, n_forecasts
        )
        with assign_run_ids(store, candidates, order="file_id") as runs_with_ids:
            file_runs = runs_with_ids.select(*LOADED_FILES.columns)
            yield NewRuns(
                runs=registry.as_new_runs(runs_with_ids),
                forecasts=parsed_rows.join(file_runs, "file_id").select(
                    *FORECASTS.columns
                ),
                records=[
                    append(LOADED_FILES, file_runs),
                    upsert(
                        REJECTED_FORECAST_FILES,
                        deliveries.filter_rejected_files(checked_files),
                    ),
                ],
            )


def load_forecasts(files: DataFrame, location: str) -> DataFrame:
    """Register a run for each valid forecast file and store its forecasts; quarantine the rest.

    Runs and forecasts are committed atomically. Returns `file_id`, `run_id` and `n_forecasts` for
    the given files, including any registered by an earlier call.
    """
    store = Store(files.sparkSession, location)
    with new_runs_from_files(store, files) as new:
        store.commit(
            append(RUNS, new.runs), append(FORECASTS, new.forecasts), *new.records
        )
    return store.read(LOADED_FILES, within=files.select("file_id"))


def get_runs_for_versions(store: Store, editions: DataFrame) -> DataFrame:
    """Return the `run_id`, date range and forecast count of each ticker whose version is loaded."""
    loaded = store.read(LOADED_VERSIONS, within=editions.select(*LOADED_VERSIONS.key))
    return loaded.drop("edition")


@contextmanager
def new_runs_per_ticker(
    store: Store, forecasts: DataFrame, editions: DataFrame
) -> Iterator[NewRuns]:
    """Yield new runs for ticker versions not yet loaded. Commit inside the `with` block."""
    new_versions = editions.join(
        get_runs_for_versions(store, editions), "ticker", "left_anti"
    )
    with assign_run_ids(store, new_versions, order="ticker") as runs_with_ids:
        yield NewRuns(
            runs=registry.as_new_runs(runs_with_ids),
            forecasts=forecasts.join(runs_with_ids, "ticker").select(
                *FORECASTS.columns
            ),
            records=[
                append(LOADED_VERSIONS, runs_with_ids.select(*LOADED_VERSIONS.columns))
            ],
        )


def load_forecast_folder(
    spark: SparkSession,
    path: str,
    location: str,
    window: int = TRAINING_WINDOW,
    refit_every: int = REFIT_EVERY,
) -> DataFrame:
    """Register one run per ticker from CSV forecasts, as written by `walk_forward_garch`.

    Invalid lines and overlong tickers are handled as in `load_price_folder`. Identical forecasts
    and settings never create a duplicate run. Returns each ticker's run, new or existing.
    """
    store = Store(spark, location)
    with read_checked(spark, path, deliveries.FORECAST_LAYOUT) as df:
        skipped_upsert = upsert(SKIPPED_TICKERS, bars.find_overlong_tickers(df))
        forecasts = df.filter(~ticker_too_long())
        versions = registry.fingerprint_forecasts(
            forecasts, window_size=window, refit_every=refit_every
        )
        with new_runs_per_ticker(store, forecasts, versions) as new:
            appends = append(RUNS, new.runs), append(FORECASTS, new.forecasts)
            store.commit(*appends, *new.records, skipped_upsert)
        return get_runs_for_versions(store, versions)
