"""Streaming ingestion of price and forecast files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from evenkeel.defaults import TARGET_VOL, WEIGHT_CLIP
from evenkeel.execution import cached
from evenkeel.jobs.end_to_end import store_scored_runs
from evenkeel.jobs.loading import (
    REJECTED_PRICE_FILES,
    get_latest_delivered_prices,
    new_runs_from_files,
)
from evenkeel.operators.corrections import filter_newer_than_stored
from evenkeel.sources import deliveries
from evenkeel.sources.store import Store, upsert
from evenkeel.sources.tables import PRICES, RUNS, Table
from evenkeel.streaming.runner import start_foreach_batch

# The price table, plus the ID of the file that last wrote each row.
SOURCED_PRICES = Table(PRICES.name, {**PRICES.columns, "file_id": "bigint"}, PRICES.key)


def stream_price_files(
    files: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming price files into the price table and quarantine invalid files.

    Each row stores its `file_id`, so a late file never overwrites rows from one with a higher ID.
    """
    return start_foreach_batch(
        files, location, "price_files", _merge_price_files, interval, [PRICES]
    )


def _merge_price_files(store: Store, files: DataFrame, _: int) -> None:
    with cached(deliveries.check_price_files(files)) as checked_files:
        stored_prices = store.read(PRICES, within=checked_files.select("ticker"))
        store.commit(
            upsert(
                SOURCED_PRICES,
                filter_newer_than_stored(
                    get_latest_delivered_prices(checked_files), stored_prices, "file_id"
                ),
            ),
            upsert(
                REJECTED_PRICE_FILES, deliveries.filter_rejected_files(checked_files)
            ),
        )


def stream_forecast_files(
    files: DataFrame,
    location: str,
    target_vol: float = TARGET_VOL,
    weight_clip: float = WEIGHT_CLIP,
    interval: str | None = None,
) -> StreamingQuery:
    """Register one run per incoming forecast file, then size and score it against stored prices."""

    def register_runs(store: Store, batch_df: DataFrame, _: int) -> None:
        with new_runs_from_files(store, batch_df) as new_runs:
            store_scored_runs(store, new_runs, target_vol, weight_clip)

    return start_foreach_batch(
        files, location, "forecast_files", register_runs, interval, [RUNS, PRICES]
    )
