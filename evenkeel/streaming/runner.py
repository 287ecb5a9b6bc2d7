"""Runner for `foreachBatch` queries that commit to a store once per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from evenkeel.execution import session_default
from evenkeel.sources.store import Store
from evenkeel.sources.tables import Table

# Use RocksDB because Spark's default on-heap state store would not scale to millions of tickers.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_foreach_batch(
    stream_df: DataFrame,
    location: str,
    name: str,
    batch_fn: Callable[[Store, DataFrame, int], None],
    interval: str | None,
    lookup_tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Start a query that calls `batch_fn` with the store, each micro-batch and its batch ID.

    With a trigger `interval` such as "5 minutes", the query keeps running. Without one, it
    processes the available data and stops. Checkpoints are kept in the store. Spark replays the
    last micro-batch after a failure, so `batch_fn` must be idempotent. `lookup_tables` are read
    by key, so any that are still linked are bucketed before the query starts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_fn(Store(batch_df.sparkSession, location), batch_df, batch_id)

    Store(stream_df.sparkSession, location).adopt(*lookup_tables)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_default(
        stream_df.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
    ):
        return writer.option(
            "checkpointLocation", f"{location}/checkpoints/{name}"
        ).start()
