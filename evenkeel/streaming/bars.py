"""Streaming jobs that process the provider's bar feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    last,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from evenkeel.defaults import BASELINE_WINDOW
from evenkeel.execution import broadcast_if_small, cached
from evenkeel.functions.finance import is_extreme, log_return, volatility
from evenkeel.functions.numeric import nullify_non_finite
from evenkeel.functions.series import (
    TICKER_KEY,
    TICKER_DATE_KEY,
    preceding_window,
    window_by_date_desc,
)
from evenkeel.operators.bars import is_blank
from evenkeel.operators.feed_health import (
    QUALITY_FLAGS,
    feed_health,
    count_bar_deliveries,
)
from evenkeel.sources.store import Store, upsert
from evenkeel.sources.tables import Table
from evenkeel.streaming.runner import start_foreach_batch

LIVE_RETURNS = Table(
    "live_returns",
    {
        "ticker": "string",
        "date": "date",
        "close": "double",
        "log_return": "double",
        "is_extreme": "boolean",
    },
    ("ticker", "date"),
)
LIVE_VOLATILITY = Table(
    "live_volatility",
    {"ticker": "string", "as_of": "date", "realized_vol": "double"},
    ("ticker",),
)
FEED_HEALTH = Table(
    "feed_health",
    {"fetch_date": "date"}
    | {f"n_{metric}": "bigint" for metric in ("rows", "bars", *QUALITY_FLAGS)},
    ("fetch_date",),
)
_BAR_COUNTS = Table(
    "feed_health_bars",
    {
        "fetch_date": "date",
        "micro_batch": "bigint",
        "bar_id": "bigint",
        "n_rows": "bigint",
    }
    | dict.fromkeys(QUALITY_FLAGS, "boolean"),
    ("fetch_date", "micro_batch"),
)

# Columns stored for each bar's latest version. Withdrawals are kept as tombstones so that they
# take precedence over older versions that arrive late.
_VERSION_COLUMNS = {
    "fetched_at": "timestamp",
    "bar_id": "bigint",
    "withdrawn": "boolean",
    "close": "double",
}


def _bar_history_table(output_table: Table) -> Table:
    columns = {
        "ticker": "string",
        "date": "date",
        **_VERSION_COLUMNS,
        "log_return": "double",
    }
    return Table(f"{output_table.name}_bars", columns, ("ticker", "date"))


def _merge_bar_history(
    store: Store, history_table: Table, batch_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge a micro-batch with its tickers' history and return (unaffected, recomputed) bars.

    Bars before a ticker's earliest date in the batch are returned as stored. The rest are
    deduplicated to their latest version, with a recomputed log return and a `changed` flag set if
    either differs from the stored row. Of the unaffected bars, only the last non-withdrawn one is
    shuffled, so the cost of a daily batch is roughly proportional to one day of data.
    """
    valid_bars = nullify_non_finite(batch_df.dropna(subset=TICKER_DATE_KEY))
    start_dates = valid_bars.groupBy("ticker").agg(F.min("date").alias("since"))
    if store.has(history_table):
        start_dates = broadcast_if_small(start_dates)
    stored_bars = store.read(history_table, within=valid_bars.select("ticker")).join(
        start_dates, "ticker"
    )
    unaffected_bars = stored_bars.filter(col("date") < col("since"))
    recompute_date = when(col("date") >= col("since"), col("date")).alias("open_date")
    stored_versions = (
        stored_bars.filter(recompute_date.isNotNull() | ~col("withdrawn"))
        .groupBy("ticker", "since", recompute_date)
        .agg(
            *[
                max_by(name, "date").alias(name)
                for name in ("date", *_VERSION_COLUMNS, "log_return")
            ]
        )
    )
    new_versions = valid_bars.withColumn("withdrawn", is_blank()).select(
        *TICKER_DATE_KEY, *_VERSION_COLUMNS
    )
    all_versions = new_versions.unionByName(stored_versions, allowMissingColumns=True)
    bar = col("bar")
    latest_bars = all_versions.groupBy(*TICKER_DATE_KEY).agg(
        F.max(struct(*_VERSION_COLUMNS)).alias("bar"),
        F.max(when(col("since").isNotNull(), col("bar_id"))).alias("stored_id"),
        F.max("log_return").alias("stored_return"),
        F.max("since").alias("since"),
    )
    previous_bar = last(when(~bar.withdrawn, bar), ignorenulls=True).over(
        preceding_window(TICKER_KEY)
    )
    is_same_return = col("log_return").eqNullSafe(col("stored_return"))
    has_changed = ~(is_same_return & bar.bar_id.eqNullSafe(col("stored_id")))
    recomputed_bars = (
        latest_bars.withColumn("previous", previous_bar.close)
        .withColumn("log_return", log_return(bar.close, col("previous")))
        .filter(col("since").isNull() | (col("date") >= col("since")))
        .select(*TICKER_DATE_KEY, "bar.*", "log_return", has_changed.alias("changed"))
    )
    return unaffected_bars, recomputed_bars


def _get_latest_rows(df: DataFrame, n: int) -> DataFrame:
    """Return each ticker's latest `n` rows by date. Spark drops the rest before the shuffle."""
    ranked_df = df.withColumn("age", row_number().over(window_by_date_desc(TICKER_KEY)))
    return ranked_df.filter(col("age") <= n).drop("age")


def stream_log_returns(
    bars: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `live_returns` with each bar's log return and extreme-return flag.

    A late, corrected or withdrawn bar also updates or deletes the next bar's return. Only changed
    rows are written.
    """
    history_table = _bar_history_table(LIVE_RETURNS)

    def upsert_returns(store: Store, batch_df: DataFrame, _: int) -> None:
        _, recomputed_bars = _merge_bar_history(store, history_table, batch_df)
        with cached(recomputed_bars.filter("changed")) as changed_bars:
            flagged_bars = changed_bars.withColumn(
                "is_extreme", is_extreme("log_return")
            )
            is_null_return = col("log_return").isNull()
            store.commit(
                upsert(history_table, changed_bars.select(*history_table.columns)),
                upsert(
                    LIVE_RETURNS,
                    flagged_bars.select(*LIVE_RETURNS.columns),
                    delete_if=is_null_return,
                ),
            )

    return start_foreach_batch(
        bars, location, LIVE_RETURNS.name, upsert_returns, interval
    )


def stream_realized_volatility(
    bars: DataFrame,
    location: str,
    window: int = BASELINE_WINDOW,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `live_volatility` with the volatility of each ticker's last `window` returns.

    A ticker's row is deleted if withdrawals leave it with fewer than `window` returns.
    """
    history_table = _bar_history_table(LIVE_VOLATILITY)

    def upsert_volatility(store: Store, batch_df: DataFrame, _: int) -> None:
        unaffected_bars, recomputed_bars = _merge_bar_history(
            store, history_table, batch_df
        )
        with cached(recomputed_bars):
            lookback_bars = _get_latest_rows(
                unaffected_bars.dropna(subset="log_return"), window
            )
            returns = recomputed_bars.unionByName(
                lookback_bars, allowMissingColumns=True
            )
            recency_rank = count("log_return").over(window_by_date_desc(TICKER_KEY))
            recent_returns = returns.withColumn(
                "recent", when(recency_rank <= window, col("log_return"))
            )
            latest_volatility = recent_returns.groupBy("ticker").agg(
                F.max(when(col("recent").isNotNull(), col("date"))).alias("as_of"),
                when(count("recent") == window, volatility("recent")).alias(
                    "realized_vol"
                ),
            )
            store.commit(
                upsert(
                    history_table,
                    recomputed_bars.filter("changed").select(*history_table.columns),
                ),
                upsert(
                    LIVE_VOLATILITY,
                    latest_volatility,
                    delete_if=col("realized_vol").isNull(),
                ),
            )

    return start_foreach_batch(
        bars, location, LIVE_VOLATILITY.name, upsert_volatility, interval
    )


def stream_feed_health(
    bars: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `feed_health` with row, bar and quality flag counts per UTC fetch date."""

    def upsert_feed_health(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        delivery_counts = count_bar_deliveries(batch_df).withColumn(
            "micro_batch", lit(batch_id).cast("bigint")
        )
        with cached(delivery_counts) as batch_counts:
            stored_counts = store.read(
                _BAR_COUNTS, within=batch_counts.select("fetch_date")
            )
            daily_counts = feed_health(
                stored_counts.filter(col("micro_batch") != batch_id).unionByName(
                    batch_counts
                )
            )
            store.commit(
                upsert(_BAR_COUNTS, batch_counts), upsert(FEED_HEALTH, daily_counts)
            )

    return start_foreach_batch(
        bars, location, FEED_HEALTH.name, upsert_feed_health, interval
    )
