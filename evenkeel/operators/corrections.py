"""Validate staged batches of price corrections and compute the resulting changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, max_by, struct, when

from evenkeel.functions.finance import ticker_too_long
from evenkeel.functions.numeric import nullify_non_finite
from evenkeel.functions.series import TICKER_DATE_KEY
from evenkeel.operators.hot_groups import with_previous
from evenkeel.sources.tables import PRICE_VALUES


def find_rejected_batches(staged: DataFrame) -> DataFrame:
    """Return the `batch_id` and `reason` for each batch that fails validation.

    A single invalid row rejects the whole batch, so that batches are never partially applied.
    """
    checks = {
        "missing_key": col("ticker").isNull() | col("date").isNull(),
        "bad_ticker": ticker_too_long(),
        "repeated_key": col("count") > 1,
    }
    reason = coalesce(
        *[when(bool_or(is_invalid), name) for name, is_invalid in checks.items()]
    )
    key_counts = staged.groupBy("batch_id", *TICKER_DATE_KEY).count()
    return (
        key_counts.groupBy("batch_id")
        .agg(reason.alias("reason"))
        .dropna(subset="reason")
    )


def get_accepted_rows(staged: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the staged price rows, excluding batches reported by `find_rejected_batches`."""
    accepted = staged.join(rejected, "batch_id", "left_anti")
    return accepted.select(*TICKER_DATE_KEY, *PRICE_VALUES, "batch_id")


def deduplicate_by_delivery(df: DataFrame, delivery_col: str) -> DataFrame:
    """Keep the price row with the highest delivery ID per ticker and date, preserving nulls."""
    latest_values = [max_by(name, delivery_col).alias(name) for name in PRICE_VALUES]
    return df.groupBy(*TICKER_DATE_KEY).agg(
        *latest_values, F.max(delivery_col).alias(delivery_col)
    )


def filter_newer_than_stored(
    df: DataFrame, stored: DataFrame, delivery_col: str
) -> DataFrame:
    """Keep rows whose delivery ID is higher than the one stored for their key, if there is one."""
    if delivery_col not in stored.columns:
        return df
    stored_ids = stored.select(
        *TICKER_DATE_KEY, col(delivery_col).alias("written_by")
    ).dropna()
    is_newer = col("written_by").isNull() | (col(delivery_col) > col("written_by"))
    return (
        df.join(stored_ids, TICKER_DATE_KEY, "left").filter(is_newer).drop("written_by")
    )


def price_revisions(prices: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return a change record for each accepted row that inserts a key or changes its values.

    Each row is compared with the same key in the closest earlier batch, falling back to the
    stored row.
    """
    versions = with_previous(
        nullify_non_finite(accepted), TICKER_DATE_KEY, "batch_id", *PRICE_VALUES
    )
    stored = nullify_non_finite(prices).select(
        *TICKER_DATE_KEY, struct(*PRICE_VALUES).alias("stored")
    )
    old = coalesce("previous", "stored")
    n_changed = sum(
        (~col(name).eqNullSafe(old[name])).cast("int") for name in PRICE_VALUES
    )
    revisions = versions.join(stored, TICKER_DATE_KEY, "left").select(
        *TICKER_DATE_KEY,
        "batch_id",
        when(old.isNull(), "insert").otherwise("update").alias("change_kind"),
        n_changed.alias("n_changed"),
        old["close"].alias("old_close"),
        col("close").alias("new_close"),
        old["log_return"].alias("old_log_return"),
        col("log_return").alias("new_log_return"),
    )
    return revisions.filter((col("change_kind") == "insert") | (col("n_changed") > 0))
