"""Daily data quality metrics for the provider feed: duplicates, late bars, blanks and bad keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from evenkeel.functions.finance import ticker_too_long
from evenkeel.functions.numeric import nullify_non_finite
from evenkeel.operators.bars import fetch_date, is_blank

QUALITY_FLAGS = ("late", "bad_key", "blank", "bad_close")


def count_bar_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the UTC fetch date, quality flags and row count (`n_rows`) for each `bar_id`."""
    flags = {
        "late": datediff("fetch_date", "date") > 1,
        "bad_key": col("ticker").isNull() | col("date").isNull() | ticker_too_long(),
        "blank": is_blank(),
        "bad_close": col("close").isNull() | (col("close") <= 0),
    }
    return (
        nullify_non_finite(deliveries)
        .withColumn("fetch_date", fetch_date())
        .withColumns(flags)
        .groupBy("fetch_date", "bar_id", *QUALITY_FLAGS)
        .agg(count("*").alias("n_rows"))
    )


def feed_health(delivery_counts: DataFrame) -> DataFrame:
    """Count rows, distinct bars and bars with each quality flag per fetch date.

    A bar may have several rows in `delivery_counts` if its duplicates were counted separately.
    """
    bars = delivery_counts.groupBy("fetch_date", "bar_id", *QUALITY_FLAGS).agg(
        F.sum("n_rows").alias("n_rows")
    )
    return bars.groupBy("fetch_date").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_bars"),
        *[count_if(flag).alias(f"n_{flag}") for flag in QUALITY_FLAGS],
    )
