"""Measure the look-ahead bias that late-arriving and corrected bars introduce into a backtest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, datediff, greatest, lag, lit, max_by, struct

from evenkeel.checks import require_at_least
from evenkeel.defaults import BASELINE_WINDOW
from evenkeel.functions.finance import annualize
from evenkeel.functions.numeric import finite, nullify_non_finite
from evenkeel.functions.series import TICKER_DATE_KEY, collect_sorted_by_date
from evenkeel.kernels.arrow import make_batch_mapper
from evenkeel.kernels.hindsight import known_and_final
from evenkeel.operators.bars import fetch_date, is_blank


def hindsight_audit(deliveries: DataFrame, window: int = BASELINE_WINDOW) -> DataFrame:
    """Compute point-in-time and restated realized volatility per ticker and date.

    `known_vol` uses the data fetched by the end of that UTC day; `final_vol` uses the latest
    versions. Each bar is deduplicated to one version per fetch date and unchanged versions are
    dropped, so a ticker's history is bounded by the date range however often it is fetched.
    """
    require_at_least(2, window=window)
    delay = greatest(datediff(fetch_date(), "date"), lit(0)).alias("delay")
    content = struct(is_blank().alias("blank"), "close")
    daily_versions = (
        nullify_non_finite(deliveries.dropna(subset=TICKER_DATE_KEY))
        .groupBy(*TICKER_DATE_KEY, delay)
        .agg(max_by(content, struct("fetched_at", "bar_id")).alias("content"))
    )
    version = struct("date", "content")
    ticker_window = Window.partitionBy("ticker")
    is_unchanged = version.eqNullSafe(
        lag(version).over(ticker_window.orderBy("date", "delay"))
    )
    histories = (
        daily_versions.select(
            *TICKER_DATE_KEY, "delay", "content.*", is_unchanged.alias("repeats")
        )
        .filter(~col("repeats"))
        .groupBy("ticker")
        .agg(collect_sorted_by_date("delay", "blank", "close").alias("versions"))
    )
    schema = "ticker string, date date, known_vol double, final_vol double"
    daily_vols = histories.mapInArrow(
        make_batch_mapper(known_and_final, window=window), schema
    )
    return daily_vols.withColumns(
        {name: annualize(finite(name)) for name in ("known_vol", "final_vol")}
    )
