"""Jobs that add realized volatility to prices and write volatility reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit

from evenkeel.defaults import BASELINE_WINDOW
from evenkeel.execution import cached, run_concurrently
from evenkeel.operators.volatility import realized_volatility, volatility_report
from evenkeel.sources import deliveries
from evenkeel.sources.csv_files import write_csv, write_csv_per_header

_FILE_KEY = ["file_id", "ticker"]


def baseline_from_prices(
    prices: DataFrame,
    output_dir: str,
    window: int = BASELINE_WINDOW,
    as_forecast: bool = False,
) -> None:
    """Compute realized volatility and overwrite `baseline_vol` and `volatility_report` in `output_dir`."""
    with cached(
        realized_volatility(prices, window, as_forecast=as_forecast)
    ) as realized_df:
        run_concurrently(
            prices.sparkSession,
            lambda: write_csv(realized_df, f"{output_dir}/baseline_vol"),
            lambda: write_csv(
                volatility_report(realized_df), f"{output_dir}/volatility_report"
            ),
        )


def baseline_from_files(
    files: DataFrame,
    output_dir: str,
    window: int = BASELINE_WINDOW,
    as_forecast: bool = False,
) -> DataFrame:
    """Add realized volatility to delivered files in line order, resolving columns by header name.

    Overwrites three directories under `output_dir`: `baseline_vol` (all input columns plus
    `realized_vol`, one subdirectory per set of columns), `volatility_report` (per file) and
    `rejected_files` (with rejection reasons). Returns the rows written, i.e. those with a full window.

    Each file arrives as a single row, so its window partition is bounded by the size of that row.
    """
    spark = files.sparkSession
    with cached(deliveries.check_return_files(files)) as checked_files:
        parsed_df = deliveries.parse_rows_by_name(
            checked_files, reserved=["realized_vol"]
        )
        realized_df = realized_volatility(
            parsed_df,
            window,
            as_forecast=as_forecast,
            series=_FILE_KEY,
            order="line_no",
        )
        report = volatility_report(realized_df, _FILE_KEY, "line_no")
        rejected_files = deliveries.filter_rejected_files(checked_files).select(
            *_FILE_KEY, "reason"
        )
        output_df = _with_file_header(realized_df)
        run_concurrently(
            spark,
            lambda: write_csv_per_header(
                output_df, f"{output_dir}/baseline_vol", ["file_id"], "line_no"
            ),
            lambda: write_csv(report, f"{output_dir}/volatility_report"),
            lambda: write_csv(rejected_files, f"{output_dir}/rejected_files"),
        )
    return realized_df


def _with_file_header(df: DataFrame) -> DataFrame:
    base_columns = df.drop("other_names", "other_values", "realized_vol").columns

    def to_string_array(*names: str) -> Column:
        return array(*[col(name).cast("string") for name in names])

    header = concat(lit(base_columns), "other_names", lit(["realized_vol"]))
    values = concat(
        to_string_array(*base_columns), "other_values", to_string_array("realized_vol")
    )
    return df.withColumns({"header": header, "values": values})
