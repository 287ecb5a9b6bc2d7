"""Rolling window aggregates whose cost grows only slowly with the window size.

Spark recomputes a sliding frame for every row, which costs O(window size) per row, and
differences of running sums lose precision after one large value. Instead, each window is merged
from a few shorter segments fetched with `lag`: 252 rows are 4 x 63, 63 are 3 x 21, and so on down
to single rows. All steps share one shuffle and one sort.
"""

import itertools
import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, greatest, lag, least, lit

NamedColumns = dict[str, Column]

_MAX_SINGLE_ROWS = 7


class RollingAggregate(NamedTuple):
    """A mergeable aggregate over `column` that produces the statistics named in `figures`.

    `of_value` initializes it from one value. `of_stretches` merges adjacent segments, given their
    statistics and lengths.
    """

    column: str
    figures: tuple[str, ...]
    of_value: Callable[[Column], NamedColumns]
    of_stretches: Callable[[list[NamedColumns], list[int]], NamedColumns]


def moments(column: str) -> RollingAggregate:
    """Build an aggregate for `mean` and `scatter`, the sum of squared deviations from the mean.

    Both are null if any value is null. A constant window has a `scatter` of exactly 0.
    """

    def merge(segments: list[NamedColumns], lengths: list[int]) -> NamedColumns:
        base_mean = segments[0]["mean"]
        offsets = [
            (s["mean"] - base_mean, length)
            for s, length in zip(segments[1:], lengths[1:])
        ]
        shift = _sum_columns([offset * length for offset, length in offsets]) / sum(
            lengths
        )
        ss_between = _sum_columns(
            [offset * offset * length for offset, length in offsets]
        )
        ss_within = [segment["scatter"] for segment in segments if "scatter" in segment]
        sum_sq_dev = _sum_columns(
            [ss_between - shift * shift * sum(lengths), *ss_within]
        )
        return {"mean": base_mean + shift, "scatter": sum_sq_dev}

    return RollingAggregate(
        column, ("mean", "scatter"), lambda value: {"mean": value}, merge
    )


def totals(column: str) -> RollingAggregate:
    """Build an aggregate for the rolling sum `total`, which is null if any value is null."""
    return RollingAggregate(
        column,
        ("total",),
        lambda value: {"total": value},
        lambda segments, _: {
            "total": _sum_columns([segment["total"] for segment in segments])
        },
    )


def falls(column: str) -> RollingAggregate:
    """Build an aggregate for `high`, `low` and `fall`, the maximum drawdown (zero or negative)."""

    def merge(segments: list[NamedColumns], _: list[int]) -> NamedColumns:
        high = segments[0]["high"]
        drawdowns = [s["fall"] for s in segments if "fall" in s]
        for segment in segments[1:]:
            drawdowns.append(segment["low"] - high)
            high = greatest(high, segment["high"])
        low = least(*[segment["low"] for segment in segments])
        return {"high": high, "low": low, "fall": least(lit(0.0), *drawdowns)}

    return RollingAggregate(
        column,
        ("high", "low", "fall"),
        lambda value: {"high": value, "low": value},
        merge,
    )


def with_rolling(
    df: DataFrame,
    window_spec: WindowSpec,
    window_sizes: Sequence[int],
    *aggregates: RollingAggregate,
) -> DataFrame:
    """Add `<statistic>_<size>` for each aggregate and trailing window ending at the current row.

    Window sizes must be at least 2. Values before the start of a series are treated as null.
    """
    output_cols = list(df.columns)
    for sizes in _plan_stages(window_sizes):
        lag_cols, stat_cols = {}, {}
        for size, aggregate in itertools.product(sizes, aggregates):
            lags, stats = _merge_segments(aggregate, size, window_spec)
            lag_cols |= lags
            stat_cols |= stats
            output_cols += list(stats) if size in window_sizes else []
        df = df.withColumns(lag_cols).withColumns(stat_cols)
    return df.drop(*[name for name in df.columns if name not in output_cols])


def _merge_segments(
    aggregate: RollingAggregate, size: int, window_spec: WindowSpec
) -> tuple[NamedColumns, NamedColumns]:
    """Return the lag columns for a window's segments, and the statistics merged from them."""
    lags = {}

    def register_lag(name: str, offset: int) -> Column:
        if not offset:
            return col(name)
        lags[f"{name}_back_{offset}"] = lag(name, offset).over(window_spec)
        return col(f"{name}_back_{offset}")

    def get_segment(length: int, offset: int) -> NamedColumns:
        if length == 1:
            return aggregate.of_value(register_lag(aggregate.column, offset))
        return {
            name: register_lag(f"{name}_{length}", offset) for name in aggregate.figures
        }

    lengths = _split_window(size)
    segments = [
        get_segment(length, sum(lengths[i + 1 :])) for i, length in enumerate(lengths)
    ]
    stats = aggregate.of_stretches(segments, lengths)
    return lags, {f"{name}_{size}": value for name, value in stats.items()}


def _sum_columns(terms: list[Column]) -> Column:
    return reduce(operator.add, terms)


def _split_window(size: int) -> list[int]:
    """Return the lengths of the segments that make up a window, earliest first."""
    if size <= _MAX_SINGLE_ROWS:
        return [1] * size
    n_segments = min((4, 3, 2), key=lambda n: size % n)
    return [1] * (size % n_segments) + [size // n_segments] * n_segments


def _plan_stages(window_sizes: Sequence[int]) -> list[list[int]]:
    """Group all required window sizes into stages, each of which depends on the previous one."""
    stages: dict[int, set[int]] = {}
    for size in window_sizes:
        chain = [size]
        while (segment_size := _split_window(chain[0])[-1]) > 1:
            chain.insert(0, segment_size)
        for stage, required_size in enumerate(chain):
            stages.setdefault(stage, set()).add(required_size)
    return [sorted(sizes) for sizes in stages.values()]
