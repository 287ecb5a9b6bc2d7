"""Peak task memory does not grow with the size of the input batch from Spark."""

import tracemalloc

import numpy as np
import pyarrow as pa

from evenkeel.kernels import arrow, fitting
from evenkeel.kernels.hindsight import known_and_final
from tests.support import simulate_garch_returns


def measure_peak_bytes(kernel, batch, **kernel_kwargs):
    tracemalloc.start()
    try:
        for _ in arrow.make_batch_mapper(kernel, **kernel_kwargs)(iter([batch])):
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_list_array(values, lengths):
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths]), values)


def make_daily_lists(count, n_days, **fields):
    dates = pa.array(np.tile(np.arange(n_days, dtype=np.int32), count), pa.date32())
    entries = pa.StructArray.from_arrays([dates, *fields.values()], ["date", *fields])
    return make_list_array(entries, [n_days] * count)


def make_ticker_batch(count, **columns):
    return pa.RecordBatch.from_pydict(
        {"ticker": [f"T{n}" for n in range(count)], **columns}
    )


def make_bar_versions_batch(count, n_days):
    rng = np.random.default_rng(1)
    size = count * n_days
    versions = make_daily_lists(
        count,
        n_days,
        delay=rng.integers(3, size=size),
        blank=rng.random(size) < 0.05,
        close=1 + rng.random(size),
    )
    return make_ticker_batch(count, versions=versions)


def test_hindsight_peak_memory_does_not_grow_with_ticker_count():
    small_peak, large_peak = (
        measure_peak_bytes(known_and_final, make_bar_versions_batch(n, 1000), window=2)
        for n in (500, 1500)
    )
    assert large_peak < 1.1 * small_peak


def test_sliced_batch_output_matches_unsliced_output(monkeypatch):
    batch = make_bar_versions_batch(7, 40)
    expected = pa.table(known_and_final(batch, window=5)).to_pandas()
    for limit, n_slices in [(39, 7), (80, 4), (280, 1)]:
        monkeypatch.setattr(arrow, "MAX_ELEMENTS", limit)
        output_batches = list(
            arrow.make_batch_mapper(known_and_final, window=5)(iter([batch[:0], batch]))
        )
        assert len(output_batches) == n_slices
        assert pa.Table.from_batches(output_batches).to_pandas().equals(expected)


def make_blocks_batch(count, refit_every, window=756, n_fits=256):
    n_days = window + n_fits * refit_every
    refit_mask = (np.arange(n_days) >= window) & (
        (np.arange(n_days) - window) % refit_every == 0
    )
    returns = np.tile(simulate_garch_returns(n_days, seed=2), count)
    return make_ticker_batch(
        count,
        window_size=[window] * count,
        **dict.fromkeys(fitting.PARAMETER_NAMES, pa.nulls(count, pa.float64())),
        days=make_daily_lists(
            count, n_days, log_return=returns, refit_day=np.tile(refit_mask, count)
        ),
    )


def test_weekly_fits_keep_one_copy_of_their_windows():
    peak = measure_peak_bytes(
        fitting.forecast_blocks,
        make_blocks_batch(40, 5),
        series=["ticker"],
        max_steps=0,
    )
    assert peak < 2.4 * (40 * 256 * 756 * 8)


def test_daily_fits_materialize_one_window_matrix_at_a_time():
    peak = measure_peak_bytes(
        fitting.forecast_blocks,
        make_blocks_batch(80, 1),
        series=["ticker"],
        max_steps=0,
    )
    assert peak < 2 * (arrow.MAX_CELLS * 8)


def test_pooled_fit_memory_is_bounded_with_skewed_history_lengths():
    lengths = [3000] + [20] * 5000
    points = np.array([[0.9, 0.1]])
    returns = make_list_array(simulate_garch_returns(sum(lengths), seed=3), lengths)
    batch = make_ticker_batch(len(lengths), returns=returns)
    assert (
        measure_peak_bytes(fitting.pooled_derivatives, batch, points=points)
        < 50_000_000
    )
    total_terms, long_terms, short_terms = (
        fitting.pooled_derivatives(rows, points)["terms"]
        for rows in (batch, batch[:1], batch[1:])
    )
    np.testing.assert_allclose(total_terms, np.add(long_terms, short_terms), rtol=1e-9)
