"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.kernels.blocks import run_indices, offsets
from evenkeel.llm.kernels.words import (
    hash_words,
    mix64,
    split_words,
    replace_punctuation,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    dozen hundred thousand million billion
""".split()
# Units of length, mass, volume, time, money and ratio. Matched only after a number, with an
# optional plural "s".
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches ft foot feet yard mile mph mg g kg gram kilogram ton tonne oz ounce lb pound
    ml l liter litre cup pint quart gallon sec second min minute h hour day week month year
    cent dollar euro yen usd eur percent degree
""".split()
# Words that often start a sentence or question, so capitalization does not mark them as names.
OPENING_WORDS = """
    a after an and are as at before but by calculate can did do does each every find for from given
    he her his how i if in is it its of on she so suppose that the their then there these they this
    to was we what when where which while who why with you
""".split()

_MIN_LITERALS = 2


class Templates(NamedTuple):
    """The flattened tokens of a batch of texts, and the token count of each text.

    A token's symbol is its word hash or its placeholder type. Its slot is a hash of the text that
    the placeholder replaced, or zero for a literal.
    """

    symbols: np.ndarray
    slots: np.ndarray
    counts: np.ndarray


def canonicalize(texts: pa.Array) -> Templates:
    """Drop case and punctuation; collapse each run of numbers, names or units to a placeholder."""
    separated = pc.replace_substring_regex(texts, r"([0-9])([A-Za-z])", r"\1 \2")
    words, counts = split_words(replace_punctuation(separated))
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    lowercased = pc.utf8_lower(vocab)
    types, hashes = (
        _classify_tokens(vocab, lowercased)[word_ids],
        hash_words(lowercased)[word_ids],
    )

    def get_previous_types() -> np.ndarray:
        previous = np.roll(types, 1)
        previous[offsets(counts)[:-1][counts > 0]] = LITERAL
        return previous

    types[(types == UNIT) & (get_previous_types() != NUMBER)] = LITERAL
    is_run_start = (types == LITERAL) | (types != get_previous_types())
    types, hashes = types[is_run_start], np.add.reduceat(
        hashes, np.flatnonzero(is_run_start)
    )
    is_literal = types == LITERAL
    counts = np.diff(offsets(is_run_start)[offsets(counts)])
    return Templates(
        np.where(is_literal, hashes, types), np.where(is_literal, 0, hashes), counts
    )


def item_windows(block: pa.RecordBatch, window: int, min_tokens: int) -> dict:
    """Return benchmark item windows with enough literal words. A short item is a single window."""
    templates = canonicalize(block["text"])
    widths = np.minimum(templates.counts, window)
    row_idx, offset = run_indices(
        np.where(widths >= min_tokens, templates.counts - widths + 1, 0)
    )
    starts = offsets(templates.counts)[row_idx] + offset
    widths = widths[row_idx]
    hashes = np.zeros(len(starts), np.uint64)
    for width, all_hashes in _window_hashes(templates.symbols, window):
        hashes[widths == width] = all_hashes[starts[widths == width]]
    literal_cumsum = offsets(templates.slots == 0)
    valid = literal_cumsum[starts + widths] - literal_cumsum[starts] >= _MIN_LITERALS
    return _build_window_rows(
        block, templates, starts[valid], widths[valid], hashes[valid]
    )


def suspect_windows(block: pa.RecordBatch, widths: list[int], sieve: bytes) -> dict:
    """Return the document windows, at any offset, whose hash has its bit set in bitmap `sieve`."""
    templates = canonicalize(block["text"])
    bitmap = np.frombuffer(sieve, np.uint8)
    ends, matches = offsets(templates.counts)[1:], []
    for width, hashes in _window_hashes(templates.symbols, max(widths)):
        if width in widths:
            bit_idx = hashes.view(np.int64) & (8 * len(bitmap) - 1)
            starts = np.flatnonzero(
                bitmap[bit_idx >> 3] >> (bit_idx & 7).astype(np.uint8) & 1
            )
            starts = starts[
                starts + width <= ends[np.searchsorted(ends, starts, side="right")]
            ]
            matches.append((starts, np.full(len(starts), width), hashes[starts]))
    return _build_window_rows(block, templates, *map(np.concatenate, zip(*matches)))


def _classify_tokens(vocab: pa.Array, lowercased: pa.Array) -> np.ndarray:
    def is_in(words: list[str]) -> pa.Array:
        return pc.is_in(lowercased, pa.array(words, lowercased.type))

    masks = {
        NUMBER: pc.or_(pc.utf8_is_numeric(vocab), is_in(NUMBER_WORDS)),
        UNIT: is_in([unit + suffix for unit in UNIT_WORDS for suffix in ("", "s")]),
        NAME: pc.and_not(pc.utf8_is_title(vocab), is_in(OPENING_WORDS)),
    }
    return np.select(
        list(map(np.asarray, masks.values())), list(masks), LITERAL
    ).astype(np.uint8)


def _window_hashes(
    symbols: np.ndarray, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width from 1 to `max_width` with the hashes of all its sliding windows."""
    hashes = np.zeros(len(symbols) + 1, np.uint64)
    for width in range(1, max_width + 1):
        hashes = mix64(hashes[:-1] + symbols[width - 1 :])
        yield width, hashes


def _build_window_rows(
    block: pa.RecordBatch,
    templates: Templates,
    starts: np.ndarray,
    widths: np.ndarray,
    hashes: np.ndarray,
) -> dict:
    bounds = offsets(templates.counts)
    row_idx = np.searchsorted(bounds, starts, side="right") - 1
    window_idx, offset = run_indices(widths)
    slots = templates.slots[starts[window_idx] + offset].view(np.int64)
    return {
        "key": block["key"].take(row_idx),
        "code": hashes.view(np.int64),
        "start": starts - bounds[row_idx],
        "n_tokens": templates.counts[row_idx],
        "slots": pa.ListArray.from_arrays(offsets(widths), slots),
    }
