"""Split a block of texts into words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from evenkeel.llm.kernels.blocks import flatten_bytes, offsets, sizes

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning the flattened words and each text's word count."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = sizes(words) > 0
    return words.filter(non_empty), np.diff(
        offsets(non_empty)[offsets(sizes(word_lists))]
    )


def replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace every character except letters, digits and combining marks with a space."""
    data, bounds = flatten_bytes(
        pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    )
    cleaned = data.tobytes().translate(_PUNCTUATION_TO_SPACE)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(bounds), pa.py_buffer(cleaned)
    )


def join_words(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the words with a space after each, returning the bytes and word offsets."""
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    data, bounds = flatten_bytes(pc.binary_join_element_wise(words, empty, space))
    return data.tobytes(), bounds


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, for chaining hashes."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))
