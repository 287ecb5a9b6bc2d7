"""Kernels must handle a batch in which every text is empty."""

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.llm.bpe import SPLIT_PATTERN
from evenkeel.llm.kernels import (
    blocks,
    byte_grams,
    compression,
    convnet,
    fingerprints,
    merges,
    ngrams,
    templates,
)


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_kernels_handle_batch_of_empty_texts(kind):
    texts = pa.array(["cut off", "", ""], kind)[1:]
    batch = pa.record_batch(
        {"text": texts, "key": [1, 2], "learn": [True] * 2, "lang": ["en"] * 2}
    )
    vocabulary = merges.Vocabulary({bytes([byte]): byte for byte in range(256)})
    network = convnet.Network.untrained(np.random.default_rng(0))
    assert fingerprints.simhashes(texts, 3).to_pylist() == [0, 0]
    assert compression.Dictionaries(b"toxic", b"", 8).gains(texts).tolist() == [0, 0]
    assert network.probabilities(texts).to_pylist() == [0.5, 0.5]
    assert merges.encode_texts(texts, vocabulary, SPLIT_PATTERN).to_pylist() == [[], []]
    assert ngrams.count_frequent(batch, 3)["uses"].to_pylist() == [2]
    assert not len(byte_grams.count_trigrams(batch)["n"])
    assert not len(templates.suspect_windows(batch, [8], b"\xff")["code"])


def test_block_slices_limit_size_without_splitting_rows():
    texts = pa.array(["ab", "", "cd", "a long one", "e", "f"])
    actual = [
        texts[row_slice].to_pylist() for row_slice in blocks.block_slices(texts, size=4)
    ]
    assert actual == [["ab", "", "cd"], ["a long one"], ["e", "f"]]
