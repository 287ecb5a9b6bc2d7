"""Hashed byte trigram features for language identification."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.kernels.blocks import flatten_bytes

BUCKETS = 1 << 16

# Lowercases ASCII letters and maps all other ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 else b | 32 if chr(b).isalpha() else 32 for b in range(256)
)
_BLANK_TRIGRAM = int.from_bytes(b"   ")


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram hash buckets and each text's start offset. Bucket 0 means no trigram."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, bounds = flatten_bytes(
        pc.binary_join_element_wise(space, texts, space, empty)
    )
    normalized = data.tobytes().translate(_NORMALIZATION_TABLE) + bytes(3)
    grams = np.ndarray(len(data), "<u4", normalized, strides=1) & np.uint32(0xFFFFFF)
    buckets = np.maximum(grams * np.uint32(0x9E3779B1) >> 16, 1).astype(np.uint16)
    buckets[grams == _BLANK_TRIGRAM] = buckets[bounds[1:] - 1] = buckets[
        bounds[1:] - 2
    ] = 0
    return buckets, bounds[:-1]


def count_trigrams(block: pa.RecordBatch) -> dict:
    """Count trigrams by `lang` and hash bucket."""
    languages = block["lang"].unique()
    groups = (block["text"].filter(pc.equal(block["lang"], lang)) for lang in languages)
    counts = np.array(
        [np.bincount(trigrams(texts)[0], minlength=BUCKETS) for texts in groups]
    )
    counts[:, 0] = 0
    lang_idx, bucket = np.nonzero(counts)
    return {
        "lang": languages.take(lang_idx),
        "bucket": bucket,
        "n": counts[lang_idx, bucket],
    }


def log_likelihoods(texts: pa.Array, log_probabilities: np.ndarray) -> pa.Array:
    """Return each text's log likelihood per language, divided by sqrt(trigram count).

    Trigrams overlap and repeat, so treating them as independent would outweigh all other signals.
    """
    buckets, starts = trigrams(texts)
    damping = np.sqrt(
        np.maximum(np.add.reduceat(buckets > 0, starts, dtype=np.int64), 1)
    )
    scores = [
        np.add.reduceat(table.take(buckets), starts) / damping
        for table in log_probabilities
    ]
    bounds = np.arange(len(texts) + 1) * len(scores)
    return pa.ListArray.from_arrays(bounds, np.column_stack(scores).ravel())
