"""Byte-level BPE encoding and decoding using a merge rank file. Neither requires a shuffle."""

import base64
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from evenkeel.checks import require_columns
from evenkeel.llm.columns import apply_kernel, text_or_empty
from evenkeel.llm.kernels import digests
from evenkeel.llm.kernels.merges import (
    Vocabulary,
    decode_ids,
    encode_and_decode,
    encode_texts,
)

# Pre-tokenization pattern for the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a `.tiktoken` file on the driver. Each line holds a base64 token and its rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} must have a token for every single byte.")
    return Vocabulary(ranks)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize `text` into a `token_ids` column, encoding each match of `pattern` separately.

    The pattern must have no capture groups. A match found in the vocabulary becomes one token.
    Otherwise the lowest-ranked pair is merged first, with ties going to the leftmost. A segment
    tree finds that pair, so a match of n bytes costs O(n log n) at any length.

    There are no special tokens. Null and empty texts yield no ids. All rows, including duplicates,
    and all other columns are preserved; empty input is allowed. An existing `token_ids` column is
    overwritten.
    """
    require_columns(documents, "text")
    kernel = partial(encode_texts, vocabulary=vocabulary, pattern=pattern)
    return documents.withColumn(
        "token_ids", apply_kernel(kernel, text_or_empty(), "array<int>")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    The result is null if the array is null or contains a null or unknown id. All rows and other
    columns are preserved. An existing `decoded` column is overwritten.
    """
    require_columns(encoded, "token_ids")
    kernel = partial(decode_ids, tokens=vocabulary.tokens)
    return encoded.withColumn(
        "decoded", apply_kernel(kernel, col("token_ids"), "binary")
    )


def round_trip(vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> Column:
    """Return `encode` and `decode` outputs as a struct, using one Python worker instead of two."""
    kernel = partial(encode_and_decode, vocabulary=vocabulary, pattern=pattern)
    return apply_kernel(kernel, text_or_empty(), "token_ids array<int>, decoded binary")


def checksums(round_trip_result: Column) -> Column:
    """Compute `n_tokens` and the hex `ids_sha256` and `decoded_sha256` of a `round_trip` result."""
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return apply_kernel(digests.checksums, round_trip_result, schema)
