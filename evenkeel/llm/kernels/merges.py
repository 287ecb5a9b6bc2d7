"""Byte-pair encoding (BPE) of a block of texts using segment trees.

Each piece's tree has one leaf per byte position, holding `rank * width + position` for the token
pair that starts there, so the root identifies the leftmost pair with the lowest rank. A merge
updates three leaves: those of the merged token, the removed token, and the preceding active token.
"""

from collections.abc import Iterable, Mapping
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from evenkeel.llm.kernels.blocks import (
    flatten_bytes,
    run_indices,
    offsets,
    sizes,
    to_struct_array,
)

# Sentinel for both an empty token position and the rank of a pair that cannot be merged.
_NO_RANK = (1 << 31) - 1
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_LEAVES_PER_BATCH = 1 << 16
_MIN_VECTORIZED_PIECES = 16


class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank, and the merge ranks of token pairs."""

    def __init__(self, ranks: Mapping[bytes, int]):
        rank_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(rank_to_token.get, range(max(rank_to_token) + 1)), pa.binary()
        )
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._ranks = np.array([*merges.values(), _NO_RANK])

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge ranks for arrays of token pairs."""
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]

    def pair_rank(self, left: int, right: int) -> int:
        """Look up the merge rank of a single token pair."""
        return self._merges.get(left << 32 | right, _NO_RANK)

    @cached_property
    def _merges(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, pattern: str) -> pa.Array:
    """Encode each text as token ids, running BPE once per distinct piece in the block."""
    splitter, texts = regex.compile(pattern), texts.to_pylist()
    pieces, counts = _dictionary_encode_pieces(map(splitter.findall, texts))
    if substitutions := _unicode_substitutions(pieces.dictionary):
        pieces, counts = _dictionary_encode_pieces(
            [
                text[slice(*match.span())]
                for match in splitter.finditer(text.translate(substitutions))
            ]
            for text in texts
        )
    piece_tokens = _encode_pieces(pieces.dictionary.cast(pa.binary()), vocabulary).take(
        pieces.indices
    )
    return pa.ListArray.from_arrays(
        offsets(sizes(piece_tokens))[offsets(counts)], piece_tokens.flatten()
    )


def decode_ids(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes, or to null if it is null or has an unknown id."""
    flat_ids = ids.flatten()
    in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_range, flat_ids, None))
    lists = pa.ListArray.from_arrays(
        offsets(sizes(ids)), token_bytes, mask=ids.is_null()
    )
    return pc.binary_join(lists, b"")


def encode_and_decode(
    texts: pa.Array, vocabulary: Vocabulary, pattern: str
) -> pa.Array:
    """Round-trip each text, returning its `token_ids` and the `decoded` bytes."""
    ids = encode_texts(texts, vocabulary, pattern)
    return to_struct_array(token_ids=ids, decoded=decode_ids(ids, vocabulary.tokens))


def _dictionary_encode_pieces(
    pieces_by_text: Iterable[list[str]],
) -> tuple[pa.DictionaryArray, list[int]]:
    arrays = [pa.array(pieces, pa.string()) for pieces in pieces_by_text]
    return pa.concat_arrays(arrays).dictionary_encode(), list(map(len, arrays))


def _unicode_substitutions(pieces: pa.Array) -> dict[int, str]:
    """Map letters and numbers newer than Arrow's Unicode tables to a placeholder symbol.

    tiktoken's Unicode tables are as old as Arrow's, so it splits these characters as symbols.
    """
    candidates = set(
        "".join(pieces.filter(pc.invert(pc.utf8_is_printable(pieces))).to_pylist())
    )
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", "".join(candidates))
    return {
        ord(char): "#"
        for char in alphanumerics
        if not pc.utf8_is_printable(char).as_py()
    }


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    token_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(-1).to_numpy()
    order = [np.flatnonzero(token_ids >= 0)]
    results = [
        pa.ListArray.from_arrays(np.arange(len(order[0]) + 1), token_ids[order[0]])
    ]
    # Each tree is wider than its piece, so the empty last position is a sentinel for both ends.
    depths = np.where(token_ids < 0, np.frexp(sizes(pieces))[1], 0)
    for depth in np.unique(depths[token_ids < 0]).tolist():
        indices = np.flatnonzero((depths == depth) & (token_ids < 0))
        batch_size = max(1, _LEAVES_PER_BATCH >> depth)
        for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
            merge = (
                _merge_vectorized
                if len(batch) >= _MIN_VECTORIZED_PIECES
                else _merge_sequential
            )
            results.append(merge(pieces.take(batch), depth, vocabulary))
            order.append(batch)
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(order)))


def _build_merge_trees(
    pieces: pa.Array, depth: int, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Build flat arrays of tokens, previous and next positions, and segment trees for all pieces."""
    width = 1 << depth
    positions = np.arange(width)
    tokens = np.full((len(pieces), width), _NO_RANK)
    tokens[run_indices(sizes(pieces))] = vocabulary.byte_ids[flatten_bytes(pieces)[0]]
    tokens = tokens.ravel()
    trees = np.zeros((len(pieces), 2 * width), np.int64)
    ranks = vocabulary.pair_ranks(tokens, np.roll(tokens, -1))
    trees[:, width:] = ranks.reshape(-1, width) << depth | positions
    for level in reversed(range(depth)):
        children = trees[:, 2 << level : 4 << level]
        trees[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )
    prev_pos, next_pos = (
        np.tile(np.roll(positions, shift), len(pieces)) for shift in (1, -1)
    )
    return tokens, prev_pos, next_pos, trees.ravel()


def _merge_vectorized(pieces: pa.Array, depth: int, vocabulary: Vocabulary) -> pa.Array:
    """Run BPE on many pieces at once, applying one merge per unfinished piece in each pass."""
    tokens, prev_pos, next_pos, trees = _build_merge_trees(pieces, depth, vocabulary)
    width = 1 << depth
    base = np.arange(len(pieces)) << depth
    while len(base := base[trees[2 * base + 1] >> depth != _NO_RANK]):
        tree_base = 2 * base
        merged, merge_pos = np.divmod(trees[tree_base + 1], width)
        left = prev_pos[base + merge_pos]
        removed = next_pos[base + merge_pos]
        right = next_pos[base + removed]
        tokens[base + merge_pos], tokens[base + removed] = merged, _NO_RANK
        next_pos[base + merge_pos], prev_pos[base + right] = right, merge_pos
        for position, rank in (
            (removed, _NO_RANK),
            (merge_pos, vocabulary.pair_ranks(merged, tokens[base + right])),
            (left, vocabulary.pair_ranks(tokens[base + left], merged)),
        ):
            node = width + position
            trees[tree_base + node] = min_key = rank << depth | position
            for _ in range(depth):
                min_key = np.minimum(min_key, trees[tree_base + (node ^ 1)])
                node >>= 1
                trees[tree_base + node] = min_key
    has_token = tokens != _NO_RANK
    counts = has_token.reshape(-1, width).sum(axis=1)
    return pa.ListArray.from_arrays(offsets(counts), tokens[has_token].astype(np.int32))


def _merge_sequential(pieces: pa.Array, depth: int, vocabulary: Vocabulary) -> pa.Array:
    """Run BPE one piece at a time, avoiding vectorization overhead for few or long pieces."""
    slices = (pieces[i : i + 1] for i in range(len(pieces)))
    return pa.array(
        [_merge_piece(piece, depth, vocabulary) for piece in slices], _TOKEN_IDS_TYPE
    )


def _merge_piece(piece: pa.Array, depth: int, vocabulary: Vocabulary) -> list[int]:
    tokens, prev_pos, next_pos, tree = map(
        memoryview, _build_merge_trees(piece, depth, vocabulary)
    )
    width = 1 << depth
    while (merged := tree[1] >> depth) != _NO_RANK:
        merge_pos = tree[1] % width
        left = prev_pos[merge_pos]
        removed = next_pos[merge_pos]
        right = next_pos[removed]
        tokens[merge_pos], tokens[removed] = merged, _NO_RANK
        next_pos[merge_pos], prev_pos[right] = right, merge_pos
        for position, rank in (
            (removed, _NO_RANK),
            (left, vocabulary.pair_rank(tokens[left], merged)),
            (merge_pos, vocabulary.pair_rank(merged, tokens[right])),
        ):
            node = width + position
            min_key = rank << depth | position
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node >>= 1
    return [token for token in tokens if token != _NO_RANK]
