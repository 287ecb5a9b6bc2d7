"""N-gram scoring kernels: count n-grams, route them to shards, and aggregate the lookup results.

N-grams and lookup results are shuffled as matrix columns packed into messages (see `parcels`). A
column starts with its sender key: the row id of its document plus two flag bits. The next entry is
the document id for the first token and zero for the rest, so summing by sender recovers the id.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.kernels import model_files
from evenkeel.llm.kernels.blocks import run_indices, offsets
from evenkeel.llm.kernels.parcels import dispatch, receive
from evenkeel.llm.kernels.trie import BOUNDARY, STEPS_PER_DECADE, FrequentNgrams, Trie
from evenkeel.llm.kernels.words import hash_words, mix64, split_words

# Per-block pruning undercounts an n-gram by at most this fraction of all tokens.
_FREQUENT_SHARE = 1 / 65_536
_LEARN, _NO_ID = 1, 2
_SENDERS_PER_BATCH = 4096
_RESPONSE_ROWS = 7
_FIXED_POINT_SCALE = 1 << 30


class Layout(NamedTuple):
    """Model metadata shared by all tasks.

    Frequent words are keyed by rank and all others by hash. `crown` holds the hot n-grams, which
    are replicated to every shard.
    """

    n_shards: int
    unigram_total: int
    frequent: pd.Index
    crown: FrequentNgrams

    def keys(self, word_hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to word keys."""
        ranks = self.frequent.get_indexer(word_hashes.ravel()).reshape(
            word_hashes.shape
        )
        return np.where(ranks >= 0, ranks + 1, word_hashes)

    def walk_crown(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's suffix indices in `crown` (-1 if absent) and its partition hash.

        The hash covers the shortest suffix not in `crown`. It is arbitrary if there is none.
        """
        codes = np.zeros(grams.shape[1], np.uint64)
        active = np.arange(grams.shape[1])
        suffix_ids = np.full(grams.shape, -1, np.int32)
        for depth, row in enumerate(grams.view(np.uint64)):
            codes[active] = _chain_hashes(codes[active], row[active])
            hot_ids = np.flatnonzero(self.crown.lengths == depth + 1)
            hot = self.crown.grams[: depth + 1, hot_ids].astype(np.uint64)
            matches = pd.Index(reduce(_chain_hashes, hot, np.uint64(0))).get_indexer(
                codes[active]
            )
            active = active[matches >= 0]
            suffix_ids[depth, active] = hot_ids[matches[matches >= 0]]
        codes[active] = _chain_hashes(codes[active], active.view(np.uint64))
        return suffix_ids, codes

    def shards(self, grams: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram."""
        return self.walk_crown(grams)[1] % self.n_shards

    def grams_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token, and the token count of each text."""
        vocab, tokens, lengths = _tokenise(texts)
        return (
            self.keys(vocab)[_build_ngrams(tokens, lengths, len(self.crown.grams))],
            lengths,
        )

    def save(self, folder: str) -> None:
        """Save the layout in the same folder as its tries."""
        sizes = np.array([self.n_shards, self.unigram_total, *self.crown.grams.shape])
        arrays = [sizes, self.frequent.to_numpy(), *map(np.ravel, self.crown)]
        model_files.save(f"{folder}/layout.arrow", arrays)

    @classmethod
    def load(cls, folder: str) -> "Layout":
        """Load the layout of a saved model."""
        sizes, frequent, grams, lengths, counts = model_files.load(
            f"{folder}/layout.arrow"
        )
        hot_ngrams = FrequentNgrams(grams.reshape(sizes[2:]), lengths, counts)
        return cls(int(sizes[0]), int(sizes[1]), pd.Index(frequent), hot_ngrams)


def count_frequent(block: pa.RecordBatch, order: int) -> dict:
    """Count all unigrams in the block, and the longer n-grams that are frequent within it.

    `word_0` is an n-gram's last word. Unused word columns of shorter n-grams are null.
    """
    vocab, tokens, lengths = _tokenise(block["text"])
    grams = _build_ngrams(tokens, lengths, order)
    is_train = np.repeat(block["learn"], lengths)
    threshold = max(2, len(tokens) * _FREQUENT_SHARE)
    active = np.arange(len(tokens))
    nodes = np.zeros(len(tokens), np.int64)
    tables = []
    for depth in range(order):
        nodes, distinct = pd.factorize(nodes * len(vocab) + grams[depth, active])
        counts = _count_occurrences(nodes, is_train[active], len(distinct))
        examples, is_frequent = (
            np.zeros(len(distinct), np.int64),
            counts["uses"] > threshold,
        )
        examples[nodes] = active
        word_columns = {
            f"word_{lag}": vocab[grams[lag, examples]] for lag in range(depth + 1)
        }
        tables.append(
            pa.table(counts | word_columns).filter(is_frequent | (depth == 0))
        )
        active = active[is_frequent[nodes]]
        nodes = nodes[is_frequent[nodes]]
    table = pa.concat_tables(tables, promote_options="default")
    return {name: table[name].combine_chunks() for name in table.column_names}


def count_crown(block: pa.RecordBatch, layout: Layout) -> dict:
    """Count the block's occurrences of each hot n-gram in `layout.crown`."""
    suffix_ids, _ = layout.walk_crown(layout.grams_of(block["text"])[0])
    counts = np.bincount(suffix_ids[suffix_ids >= 0])
    return {"member": np.flatnonzero(counts), "uses": counts[counts > 0]}


def deal(block: pa.RecordBatch, layout: Layout, stride: int) -> dict:
    """Partition the block's n-grams into messages routed to their shards."""
    grams, lengths = layout.grams_of(block["text"])
    flags = _LEARN * np.asarray(block["learn"]) + _NO_ID * np.asarray(
        block["doc_id"].is_null()
    )
    senders = np.repeat(4 * block["place"].to_numpy() + flags, lengths)
    ids = np.zeros_like(senders)
    ids[offsets(lengths)[:-1]] = block["doc_id"].fill_null(0)
    return dispatch(
        np.vstack([senders, ids, grams]), layout.shards(grams), layout.n_shards, stride
    )


def pass_on_grams(parcels: pa.Table, layout: Layout, stride: int) -> dict:
    """Repartition the n-grams for a group of shards within that group."""
    columns = receive(parcels, 2 + len(layout.crown.grams))
    return dispatch(columns, layout.shards(columns[2:]), layout.n_shards, stride)


def answer(
    parcels: pa.Table, layout: Layout, stride: int, folder: str, learn: bool, keep: bool
) -> dict:
    """Memory-map one shard's trie, building it first if `learn` is set, and look up its n-grams."""
    uri = f"{folder}/shard-{parcels['task'][0].as_py():08d}.arrow"
    (senders, ids), grams = np.split(receive(parcels, 2 + len(layout.crown.grams)), [2])
    if learn:
        trie = Trie.build(
            grams[:, senders & _LEARN > 0], layout.crown, layout.unigram_total
        )
        arrays = model_files.save_and_mmap(uri, trie.arrays(), keep)
    else:
        arrays = model_files.load(uri)
    values, counts = Trie.over(arrays).look_up(grams, layout.unigram_total)
    # Use fixed-point integers so that sums do not depend on the order of addition.
    logs = np.divmod(
        np.rint(np.log10(counts + 1) * _FIXED_POINT_SCALE).astype(np.int64),
        _FIXED_POINT_SCALE,
    )
    responses = [senders, ids, np.ones_like(senders), counts == 0, values, *logs]
    return _dispatch_to_senders(_sum_by_sender(responses), layout.n_shards, stride)


def pass_on_answers(parcels: pa.Table, n_tasks: int, stride: int) -> dict:
    """Sum the lookup results for a group of documents and repartition them within that group."""
    return _dispatch_to_senders(
        _sum_by_sender(receive(parcels, _RESPONSE_ROWS)), n_tasks, stride
    )


def total_up(parcels: pa.Table, unigram_total: int) -> dict:
    """Aggregate all lookup results for a set of documents into their final scores."""
    senders, ids, n_tokens, n_unknown, quantised, whole, fraction = _sum_by_sender(
        receive(parcels, _RESPONSE_ROWS)
    )
    return {
        "doc_id": pa.array(ids, mask=senders & _NO_ID > 0),
        "learned": senders & _LEARN > 0,
        "n_tokens": n_tokens,
        "n_known": n_tokens - n_unknown,
        "base_score": whole
        + fraction / _FIXED_POINT_SCALE
        - n_tokens * np.log10(unigram_total),
        "score": quantised / STEPS_PER_DECADE,
    }


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return vocabulary hashes (end token first), flattened token ids and token counts per text."""
    words, counts = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    # Force hashes negative so they cannot collide with ranks or the boundary key.
    hashes = hash_words(encoded.dictionary).view(np.int64) | np.iinfo(np.int64).min
    tokens = np.insert(encoded.indices.to_numpy() + 1, np.cumsum(counts), 0)
    return np.append(BOUNDARY, hashes), tokens, counts + 1


def _build_ngrams(tokens: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    positions = run_indices(lengths)[1]
    return np.array(
        [np.where(positions >= lag, np.roll(tokens, lag), 0) for lag in range(order)]
    )


def _count_occurrences(
    ngram_ids: np.ndarray, learn: np.ndarray, n_distinct: int
) -> dict:
    return {
        "uses": np.bincount(ngram_ids, minlength=n_distinct),
        "learned": np.bincount(ngram_ids[learn], minlength=n_distinct),
    }


def _chain_hashes(codes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix64(codes + keys + np.uint64(1))


def _sum_by_sender(results: Sequence[np.ndarray]) -> np.ndarray:
    """Sum columns by sender. The last row is a fraction that carries into the previous row."""
    starts = np.flatnonzero(np.diff(results[0], prepend=-1))
    *sums, whole, fraction = (
        np.add.reduceat(row, starts, dtype=np.int64) for row in results[1:]
    )
    carry, fraction = np.divmod(fraction, _FIXED_POINT_SCALE)
    return np.vstack([results[0][starts], *sums, whole + carry, fraction])


def _dispatch_to_senders(sums: np.ndarray, n_tasks: int, stride: int) -> dict:
    destinations = mix64((sums[0] // _SENDERS_PER_BATCH).view(np.uint64)) % n_tasks
    return dispatch(sums, destinations, n_tasks, stride)
