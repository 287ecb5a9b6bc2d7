"""One shard of an n-gram model, as an Elias-Fano trie (Pibiri and Venturini, SIGIR 2017).

N-grams are the columns of a matrix of word keys: row 0 is the current word, row 1 the previous
word, and so on. The trie branches in that order, so a lookup finds the longest known context.

With c the training counts, the smoothed probability of w after ... g h is

    (PRIOR * P(w) + c(h w) + GAIN * c(g h w) + ...) / (PRIOR + c(h) + GAIN * c(g h) + ...)

where P is the add-one unigram. A node stores one quantised value: its log numerator minus the log
denominator of the next word (as in Heafield et al., EMNLP 2012). These values sum to a text's log
probability, and each depends only on the counts along its own path.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from evenkeel.llm.kernels.blocks import offsets
from evenkeel.llm.kernels.elias_fano import EliasFano

# Key of the end-of-text token, also used to pad the context of a text's first words.
BOUNDARY = 0
PRIOR = 200.0
GAIN = 4.0
STEPS_PER_DECADE = 1024


class FrequentNgrams(NamedTuple):
    """The most frequent (hot) n-grams, longest first, with their lengths and training counts.

    Their subtrees are partitioned across all shards, so they are replicated to every shard.
    """

    grams: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


class TrieLevel(NamedTuple):
    """The nodes at one depth: each parent's child offset, and the nodes' word ids and values.

    Each word id is offset by the previous parent's last stored id, which keeps the whole level
    sorted. A leading zero is the offset for the first parent.
    """

    pointers: EliasFano
    words: EliasFano
    values: np.ndarray

    @classmethod
    def of(
        cls, parents: np.ndarray, words: np.ndarray, n_parents: int, logs: np.ndarray
    ) -> Self:
        """Encode nodes that are sorted by parent and word."""
        pointers = offsets(np.bincount(parents, minlength=n_parents))
        last_words = np.where(
            np.diff(pointers) > 0, np.append(0, words)[pointers[1:]], 0
        )
        monotonic_ids = np.append(0, offsets(last_words)[parents] + words)
        return cls(EliasFano.of(pointers), EliasFano.of(monotonic_ids), quantise(logs))

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1 if there is none."""
        distinct, inverse = np.unique(parents, return_inverse=True)
        starts = self.pointers.at(distinct)
        ends = self.pointers.at(distinct + 1)
        targets = self.words.at(starts)[inverse] + words
        return np.maximum(
            self.words.find(targets, starts[inverse] + 1, ends[inverse] + 1) - 1, -1
        )


class Trie(NamedTuple):
    """A shard's word keys indexed by word id, cumulative unigram counts, and trie levels."""

    vocabulary: np.ndarray
    running_counts: EliasFano
    levels: list[TrieLevel]

    @classmethod
    def build(
        cls, grams: np.ndarray, hot_ngrams: FrequentNgrams, unigram_total: int
    ) -> Self:
        """Build a trie from training n-grams. `unigram_total` is the add-one denominator."""
        order, n_grams = grams.shape
        word_ids, vocabulary = pd.factorize(
            np.hstack([grams, hot_ngrams.grams]).ravel()
        )
        weights = GAIN ** np.arange(order - 1)
        nodes = np.zeros(len(word_ids) // order, np.int64)
        n_parents = 1
        levels = []
        for depth, row in enumerate(word_ids.reshape(order, len(nodes))):
            n_active = n_grams + np.count_nonzero(hot_ngrams.lengths > depth)
            parents, words, nodes = _distinct_pairs(nodes[:n_active], row[:n_active])
            counts = np.bincount(nodes[:n_grams], minlength=len(words))
            hot_ids = np.flatnonzero(hot_ngrams.lengths == depth + 1)
            counts[nodes[n_grams + hot_ids]] = hot_ngrams.counts[hot_ids]
            next_weight = weights[depth : depth + 1].sum()
            if depth:
                numer = numer[parents] + weights[depth - 1] * counts
                is_end = is_end[parents]
                denom = denom[parents] + np.where(is_end, 0, next_weight) * counts
            else:
                running_counts = EliasFano.of(offsets(counts))
                numer = PRIOR * (counts + 1) / unigram_total
                is_end = vocabulary[words] == BOUNDARY
                # An end token has no next word, so it takes the denominator of the first word.
                denom = PRIOR + np.where(is_end, weights.sum(), next_weight) * counts
            levels.append(
                TrieLevel.of(parents, words, n_parents, np.log10(numer / denom))
            )
            n_parents = len(words)
        return cls(vocabulary, running_counts, levels)

    @classmethod
    def over(cls, arrays: list[np.ndarray]) -> Self:
        """Wrap serialized `arrays` as a trie, without copying or decoding them."""
        levels = [
            TrieLevel(EliasFano(*chunk[:4]), EliasFano(*chunk[4:8]), chunk[8])
            for chunk in batched(arrays[5:], 9)
        ]
        return cls(arrays[0], EliasFano(*arrays[1:5]), levels)

    def arrays(self) -> Iterator[np.ndarray]:
        """Yield the arrays needed to serialize the trie."""
        yield from (self.vocabulary, *self.running_counts)
        for level in self.levels:
            yield from (*level.pointers, *level.words, level.values)

    def look_up(
        self, grams: np.ndarray, unigram_total: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's longest-match value and the training count of its last word."""
        vocab_index = pd.Index(self.vocabulary, copy=False)
        values = np.full(grams.shape[1], quantise(-np.log10(unigram_total)))
        active = np.arange(len(values))
        nodes = np.zeros(len(values), np.int64)
        counts = np.zeros(len(values), np.int64)
        for depth, level in enumerate(self.levels):
            words = vocab_index.get_indexer(grams[depth, active])
            parents, distinct_words, inverse = _distinct_pairs(
                nodes[words >= 0], words[words >= 0]
            )
            children = level.children(parents, distinct_words)
            active = active[words >= 0]
            if not depth:
                prefix_sums = self.running_counts.at(np.maximum(children, 0))
                counts[active] = (self.running_counts.at(children + 1) - prefix_sums)[
                    inverse
                ]
            nodes = children[inverse]
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            values[active] = level.values[nodes]
        return values, counts


def quantise(logs: np.ndarray) -> np.ndarray:
    """Quantise log10 values to a fixed 16-bit grid, so that results do not depend on the shard."""
    return np.rint(logs * STEPS_PER_DECADE).astype(np.int16)


def _distinct_pairs(parents: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (parent, word) pairs and each input pair's index among them."""
    pairs, inverse = np.unique(parents << 32 | words, return_inverse=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, inverse
