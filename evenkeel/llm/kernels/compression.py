"""Toxicity scoring by compression distance to toxic and non-toxic zstandard dictionaries.

Before compression, each word is encoded as 8-byte hash codes for the word and each of its stems.
On raw text, incidental syllable matches affect a window's compressed size more than a toxic word.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from evenkeel.llm.kernels.blocks import (
    block_slices,
    flatten_bytes,
    run_indices,
    offsets,
    sizes,
    to_struct_array,
)
from evenkeel.llm.kernels.words import (
    hash_words,
    mix64,
    split_words,
    replace_punctuation,
)

_STEM_BYTES = range(8, 2, -1)
_DICTIONARY_BYTES = 1 << 14
# A code is toxic if its toxic to non-toxic frequency ratio reaches this minimum and is significant
# at this level after correcting for multiple comparisons.
_MIN_RATE_RATIO, _CHANCE = 20, 0.1
_TOP_WINDOWS = 3
_FOLDS = 4
_MIN_HASHES = 4
_SAMPLE_BYTES_PER_BATCH = 1 << 18
# Appended to every window so zstandard never stores it uncompressed, which would hide small gains.
_PADDING = bytes(64)


@dataclass(frozen=True)
class CodedTexts:
    """Dictionary-encoded texts: codes per distinct word, flat word ids, and word counts per text.

    Each row of `codes` holds the word's hash, then its stem hashes, longest first (0 if absent).
    """

    codes: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "CodedTexts":
        """Tokenize and encode texts, ignoring case and punctuation."""
        words, counts = split_words(replace_punctuation(texts))
        encoded = words.dictionary_encode()
        lower = pc.utf8_lower(encoded.dictionary)
        data, bounds = flatten_bytes(lower)
        prefixes = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)[
            bounds[:-1]
        ]
        stems = [
            mix64(mix64(prefixes << 64 - 8 * n)) * (np.diff(bounds) > n)
            for n in _STEM_BYTES
        ]
        return cls(
            np.column_stack([hash_words(lower), *stems]),
            encoded.indices.to_numpy(),
            counts,
        )

    @classmethod
    def of_sample(cls, texts: pa.Array) -> "CodedTexts":
        """Encode texts like `of`, one block at a time to bound working memory."""
        vocab = pd.Index([], np.uint64)
        codes = []
        words = []
        counts = []
        for rows in block_slices(texts, _SAMPLE_BYTES_PER_BATCH):
            block = cls.of(texts[rows])
            new_codes = block.codes[vocab.get_indexer(block.codes[:, 0]) < 0]
            codes.append(new_codes[np.unique(new_codes[:, 0], return_index=True)[1]])
            vocab = pd.Index(np.append(vocab, codes[-1][:, 0]))
            words.append(
                vocab.get_indexer(block.codes[:, 0]).astype(np.int32)[block.words]
            )
            counts.append(block.counts)
        return cls(*map(np.concatenate, (codes, words, counts)))

    def only(self, mask: np.ndarray) -> "CodedTexts":
        """Filter the texts by a boolean mask."""
        return CodedTexts(
            self.codes, self.words[np.repeat(mask, self.counts)], self.counts[mask]
        )

    def without(self, codes: np.ndarray) -> "CodedTexts":
        """Return the texts that contain none of the given codes."""
        matches = np.isin(self.codes, codes).any(axis=1)[self.words]
        text_idx = (
            np.searchsorted(offsets(self.counts), np.flatnonzero(matches), side="right")
            - 1
        )
        return self.only(np.bincount(text_idx, minlength=len(self.counts)) == 0)

    def windows(self, window_words: int) -> tuple[list[bytes], np.ndarray]:
        """Return non-overlapping windows that cover every text, and each window's text index."""
        text_idx, window_idx = run_indices(-(-self.counts // window_words))
        present = self.codes != 0
        by_word = pa.LargeListArray.from_arrays(
            offsets(present.sum(axis=1)), self.codes[present]
        )
        word_codes = by_word.take(self.words)
        data = word_codes.flatten().to_numpy()
        starts = np.append(
            offsets(self.counts)[text_idx] + window_idx * window_words, len(self.words)
        )
        spans = pairwise(offsets(sizes(word_codes))[starts].tolist())
        return [data[start:end].tobytes() + _PADDING for start, end in spans], text_idx


@dataclass(frozen=True)
class Dictionaries:
    """The toxic and non-toxic compression dictionaries, and the window size used for scoring."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def gains(self, texts: pa.Array) -> np.ndarray:
        """Return the bytes saved by the toxic dictionary, summed over each text's top windows."""
        windows, text_idx = CodedTexts.of(texts).windows(self.window_words)
        savings = np.maximum(
            _compressed_lengths(windows, self.ordinary)
            - _compressed_lengths(windows, self.toxic),
            0,
        )
        top = np.lexsort((-savings, text_idx))[
            run_indices(np.bincount(text_idx))[1] < _TOP_WINDOWS
        ]
        return np.bincount(text_idx[top], savings[top], len(texts)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, with the minimum gain for each calibrated probability."""

    dictionaries: Dictionaries
    thresholds: np.ndarray
    probabilities: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability and the underlying compression gain."""
        gains = self.dictionaries.gains(texts)
        bins = np.searchsorted(self.thresholds[1:], gains, side="right")
        return to_struct_array(score=self.probabilities[bins], gain_bytes=gains)


def fit_model(
    texts: pa.Array, labels: np.ndarray, prior: float, window_words: int
) -> ToxicityModel:
    """Train the dictionaries and calibrate probabilities on out-of-fold compression gains."""
    if len(np.unique(labels)) < 2:
        constant = np.array([prior if len(labels) else 0.0])
        return ToxicityModel(
            Dictionaries(b"", b"", window_words), np.zeros(1), constant
        )
    coded = CodedTexts.of_sample(texts)
    is_unique = _deduplicate_by_minhash(coded, labels)
    folds = np.where(is_unique, np.cumsum(is_unique) % _FOLDS, -1)
    gains = np.zeros(len(labels), np.int64)
    for fold in range(_FOLDS):
        is_train = is_unique & (folds != fold)
        is_holdout = folds == fold
        fold_dicts = _train_dictionaries(
            coded, np.where(is_train, labels, -1), window_words
        )
        for rows in block_slices(texts, _FOLDS * _SAMPLE_BYTES_PER_BATCH):
            gains[rows][is_holdout[rows]] = fold_dicts.gains(
                texts[rows].filter(is_holdout[rows])
            )
    dictionaries = _train_dictionaries(
        coded, np.where(is_unique, labels, -1), window_words
    )
    return ToxicityModel(
        dictionaries, *_calibrate(gains[is_unique], labels[is_unique], prior)
    )


def _compressed_lengths(windows: list[bytes], content: bytes) -> np.ndarray:
    # Faster strategies miss some code matches.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=max(14, len(content).bit_length() + 1),
        hash_log=16,
        chain_log=16,
        search_log=3,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _deduplicate_by_minhash(coded: CodedTexts, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that share no MinHash with an earlier text of the same label.

    Near-duplicates would make incidental words look toxic.
    """
    seen, is_unique = set(), []
    for label, words in zip(labels, np.split(coded.words, offsets(coded.counts)[1:-1])):
        codes = coded.codes[words, 0]
        shingles = mix64(mix64(codes) + np.roll(codes, 1)) + np.roll(codes, 2)
        hashes = {
            (label, mix64(mix64(shingles + n)).max(initial=0))
            for n in range(_MIN_HASHES)
        }
        is_unique.append(seen.isdisjoint(hashes))
        seen |= hashes
    return np.array(is_unique)


def _train_dictionaries(
    coded: CodedTexts, labels: np.ndarray, window_words: int
) -> Dictionaries:
    """Build each class's dictionary from its most frequent codes, with the most frequent last.

    Toxic text is mostly non-toxic words. Independently built dictionaries would differ in hundreds
    of those by chance, so the toxic dictionary is the non-toxic one plus the discriminative codes.
    """
    toxic = coded.only(labels == 1)
    ordinary = coded.only(labels == 0)
    doc_freqs = _document_frequencies(
        ordinary, np.arange(len(coded.codes)), len(coded.codes)
    )
    top_words = np.argsort(doc_freqs, kind="stable")[-_DICTIONARY_BYTES // 8 :]
    shared = coded.codes[top_words[doc_freqs[top_words] > 0], 0].tobytes()
    return Dictionaries(
        _select_covering_codes(toxic, ordinary).tobytes() + shared, shared, window_words
    )


def _select_covering_codes(toxic: CodedTexts, ordinary: CodedTexts) -> np.ndarray:
    """Repeatedly select discriminative codes from uncovered toxic texts until none are found.

    Words of a rare language are not significant across all toxic texts, but are in the remainder.
    """
    selected = [_select_discriminative_codes(toxic, ordinary)]
    while len(selected[-1]) and len((toxic := toxic.without(selected[-1])).counts):
        selected.append(_select_discriminative_codes(toxic, ordinary))
    return np.concatenate(selected)


def _document_frequencies(
    coded: CodedTexts, word_to_stem: np.ndarray, n_stems: int
) -> np.ndarray:
    doc_freqs = np.zeros(n_stems + 1, np.int64)
    for words in np.split(coded.words, offsets(coded.counts)[1:-1]):
        doc_freqs[word_to_stem[words]] += 1
    return doc_freqs[:n_stems]


def _select_discriminative_codes(toxic: CodedTexts, ordinary: CodedTexts) -> np.ndarray:
    """Select word and stem codes that are strongly and significantly overrepresented in toxic texts.

    A stem's toxic count excludes its most frequent word and words covered by a longer stem.
    """
    n_toxic = len(toxic.counts) + 1
    n_ordinary = len(ordinary.counts) + 1
    n_words = len(toxic.codes)
    corpora = (toxic, ordinary)
    toxic_fraction = n_toxic / (n_toxic + n_ordinary)

    def is_discriminative(
        toxic_freqs: np.ndarray, ordinary_freqs: np.ndarray
    ) -> np.ndarray:
        totals = toxic_freqs + ordinary_freqs
        log_likelihood_ratio = sum(
            observed
            * np.log(np.maximum(observed, 1) / (np.maximum(totals, 1) * expected))
            for observed, expected in (
                (toxic_freqs, toxic_fraction),
                (ordinary_freqs, 1 - toxic_fraction),
            )
        )
        # Correct for multiple comparisons, counting only codes frequent enough to be significant.
        n_tests = np.count_nonzero(
            totals * -np.log(toxic_fraction) > np.log(np.count_nonzero(totals > 1) + 1)
        )
        meets_ratio = (
            toxic_freqs / n_toxic >= _MIN_RATE_RATIO * ordinary_freqs / n_ordinary
        )
        return meets_ratio & (log_likelihood_ratio > np.log((n_tests + 1) / _CHANCE))

    toxic_word_freqs, ordinary_word_freqs = (
        _document_frequencies(corpus, np.arange(n_words), n_words) for corpus in corpora
    )
    covered = np.zeros(n_words, bool)
    selected = [
        toxic.codes[is_discriminative(toxic_word_freqs, ordinary_word_freqs), 0]
    ]
    for codes in toxic.codes.T[1:]:
        stems, word_to_stem = np.unique(codes, return_inverse=True)
        candidate_stems = np.where(covered | (codes == 0), len(stems), word_to_stem)
        toxic_freqs, ordinary_freqs = (
            _document_frequencies(corpus, candidate_stems, len(stems))
            for corpus in corpora
        )
        max_word_freqs = np.zeros(len(stems) + 1, np.int64)
        np.maximum.at(max_word_freqs, candidate_stems, toxic_word_freqs)
        stem_mask = is_discriminative(toxic_freqs - max_word_freqs[:-1], ordinary_freqs)
        covered |= stem_mask[word_to_stem]
        selected.append(stems[stem_mask])
    return np.concatenate(selected)


def _calibrate(
    gains: np.ndarray, labels: np.ndarray, prior: float
) -> tuple[np.ndarray, ...]:
    """Fit an isotonic regression of label on gain, reweighting the classes to match the prior.

    Each threshold is the midpoint of the two adjacent gains.
    """
    weights = np.where(
        labels == 1, prior / labels.mean(), (1 - prior) / (1 - labels.mean())
    )
    bins = []
    for prev_gain, gain in pairwise([0, *np.unique(gains)]):
        mask = gains == gain
        threshold = (prev_gain + gain) / 2
        toxic = weights[mask] @ labels[mask]
        total = weights[mask].sum()
        while bins and bins[-1][1] / bins[-1][2] >= toxic / total:
            threshold, prev_toxic, prev_total = bins.pop()
            toxic = toxic + prev_toxic
            total = total + prev_total
        bins.append((threshold, toxic, total))
    thresholds, toxic, total = np.array(bins).T
    return thresholds, np.minimum(toxic / total, 1.0)
