"""SimHash fingerprinting and near-duplicate detection within fingerprint buckets."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from evenkeel.llm.kernels.blocks import block_slices, run_indices, offsets, sizes
from evenkeel.llm.kernels.forest import UnionFind
from evenkeel.llm.kernels.words import join_words, split_words

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_CHAIN_LENGTH = 3
_FINGERPRINTS_PER_BATCH = 1 << 16


def simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash, setting the bits that are set in over half its shingle hashes."""
    words, n_words = split_words(pc.ascii_lower(texts))
    data, bounds = join_words(words)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    text_idx, shingle_idx = run_indices(n_shingles)
    first = offsets(n_words)[text_idx] + shingle_idx
    spans = map(
        slice,
        memoryview(bounds[first]),
        memoryview(bounds[first + width[text_idx]] - 1),
    )
    digests = map(xxhash.xxh64_intdigest, map(data.__getitem__, spans), repeat(_SEED))
    lanes = np.fromiter(digests, "<u8", len(text_idx)).view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(text_idx * 256 + lane, minlength=len(texts) * 256) for lane in lanes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    majority = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority.view("<i8").ravel())


@dataclass(frozen=True)
class SegmentRing:
    """A partition of the 64 fingerprint bits into a ring of `max_distance + 1` segments.

    By the pigeonring principle (Qin and Xiao, VLDB 2018), two fingerprints within `max_distance`
    have a start from which every chain of segments differs by at most its share of that distance.
    """

    max_distance: int

    @property
    def n_segments(self) -> int:
        """The number of segments in the ring."""
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of `length` segments."""
        return length * self.max_distance // self.n_segments

    def chain(self, start: int) -> list[tuple[int, int]]:
        """Return the chain of segments beginning at `start`, as pairs of half-segment bit masks."""
        bounds = [
            1 << (32 * half // self.n_segments)
            for half in range(2 * self.n_segments + 1)
        ]
        order = [(start + step) % self.n_segments for step in range(self.n_segments)]
        return [
            (bounds[2 * i + 1] - bounds[2 * i], bounds[2 * i + 2] - bounds[2 * i + 1])
            for i in order[:_CHAIN_LENGTH]
        ]

    def probes(self) -> Iterator[tuple[int, int]]:
        """Yield (start, bit mask) probes. A pair within a chain's budgets matches on some mask.

        Each mask covers the chain, excluding one half segment per allowed bit difference.
        """
        for start in range(self.n_segments):
            chain = self.chain(start)
            halves = [
                (length, half)
                for length, masks in enumerate(chain, 1)
                for half in masks
            ]
            for excluded in combinations(halves, self.budget(len(chain))):
                if all(
                    n <= self.budget(length)
                    for n, (length, _) in enumerate(excluded, 1)
                ):
                    yield start, sum(half for _, half in set(halves) - set(excluded))

    def viable(self, differences: np.ndarray, start: int) -> np.ndarray:
        """Return the indices of the XOR differences within budget for every prefix of the chain."""
        candidates = np.arange(len(differences))
        prefix_mask = 0
        for length, halves in enumerate(self.chain(start), 1):
            prefix_mask += sum(halves)
            distances = np.bitwise_count(
                differences[candidates] & np.uint64(prefix_mask)
            )
            candidates = candidates[distances <= self.budget(length)]
        return candidates


def bucket_links(
    batches: Iterator[pa.RecordBatch], ring: SegmentRing
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges that connect the near-duplicate fingerprints in each bucket."""
    for batch in batches:
        for rows in block_slices(batch["fingerprints"], _FINGERPRINTS_PER_BATCH):
            starts = batch["start"][rows].to_numpy()
            buckets = batch["fingerprints"][rows]
            union_find = UnionFind(buckets.flatten().to_numpy())
            for start in np.unique(starts).tolist():
                for left, right in _find_close_pairs(
                    buckets.filter(starts == start), ring, start
                ):
                    union_find.connect(left, right)
            yield union_find.links()


def _find_close_pairs(
    buckets: pa.Array, ring: SegmentRing, start: int
) -> Iterator[tuple]:
    values = buckets.flatten().to_numpy()
    lengths = sizes(buckets)
    bucket_idx, position = run_indices(lengths)
    n_following = lengths[bucket_idx] - position - 1
    indices = np.arange(len(values))
    for gap in range(1, lengths.max()):
        indices = indices[n_following[indices] >= gap]
        differences = (values[indices] ^ values[indices + gap]).view(np.uint64)
        candidates = ring.viable(differences, start)
        matches = indices[
            candidates[np.bitwise_count(differences[candidates]) <= ring.max_distance]
        ]
        yield values[matches], values[matches + gap]
