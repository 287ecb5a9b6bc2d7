"""Exact set membership without a join, using a Bloom filter cascade.

The first level stores the member keys. The second stores the first level's false positives within
the universe, the third the members that are false positives of the second, and so on until a level
has none (Larisch et al., IEEE S&P 2017). The first level to reject a key determines the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
)

from evenkeel.execution import cached
from evenkeel.llm.frames import build_bitset

BITS_PER_KEY = 12
MAX_LEVEL_BITS = 1 << 28


@dataclass(frozen=True)
class _BloomLevel:
    depth: int
    n_hashes: int
    bits: bytes

    def admits(self, key: Column) -> Column:
        def is_set(position: Column) -> Column:
            byte = substring(
                lit(self.bits), (shiftright(position, 3) + 1).cast("int"), 1
            )
            return getbit(conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1

        return forall(
            _bit_positions(key, self.depth, self.n_hashes, 8 * len(self.bits)), is_set
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels for one key set. Lookups are exact within the build-time universe."""

    levels: tuple[_BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is in the set."""
        result = lit(False)
        for level in reversed(self.levels):
            result = when(level.admits(key), ~result).otherwise(False)
        return result


def build_cascade(
    members: DataFrame, universe: DataFrame, bits_per_key: int = BITS_PER_KEY
) -> BloomCascade:
    """Build a cascade from the `key` column of `members`, exact for every `key` in `universe`.

    The universe is scanned once, and only keys that pass the first level are shuffled. Levels are
    embedded in the query plan, so one over `MAX_LEVEL_BITS` bits (22 million keys) raises an error.
    """
    members = members.select("key").distinct()
    levels = [_build_level(members, members.count(), 0, bits_per_key)]
    candidates = universe.select("key").filter(levels[0].admits(col("key")))
    labeled = members.withColumn("listed", lit(True)).union(
        candidates.select("key", lit(False))
    )
    with cached(
        labeled.groupBy("key").agg(F.max("listed").alias("listed"))
    ) as unresolved:
        while True:
            false_positives = unresolved.filter(col("listed") == (len(levels) % 2 == 0))
            n_errors = false_positives.count()
            if not n_errors:
                return BloomCascade(tuple(levels))
            levels.append(
                _build_level(false_positives, n_errors, len(levels), bits_per_key)
            )
            unresolved = unresolved.filter(levels[-1].admits(col("key")))


def _bit_positions(key: Column, depth: int, n_hashes: int, n_bits: int) -> Column:
    seeds = sequence(lit(1), lit(n_hashes))
    return transform(seeds, lambda n: pmod(xxhash64(lit(depth), n, key), lit(n_bits)))


def _build_level(
    keys: DataFrame, n_keys: int, depth: int, bits_per_key: int
) -> _BloomLevel:
    n_bits = 64 * (n_keys * bits_per_key // 64 + 1)
    if n_bits > MAX_LEVEL_BITS:
        raise ValueError(
            f"{n_keys} keys need over {MAX_LEVEL_BITS} bits; lower bits_per_key."
        )
    n_hashes = max(1, bits_per_key // 3)
    positions = explode(_bit_positions(col("key"), depth, n_hashes, n_bits))
    return _BloomLevel(depth, n_hashes, build_bitset(keys, positions, n_bits))
