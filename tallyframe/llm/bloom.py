"""Bloom filter cascades for exact membership tests over known keys, using only built-in functions.

The first level encodes the member keys. The second encodes the first level's false positives, the
third encodes the member keys that are false positives of the second, and so on until a level has
no false positives. See Larisch et al., "CRLite" (2017).
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    explode,
    floor,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    xxhash64,
)

from tallyframe.session import checkpoint_and_measure

# The size of the bitmaps that Spark's bitmap_construct_agg builds.
_CHUNK_BITS = 2**15
# A lower false positive rate on later levels costs a few more bits but needs fewer levels and jobs.
_LATER_LEVEL_ERROR_RATE = 1 / 16


def _position(key: Column, level: int, probe: Column, num_bits: int) -> Column:
    return pmod(xxhash64(lit(level), probe, key), lit(num_bits))


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. Each key sets ``probes`` bits, chosen by hashes salted with the level."""

    level: int
    probes: int
    bitmap: bytes

    @classmethod
    def of(
        cls, keys: DataFrame, count: int, error_rate: float, level: int
    ) -> BloomFilter:
        """Build a filter in parallel from ``count`` values of ``key``, collecting only the bitmap."""
        num_probes = max(1, round(-math.log2(error_rate)))
        num_bits = 64 * math.ceil(count * num_probes / math.log(2) / 64)
        position = _position(col("key"), level, col("probe"), num_bits)
        chunks = (
            keys.withColumn("probe", explode(sequence(lit(1), lit(num_probes))))
            .groupBy(floor(position / _CHUNK_BITS))
            .agg(bitmap_construct_agg(position % _CHUNK_BITS))
        )
        chunk_bitmaps = dict(chunks.collect())
        empty_chunk = bytes(_CHUNK_BITS // 8)
        bitmap = b"".join(
            chunk_bitmaps.get(chunk, empty_chunk)
            for chunk in range(math.ceil(num_bits / _CHUNK_BITS))
        )
        return cls(level, num_probes, bitmap[: num_bits // 8])

    def might_contain(self, key: Column) -> Column:
        """Test membership, with possible false positives but no false negatives."""
        # Spark constant-folds this; an array of literals would add a plan node per word.
        words_csv = ",".join(
            str(word) for (word,) in struct.iter_unpack("<q", self.bitmap)
        )
        words = split(lit(words_csv), ",").cast("array<long>")

        def is_bit_set(probe: Column) -> Column:
            position = _position(key, self.level, probe, 8 * len(self.bitmap))
            word = words[shiftright(position, 6).cast("int")]
            return getbit(word, (position % 64).cast("int")) == 1

        return forall(sequence(lit(1), lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class BloomFilterCascade:
    """A membership test that is exact for keys in the universe it was built for."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test membership: a key is in a level's set if it matches and isn't in the next set."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, universe_size: int
) -> BloomFilterCascade:
    """Build a cascade over the ``key`` column of ``members``, exact for all keys in ``universe``.

    The universe is scanned once and never shuffled. ``universe_size`` need only be a rough upper
    bound on its distinct keys: the first level is sized to produce fewer false positives than there
    are members. The cascade therefore takes about 1.44 log2(universe / members) + 6 bits per member
    key.
    """
    included, count = checkpoint_and_measure(
        members.select("key").distinct(), F.count("*")
    )
    excluded, levels = universe.select("key"), []
    error_rate = min(0.5, count / (2 * max(universe_size, 1)))
    while count:
        levels.append(BloomFilter.of(included, count, error_rate, len(levels)))
        false_positives = excluded.where(levels[-1].might_contain(col("key")))
        if len(levels) == 1:
            false_positives = false_positives.distinct().exceptAll(included)
        excluded = included
        error_rate = _LATER_LEVEL_ERROR_RATE
        included, count = checkpoint_and_measure(false_positives, F.count("*"))
    return BloomFilterCascade(tuple(levels))
