"""Word shingle sets and their HyperMinHash sketches (Yu and Weber, 2017).

The top 8 bits of a shingle's hash select one of 256 buckets. Each bucket stores its minimum hash as
a 16-bit floating-point number: 6 bits for the leading zero count, plus the 10 bits after the first
set bit. The sketch is a quarter of the size of plain MinHash and needs one hash per shingle.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 2**BUCKET_BITS
REGISTER_TYPE = np.dtype("<u2")

_FRACTION_BITS = 53
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
# Asymptotic register collision probability for disjoint sets of equal size, from the paper.
_COLLISION_PROBABILITY = 0.169919487159739 / 2**MANTISSA_BITS


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _ODD_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def _build_densification_order() -> np.ndarray:
    """Build a [source, target] bucket table packing each source's probe rank with its index."""
    hashes = _mix_hashes(_mix_hashes(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)))
    hashes = hashes.reshape(BUCKETS, BUCKETS)
    np.fill_diagonal(hashes, 0)
    ranks = hashes.argsort(axis=0).argsort(axis=0)
    return (ranks * BUCKETS + np.arange(BUCKETS)[:, None]).astype(np.uint16)


_DENSIFICATION_ORDER = _build_densification_order()


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's ``width``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words yields one shingle; a text with no words yields none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - width, 0) + 1
    shingles = hashes[:num_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = _mix_hashes(shingles) + hashes[offset : offset + num_shingles]
    shingles = np.sort(_mix_hashes(shingles))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for the output of ``shingle_set``. Empty buckets are 0."""
    bucket_offsets = np.searchsorted(shingles, _BUCKET_STARTS)
    is_nonempty = bucket_offsets < np.append(bucket_offsets[1:], len(shingles))
    min_hashes = (
        shingles[bucket_offsets[is_nonempty]]
        << np.uint64(BUCKET_BITS)
        >> np.uint64(64 - _FRACTION_BITS)
    )
    fraction, bit_length = np.frexp(min_hashes | np.uint64(1))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(BUCKETS, REGISTER_TYPE)
    registers[is_nonempty] = (
        _FRACTION_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from non-empty ones in a fixed per-bucket order (Shrivastava, 2017).

    LSH banding requires this: short texts would otherwise match wherever both have empty buckets.
    """
    nonempty_buckets = np.flatnonzero(registers)
    if len(nonempty_buckets) in (0, BUCKETS):
        return registers
    return registers[
        _DENSIFICATION_ORDER.take(nonempty_buckets, axis=0).min(axis=0) % BUCKETS
    ]


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity to each other set and the number of buckets used.

    Registers are truncated, so distinct hashes can collide. The expected collision count, which
    decreases as the set sizes diverge, is subtracted from the matches. All sets must be non-empty.
    """
    num_used_buckets = np.count_nonzero(other_registers | registers, axis=1)
    matches = num_used_buckets - np.count_nonzero(other_registers != registers, axis=1)
    size_ratio = other_sizes / size
    collisions = (
        num_used_buckets
        * _COLLISION_PROBABILITY
        * 4
        * size_ratio
        / (1 + size_ratio) ** 2
    )
    return np.maximum(matches - collisions, 0) / num_used_buckets, num_used_buckets


def band_width(threshold: float, max_false_negative_rate: float) -> int:
    """Return the most registers per band that meet the false negative limit at ``threshold``."""
    false_negative_rates = {
        width: (1 - threshold**width) ** (BUCKETS // width)
        for width in range(1, BUCKETS)
    }
    return max(
        (
            width
            for width, rate in false_negative_rates.items()
            if rate <= max_false_negative_rate
        ),
        default=1,
    )
