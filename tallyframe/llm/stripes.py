"""Per-task steps of n-gram counting: build stripes from texts and merge them.

A stripe holds the counts of the words that follow a given n-gram prefix (Lin and Dyer,
"Data-Intensive Text Processing with MapReduce", 2010).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyframe.llm.columns import to_bytes_and_offsets
from tallyframe.llm.suffix_array import find_runs, runs

BREAKS, SPACES = ".,;:!?\n\v\f\r", " \t"
# Placeholder next word for a prefix that precedes a break or whose extension cannot be frequent.
OTHER = ""
# A stripe's words are shuffled as one delimited string, which is half the size of an array.
STRIPE_SCHEMA = "lang string, prefix string, shard int, words string, counts array<int>"
MERGED_SCHEMA = """lang string, prefix string, shard int, total long, largest long,
    extensions array<struct<word: string, count: long>>"""
# The most selective column comes first to speed up sorting.
STRIPE_KEY = ["prefix", "shard", "lang"]

_LETTER, _SPACE, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BREAK if c in BREAKS else _SPACE * (c in SPACES) for c in map(chr, range(256))
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OCCURRENCES_PER_FLUSH = 2**22


class TokenizedBatch:
    """The flattened, dictionary-encoded words of a batch with ``lang`` and ``text`` columns.

    Each text must end with a character in ``BREAKS``. ``numbers`` and ``langs`` store each word and
    its language as indices into ``vocabulary``, whose first entry is ``OTHER``.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, offsets = to_bytes_and_offsets(pc.ascii_lower(batch["text"]))
        byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        boundaries = np.flatnonzero(
            np.diff(byte_classes == _LETTER, prepend=False, append=True)
        )
        starts = boundaries[:-1:2]
        buffers = map(pa.py_buffer, (boundaries.astype(np.int32), data))
        words_and_delimiters = pa.StringArray.from_buffers(
            len(boundaries) - 1, *buffers
        )
        words = words_and_delimiters.take(2 * np.arange(len(starts)))
        langs = batch["lang"].cast(pa.string())
        encoded = pa.concat_arrays(
            [pa.array([OTHER]), langs, words]
        ).dictionary_encode()
        _, lang_ids, self.numbers = np.split(
            encoded.indices.to_numpy(), [1, 1 + len(batch)]
        )
        self.langs = lang_ids.repeat(np.diff(starts.searchsorted(offsets)))
        self.vocabulary = encoded.dictionary
        self.ends_piece = np.maximum.reduceat(byte_classes, starts) == _BREAK

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each ``length``-word n-gram's start index and a hash of its language and words."""
        count = max(len(self.numbers) - length + 1, 0)
        vocab_hashes = _hash_texts(self.vocabulary)
        hashes = vocab_hashes[self.langs[:count]] * _HASH_MULTIPLIER
        is_valid = np.ones(count, bool)
        word_hashes = vocab_hashes[self.numbers]
        for offset in range(length):
            hashes = (hashes ^ word_hashes[offset : offset + count]) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        for offset in range(length - 1):
            is_valid &= ~self.ends_piece[offset : offset + count]
        return np.flatnonzero(is_valid), hashes[is_valid]


def _hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(texts))


def bloom_filter_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return two ``PrefixFilter.table`` indices per hash. ``size`` must be a power of two."""
    return (hashes.view(np.uint32) & np.uint32(size - 1)).reshape(-1, 2)


class _PrefixOccurrences(NamedTuple):
    """The prefix occurrences in a batch.

    ``numbers`` has a row of vocabulary IDs for the language, each prefix word and the next word.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    entries: np.ndarray


@dataclass(frozen=True)
class PrefixFilter:
    """Selects which prefixes of a given ``length`` get stripes, and each stripe's shard count.

    ``table`` is a Bloom filter with one byte per slot: 0 if absent, or n for 2^(n-1) shards. It can
    only overestimate, and does so identically in all tasks, so errors affect runtime, not counts.
    """

    length: int
    table: np.ndarray

    def _look_up(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and table entries of the prefixes that match the filter."""
        if not self.length:
            return np.arange(len(words.numbers)), self.table.repeat(len(words.numbers))
        starts, hashes = words.phrases(self.length)
        entries = np.minimum(
            *self.table[bloom_filter_indices(hashes, len(self.table))].T
        )
        return starts[entries > 0], entries[entries > 0]

    def _occurrences(self, batch: pa.RecordBatch) -> _PrefixOccurrences:
        words = TokenizedBatch(batch)
        starts, entries = self._look_up(words)
        word_ids = (
            words.numbers.take(starts + offset, mode="clip")
            for offset in range(self.length + 1)
        )
        ids = np.stack([words.langs[starts], *word_ids])
        if self.length:
            # Apriori pruning: an n-gram cannot be more frequent than its (n-1)-word suffix.
            is_rare = np.diff(starts, append=-1) != 1
            ids[-1, is_rare | words.ends_piece[starts + self.length - 1]] = 0
        return _PrefixOccurrences(words.vocabulary, ids, entries)

    def stripes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``STRIPE_SCHEMA`` batches, pre-aggregated over as many texts as fit in memory."""
        buffer, buffer_size = [], 0
        for occurrences in map(self._occurrences, filter(len, batches)):
            if len(occurrences.entries):
                buffer.append(occurrences)
                buffer_size += max(
                    len(occurrences.entries), len(occurrences.vocabulary)
                )
            if buffer_size >= _OCCURRENCES_PER_FLUSH:
                yield _build_stripes(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield _build_stripes(buffer)


def _merge_vocabularies(
    parts: list[_PrefixOccurrences],
) -> tuple[_PrefixOccurrences, np.ndarray]:
    """Re-encode all occurrences against one vocabulary of the words they use, sorted by hash.

    Returns the merged occurrences and the sorted vocabulary hashes.
    """
    used_ids = [np.flatnonzero(np.bincount(part.numbers.ravel())) for part in parts]
    used_words = [
        part.vocabulary.take(local_ids) for part, local_ids in zip(parts, used_ids)
    ]
    encoded_chunks = pa.chunked_array(used_words).dictionary_encode().chunks
    hashes = _hash_texts(encoded_chunks[0].dictionary)
    order = hashes.argsort()
    ranks = order.argsort().astype(np.int32)
    remapped_ids = []
    for part, local_ids, chunk in zip(parts, used_ids, encoded_chunks):
        id_map = np.empty(len(part.vocabulary), np.int32)
        id_map[local_ids] = ranks[chunk.indices.to_numpy()]
        remapped_ids.append(id_map[part.numbers])
    entries = np.concatenate([part.entries for part in parts])
    return (
        _PrefixOccurrences(
            encoded_chunks[0].dictionary.take(order), np.hstack(remapped_ids), entries
        ),
        hashes[order],
    )


def _count_unique_columns(
    rows: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct columns of the matrix ``rows`` and their counts.

    Each column is packed into one integer key. Keys are re-indexed before they overflow 63 bits.
    """
    keys, steps = np.zeros(len(rows[0]), np.int64), []
    for row in rows:
        base, original_keys = int(row.max()) + 1, None
        if keys.max() >= 2**63 // base - 1:
            original_keys, keys = np.unique(keys, return_inverse=True)
        keys *= base
        keys += row
        steps.append((base, original_keys))
    keys.sort()
    run_starts, counts = find_runs(keys)
    keys, unpacked = keys[run_starts], []
    for base, original_keys in reversed(steps):
        keys, row = np.divmod(keys, base)
        keys = keys if original_keys is None else original_keys[keys]
        unpacked.insert(0, row.astype(np.int32))
    return unpacked, counts.astype(np.int32)


def _build_stripes(parts: list[_PrefixOccurrences]) -> pa.RecordBatch:
    """Aggregate occurrences into stripes by vocabulary ID.

    The shard is the top bits of the next word's hash, so each shard's entries are contiguous.
    """
    (vocabulary, ids, entries), hashes = _merge_vocabularies(parts)
    (*keys, entries, next_word_ids), counts = _count_unique_columns(
        [*ids[:-1], entries, ids[-1]]
    )
    shards = (hashes >> 33).astype(np.int32)[next_word_ids] >> (32 - entries)
    run_starts, _ = runs(np.diff(keys).any(axis=0) | (np.diff(shards) != 0))
    lang, *words = (vocabulary.take(row[run_starts]) for row in keys)
    offsets = np.append(run_starts, len(counts)).astype(np.int32)
    return pa.record_batch(
        {
            "lang": lang,
            "prefix": (
                pc.binary_join_element_wise(*words, " ") if words else [""] * len(lang)
            ),
            "shard": shards[run_starts],
            "words": pc.binary_join(
                pa.ListArray.from_arrays(offsets, vocabulary.take(next_word_ids)), " "
            ),
            "counts": pa.ListArray.from_arrays(offsets, counts),
        }
    )


def _sum_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    """Sum consecutive stripes with the same key into one row of ``words`` and ``counts`` lists."""
    key_changes = (
        pc.not_equal(stripes[name][1:], stripes[name][:-1]) for name in STRIPE_KEY
    )
    run_starts, run_lengths = runs(
        reduce(pc.or_, key_changes).to_numpy(zero_copy_only=False)
    )
    group_ids = np.arange(len(run_starts)).repeat(run_lengths)
    words = stripes["words"].flatten().dictionary_encode()
    keys = group_ids.repeat(stripes["words"].value_lengths().to_numpy()) << 32
    keys, inverse = np.unique(keys | words.indices.to_numpy(), return_inverse=True)
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, inverse, stripes["counts"].flatten().to_numpy())
    offsets = (keys >> 32).searchsorted(np.arange(len(run_starts) + 1)).astype(np.int32)
    merged = stripes.drop_columns(["words", "counts"]).take(run_starts)
    for name, values in {
        "words": words.dictionary.take(keys % 2**32),
        "counts": counts,
    }.items():
        merged = merged.append_column(name, pa.ListArray.from_arrays(offsets, values))
    return merged


def _summary(stripes: pa.RecordBatch, min_count: int) -> pa.RecordBatch:
    """Convert fully aggregated stripes to ``MERGED_SCHEMA`` rows."""
    words = stripes["words"].flatten()
    counts = stripes["counts"].flatten().to_numpy()
    offsets = np.append(0, stripes["counts"].value_lengths().to_numpy().cumsum())
    is_frequent = (counts >= min_count) & pc.not_equal(words, OTHER).to_numpy(
        zero_copy_only=False
    )
    max_counts = np.maximum.reduceat(counts * is_frequent, offsets[:-1])
    indices = is_frequent.nonzero()[0]
    entries = pa.StructArray.from_arrays(
        [words.take(indices), counts[indices]], ["word", "count"]
    )
    extensions = pa.ListArray.from_arrays(
        indices.searchsorted(offsets).astype(np.int32), entries
    )
    return (
        stripes.drop_columns(["words", "counts"])
        .append_column("total", pa.array(np.add.reduceat(counts, offsets[:-1])))
        .append_column("largest", pa.array(max_counts, mask=max_counts == 0))
        .append_column("extensions", extensions)
    )


def merge_sorted_stripes(
    batches: Iterable[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Sum the per-word counts of ``STRIPE_SCHEMA`` rows, which must be sorted by ``STRIPE_KEY``.

    Only one stripe is buffered between batches.
    """
    pending = []
    for batch in filter(len, batches):
        parsed = (
            batch.drop_columns(["words", "counts"])
            .append_column("words", pc.split_pattern(batch["words"], " "))
            .append_column("counts", batch["counts"].cast(pa.list_(pa.int64())))
        )
        merged = _sum_stripes(pa.concat_batches([*pending, parsed]))
        pending = [merged[-1:]]
        yield _summary(merged[:-1], min_count)
    yield from (_summary(stripe, min_count) for stripe in pending)
