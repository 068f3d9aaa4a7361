"""Executor-side helpers for finding duplicate windows (fixed-length byte sequences).

Texts are segmented by minimizers (Roberts et al., "Reducing storage requirements for biological
sequence comparison", 2004). A window's anchor is the minimum hash of its k-grams, and a segment is
a run of windows with the same anchor. Identical windows have the same anchor at any position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_128_digest

from tallyframe.llm.columns import to_bytes_and_offsets
from tallyframe.llm.suffix_array import find_runs, runs, build_suffix_arrays

SEGMENT_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "length": pa.int32(),
        "anchor": pa.int64(),
        "recurs": pa.bool_(),
        "digest": pa.binary(),
    }
)

_WINDOWS_PER_CHUNK = 2**16
_WINDOWS_PER_SEGMENT = 512
_BYTES_PER_COMPARISON = 64
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. Combined ranges may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    mixed = left * np.uint64(_HASH_MULTIPLIER + 2 * covered)
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def segment_text(text: bytes, window_size: int, anchor_bytes: int) -> Iterator[tuple]:
    """Yield a text's ``SEGMENT_TYPE`` rows. Each window belongs to exactly one segment.

    ``recurs`` is true if the anchor's k-gram occurs again nearby, in which case the segment may
    contain internal duplicates.
    """
    data = np.frombuffer(text, np.uint8)
    for offset in range(0, len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
        chunk = data[offset : offset + _WINDOWS_PER_CHUNK + window_size - 1]
        hashes = _sliding_reduce(
            chunk.astype(np.uint64), anchor_bytes, _combine_hashes
        ).view(np.int64)
        minimizers = _sliding_reduce(
            hashes, window_size - anchor_bytes + 1, lambda a, b, _: np.minimum(a, b)
        )
        run_starts, counts = find_runs(minimizers)
        anchors = minimizers[run_starts]
        candidates = np.sort(hashes[hashes <= anchors.max()])
        recurs = (
            candidates.searchsorted(anchors, "right") - candidates.searchsorted(anchors)
            > 1
        )
        columns = (
            column.tolist() for column in (run_starts + offset, counts, anchors, recurs)
        )
        for run_start, count, *anchor_fields in zip(*columns):
            for start in range(run_start, run_start + count, _WINDOWS_PER_SEGMENT):
                end = (
                    min(start + _WINDOWS_PER_SEGMENT, run_start + count)
                    + window_size
                    - 1
                )
                yield start, end - start, *anchor_fields, xxh3_128_digest(
                    text[start:end]
                )


def _find_adjacent_duplicates(
    data: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the indices in ``starts`` whose window is byte-identical to the next one."""
    width = min(window_size, _BYTES_PER_COMPARISON)
    matches = np.arange(len(starts) - 1)
    view = sliding_window_view(data, width)
    for offset in range(0, window_size, width):
        shifted = view[min(offset, window_size - width) :]
        matches = matches[
            (shifted[starts[matches]] == shifted[starts[matches + 1]]).all(axis=1)
        ]
    return matches


def find_repeated_spans(
    segments: pa.Array,
    copy_counts: np.ndarray,
    group_bounds: np.ndarray,
    window_size: int,
) -> pa.ListArray:
    """Return the spans (``start``, ``end``) covered by duplicate windows in each segment.

    Segments between consecutive ``group_bounds`` share a suffix array, in which identical windows
    are adjacent. Each segment must be at least one window long; ``copy_counts`` gives the number
    of occurrences it represents.
    """
    data, offsets = to_bytes_and_offsets(segments)
    segment_ids = np.arange(len(segments)).repeat(np.diff(offsets))
    suffixes = build_suffix_arrays(data, offsets[group_bounds])
    starts = suffixes[suffixes + window_size <= offsets[segment_ids[suffixes] + 1]]
    is_repeated = copy_counts[segment_ids[starts]] > 1
    matches = _find_adjacent_duplicates(data, starts, window_size)
    is_repeated[matches] = is_repeated[matches + 1] = True

    first_pos = last_pos = positions = np.sort(starts[is_repeated])
    if len(positions):
        run_starts, counts = runs(
            (np.diff(positions) > window_size) | (np.diff(segment_ids[positions]) > 0)
        )
        first_pos = positions[run_starts]
        last_pos = positions[run_starts + counts - 1]
    spans = (
        np.array([first_pos, last_pos + window_size]) - offsets[segment_ids[first_pos]]
    ).astype(np.int32)
    span_structs = pa.StructArray.from_arrays(list(spans), ["start", "end"])
    return pa.ListArray.from_arrays(
        first_pos.searchsorted(offsets).astype(np.int32), span_structs
    )
