"""Non-recursive suffix array construction by grouping suffixes on their Lyndon prefixes.

Implements Baier, "Linear-time Suffix Sorting" (2016), with the second phase from Bertram,
Ellert and Fischer, "Lyndon Words Accelerate Suffix Sorting" (2021).

A group holds suffixes that start with the same Lyndon word and occupies a contiguous range of the
suffix array. The groups of a single text must be processed sequentially, so the work is vectorized
across texts: each step processes the next group of every text in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    shifts = (starts + counts - counts.cumsum()).repeat(counts)
    return shifts + np.arange(len(shifts))


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths, given a run-start flag for every item except the first."""
    bounds = np.concatenate(([True], is_run_start, [True])).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of equal values. ``values`` must not be empty."""
    return runs(values[1:] != values[:-1])


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's id is its first index in the suffix array.

    Member lists are append-only. A suffix that changes group leaves a stale entry that is skipped
    on read; each suffix causes at most one move, so the lists stay linear in size.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        size = len(symbols)
        self.of = np.empty(size, np.intp)
        self.end, self.below, self._list_start, self._list_size = np.empty(
            (4, size + 1), np.intp
        )
        self._lists = np.empty(2 * size, np.intp)
        self._used = 0
        sorted_symbols, suffixes = np.divmod(
            np.sort(symbols * size + np.arange(size)), size
        )
        starts, sizes = find_runs(sorted_symbols)
        self._open(starts, suffixes, starts, sizes)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes of the given groups, in text order within each group."""
        sizes = self._list_size[groups]
        candidates = self._lists[concat_ranges(self._list_start[groups], sizes)]
        return candidates[self.of[candidates] == groups.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, chain_lengths: np.ndarray) -> None:
        """Move suffixes to new groups at the top of their old ones, by ascending chain length."""
        old_groups = self.of[suffixes]
        keys = old_groups * len(self.of) + chain_lengths
        order = keys.argsort(kind="stable")
        starts, moved_counts = find_runs(old_groups := old_groups[order])
        split_groups = old_groups[starts]
        self.end[split_groups] = ends = self.end[split_groups] - moved_counts
        is_nonempty = ends > split_groups
        self.below[ends[is_nonempty]] = split_groups[is_nonempty]
        starts, sizes = find_runs(keys[order])
        self._open(
            concat_ranges(ends, moved_counts)[starts], suffixes[order], starts, sizes
        )

    def _open(
        self,
        groups: np.ndarray,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self._lists[self._used : self._used + len(suffixes)] = suffixes
        self._list_start[groups], self._list_size[groups] = self._used + starts, sizes
        self._used += len(suffixes)
        self.end[groups] = ends = groups + sizes
        self.below[ends] = groups
        self.of[suffixes] = groups.repeat(sizes)


class _FinalizedGroups(NamedTuple):
    """Groups whose Lyndon prefixes are maximal. Members form chains of repeats of the prefix."""

    groups: np.ndarray
    members: np.ndarray
    chain_lengths: np.ndarray
    # The next smaller suffix after each chain.
    rests: np.ndarray


def _finalize_groups(
    partition: _SuffixGroups, bounds: np.ndarray
) -> Iterator[_FinalizedGroups]:
    """Finalize each text's groups in descending order, stopping at its sentinel's group.

    Pending suffixes form a linked list in text order, so a chain's predecessor is the previous
    smaller suffix of all its members. The chain is appended to that suffix's Lyndon prefix.
    """
    prev_suffix = np.arange(-1, bounds[-1] - 1)
    next_suffix = np.arange(1, bounds[-1] + 1)
    sentinel_groups = bounds[:-1]
    groups = partition.below[bounds[1:]]
    while (is_active := groups > sentinel_groups).any():
        sentinel_groups = sentinel_groups[is_active]
        groups = groups[is_active]
        members = partition.members(groups)
        predecessors = prev_suffix[members]
        starts, sizes = runs(predecessors[1:] != members[:-1])
        prev_smaller = predecessors[starts]
        next_smaller = next_suffix[members[starts + sizes - 1]]
        next_suffix[prev_smaller], prev_suffix[next_smaller] = (
            next_smaller,
            prev_smaller,
        )
        partition.promote(prev_smaller, sizes)
        yield _FinalizedGroups(groups, members, sizes, next_smaller)
        groups = partition.below[groups]


def build_suffix_arrays(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build a suffix array for each text delimited by ``bounds`` in the byte array ``data``.

    The arrays are concatenated, delimited by the same bounds, and hold positions in ``data``.
    """
    if not len(data):
        return np.empty(0, np.intp)
    # Give each text a disjoint alphabet whose smallest symbol is its end-of-text sentinel.
    padded_bounds = bounds + np.arange(len(bounds))
    text_ids = np.arange(len(bounds) - 1).repeat(np.diff(padded_bounds))
    symbols = np.insert(data.astype(np.intp) + 1, bounds[1:], 0)
    partition = _SuffixGroups(symbols + 257 * text_ids)

    # Sort a group's members by the repeat count of its Lyndon prefix, then by the suffix after
    # the repeats. That suffix is in a lower group, whose ranks are already final.
    rank = partition.of
    for groups, members, sizes, tails in reversed(
        list(_finalize_groups(partition, padded_bounds))
    ):
        remaining_repeats = -concat_ranges(1 - sizes, sizes)
        keys = (rank[members] + remaining_repeats) * len(rank) + rank[tails].repeat(
            sizes
        )
        rank[members[keys.argsort()]] = concat_ranges(
            groups, partition.end[groups] - groups
        )

    suffix_arrays = np.empty(len(data), np.intp)
    suffix_arrays[(rank - text_ids - 1)[symbols > 0]] = np.arange(len(data))
    return suffix_arrays
