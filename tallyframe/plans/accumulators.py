"""User-defined aggregates with custom state, executed in two phases over Arrow batches.

Each task aggregates its facts into one partial state per group. Only these states are shuffled,
then merged and finalized, so a group's facts never have to be collected in a single task.
"""

from __future__ import annotations

import pickle
import sys
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from functools import reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import Any, ClassVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP = "_group"

_BYTES_PER_UPDATE = 2**25
_STATES_PER_TASK = 100_000
_STATES_PER_BATCH = 10_000


class Accumulator(ABC):
    """Base class defining how an aggregation state is initialized, updated, merged and finalized.

    The state can be any picklable object and should stay small regardless of the number of facts.
    ``update`` and ``combine`` return the new state and may mutate their first argument. The result
    must not depend on how the facts are ordered or partitioned.
    """

    # The Arrow type of the value returned by ``finish``.
    result: ClassVar[pa.DataType]

    @abstractmethod
    def reset(self) -> Any:
        """Return the initial, empty state."""

    @abstractmethod
    def update(self, state: Any, facts: pa.RecordBatch) -> Any:
        """Update the state with a non-empty batch of facts from its group."""

    @abstractmethod
    def combine(self, state: Any, other: Any) -> Any:
        """Merge two partial states of the same group."""

    @abstractmethod
    def finish(self, state: Any) -> Any:
        """Return the final result for a group with at least one fact."""


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches so that each group update processes many facts at once."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _BYTES_PER_UPDATE:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _split_by_group(facts: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    encoded = facts[GROUP].dictionary_encode()
    sorted_facts = facts.drop_columns(GROUP).take(pc.sort_indices(encoded.indices))
    counts = pc.value_counts(encoded.indices).field("counts")
    offset = 0
    for group, count in zip(encoded.dictionary.to_pylist(), counts.to_pylist()):
        yield group, sorted_facts.slice(offset, count)
        offset += count


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _STATES_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))


def accumulate(facts: DataFrame, accumulator: Accumulator, name: str) -> DataFrame:
    """Group by the string column ``GROUP`` and aggregate the other columns into ``name``."""
    state_schema = pa.schema({GROUP: pa.string(), "state": pa.binary()})
    result_schema = pa.schema({GROUP: pa.string(), name: accumulator.result})

    def aggregate_partial(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        states = {}
        for batch in _coalesce_batches(batches):
            for group, group_facts in _split_by_group(batch):
                state = states[group] if group in states else accumulator.reset()
                states[group] = accumulator.update(state, group_facts)
                if len(states) >= _STATES_PER_TASK:
                    yield from zip(states, map(cloudpickle.dumps, states.values()))
                    states = {}
        yield from zip(states, map(cloudpickle.dumps, states.values()))

    def aggregate_final(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Any]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for group, group_rows in groupby(rows, itemgetter(0)):
            states = (pickle.loads(state) for _, state in group_rows)
            yield group, accumulator.finish(reduce(accumulator.combine, states))

    return (
        facts.mapInArrow(
            lambda rows: _to_record_batches(aggregate_partial(rows), state_schema),
            from_arrow_schema(state_schema),
        )
        .repartition(GROUP)
        .sortWithinPartitions(GROUP)
        .mapInArrow(
            lambda rows: _to_record_batches(aggregate_final(rows), result_schema),
            from_arrow_schema(result_schema),
        )
    )


class WeeklyStreaks(Accumulator):
    """Find streaks of weeks (starting Monday) with a ``real_date``. The state is the set of weeks.

    Returns the number of ``weeks``, the ``longest_streak`` of consecutive weeks, its first Monday
    as ``streak_start`` (the earliest if tied), and the ``longest_gap`` between two streaks.
    """

    result = pa.struct(
        {
            "weeks": pa.int64(),
            "longest_streak": pa.int64(),
            "streak_start": pa.date32(),
            "longest_gap": pa.int64(),
        }
    )
    # The Monday of the week containing the Unix epoch, which is day 0 for Arrow dates.
    _FIRST_MONDAY = date(1969, 12, 29)

    def reset(self) -> set[int]:
        return set()

    def update(self, state: set[int], facts: pa.RecordBatch) -> set[int]:
        epoch_days = facts["real_date"].unique().view(pa.int32()).to_pylist()
        state.update((day + 3) // 7 for day in epoch_days)
        return state

    def combine(self, state: set[int], other: set[int]) -> set[int]:
        state |= other
        return state

    def finish(self, state: set[int]) -> tuple[int, int, date, int]:
        weeks = sorted(state)
        streak_starts = [week for week in weeks if week - 1 not in state]
        streak_ends = [week for week in weeks if week + 1 not in state]
        start, end = max(
            zip(streak_starts, streak_ends), key=lambda streak: streak[1] - streak[0]
        )
        longest_gap = max(
            (curr - prev - 1 for prev, curr in pairwise(weeks)), default=0
        )
        return (
            len(weeks),
            end - start + 1,
            self._FIRST_MONDAY + timedelta(weeks=start),
            longest_gap,
        )
