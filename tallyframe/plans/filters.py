"""Row filters: predicate trees on dimensions and dates, combined with ``&``, ``|`` and ``~``.

Predicates never evaluate to null, so every row matches either a filter or its negation. They
compare the stored columns directly, which enables predicate pushdown.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, reduce
from itertools import batched, count
from operator import and_, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, coalesce, col, exists, lit, size, when
from pyspark.sql.types import ArrayType, DateType, StringType, StructType

from tallyframe.functions.text import as_column, distinct_non_empty
from tallyframe.model import MONTH_COLUMN
from tallyframe.operators.lists import with_membership_flags
from tallyframe.operators.rows import blanks_to_null

_MAX_PUSHDOWN_PATHS = 100
_LOOKUP_ID_COUNTER = count()


class Filter(ABC):
    """Base class for predicates on fact rows."""

    @abstractmethod
    def condition(self, schema: StructType) -> Column:
        """Return the predicate as a non-null boolean column for the given schema."""

    @property
    def is_empty(self) -> bool:
        """Whether the filter has no predicates. If so, it matches all rows, even when negated."""
        return False

    @property
    def is_valid(self) -> bool:
        """False if the filter has a date range that starts after it ends."""
        return True

    @property
    def lists(self) -> tuple[InLookupTable, ...]:
        """The lookups in this filter, which need flag columns; see ``add_lookup_flags``."""
        return ()

    @property
    def without_lists(self) -> Filter:
        """A filter that matches a superset of the rows and needs no lookup flags."""
        return NO_FILTER if self.lists else self

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the matching rows, or an empty DataFrame if the filter is invalid."""
        if self.is_empty:
            return df
        if not self.is_valid:
            return df.where(lit(False))
        if missing_lookups := [
            lookup for lookup in self.lists if lookup.mark not in df.columns
        ]:
            flagged_df = add_lookup_flags(self.without_lists.apply(df), missing_lookups)
            return self.apply(flagged_df).drop(
                *[lookup.mark for lookup in missing_lookups]
            )
        return df.where(self.condition(df.schema))

    def __and__(self, other: Filter) -> Filter:
        return (
            other if self.is_empty else self if other.is_empty else And([self, other])
        )

    def __or__(self, other: Filter) -> Filter:
        return Or([self, other])

    def __invert__(self) -> Filter:
        return Not(self)


@dataclass(frozen=True)
class In(Filter):
    """Match rows whose dimension is in ``values``; ``""`` and None match a missing value.

    A multi-valued dimension matches if any of its elements does.
    """

    dimension: str
    values: Iterable[object]

    def __post_init__(self) -> None:
        object.__setattr__(self, "values", tuple(self.values))

    def condition(self, schema: StructType) -> Column:
        column = as_column(self.dimension)
        data_type = schema[self.dimension].dataType
        non_empty_values = [value for value in self.values if value not in ("", None)]
        if not non_empty_values:
            is_match = lit(False)
        elif isinstance(data_type, ArrayType):
            is_match = arrays_overlap(column, lit(non_empty_values)).eqNullSafe(True)
        else:
            is_match = column.isNotNull() & column.isin(non_empty_values)
        if len(non_empty_values) == len(self.values):
            return is_match
        is_match |= column.isNull()
        if isinstance(data_type, ArrayType):
            return is_match | (size(distinct_non_empty(column)) == 0)
        return (
            is_match | (column == "") if isinstance(data_type, StringType) else is_match
        )


@dataclass(frozen=True)
class Interval(Filter):
    """Match facts in the date range ``[start, end)``; None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def through(cls, first_day: date | None, last_day: date) -> Interval:
        """Create an interval with an inclusive end date."""
        return cls(first_day, last_day + timedelta(days=1))

    @property
    def last(self) -> date | None:
        """The last day inside the interval."""
        return self.end and self.end - timedelta(days=1)

    @property
    def is_valid(self) -> bool:
        return self.start is None or self.end is None or self.start <= self.end

    def holds(self, day: Column) -> Column:
        """Return a boolean column that is true if ``day`` is in the interval."""
        in_range = day.isNotNull()
        if self.start:
            in_range &= day >= self.start
        if self.end:
            in_range &= day < self.end
        return in_range

    def keep(self, day: Column) -> Column:
        """Return ``day`` if it is in the interval, otherwise null."""
        return when(self.holds(day), day)

    def condition(self, schema: StructType) -> Column:
        in_range = self.holds(col("real_date"))
        if MONTH_COLUMN in schema.names and isinstance(
            schema[MONTH_COLUMN].dataType, DateType
        ):
            # Logically redundant, but partition pruning needs a predicate on the partition column.
            months = Interval(self.start and self.start.replace(day=1), self.end)
            in_range &= months.holds(col(MONTH_COLUMN))
        return in_range


@dataclass(frozen=True)
class Regex(Filter):
    """Match rows where the pattern occurs in the dimension's value or in any of its elements."""

    dimension: str
    pattern: str

    def condition(self, schema: StructType) -> Column:
        def matches(text: Column) -> Column:
            return text.isNotNull() & (text != "") & text.rlike(self.pattern)

        column = as_column(self.dimension)
        if isinstance(schema[self.dimension].dataType, ArrayType):
            return column.isNotNull() & exists(column, matches)
        return matches(column.cast("string"))


@dataclass(frozen=True, eq=False)
class Where(Filter):
    """Match rows on an arbitrary Spark condition, treating null as false."""

    test: Column

    def condition(self, schema: StructType) -> Column:
        return coalesce(self.test, lit(False))


@dataclass(frozen=True, eq=False)
class InLookupTable(Filter):
    """Match facts at or below any location in a lookup table.

    The table can be any size and mix hierarchy depths. Its columns are single-valued dimensions.
    A fact matches if it equals an entry on every level that the entry specifies; entries that
    specify none are ignored. Nulls and empty strings are wildcards, unless ``blank_is_missing``
    is set, in which case an empty string matches a missing value.
    """

    entries: DataFrame
    blank_is_missing: bool = False

    @cached_property
    def mark(self) -> str:
        """The name of the flag column indicating whether a row matches the lookup table."""
        return f"_listed{next(_LOOKUP_ID_COUNTER)}"

    @property
    def lists(self) -> tuple[InLookupTable, ...]:
        return (self,)

    def usable_entries(self) -> DataFrame:
        """Return the entries that specify at least one level, with unspecified levels as null."""
        columns_to_normalize = () if self.blank_is_missing else self.entries.columns
        return blanks_to_null(self.entries, columns_to_normalize).dropna(how="all")

    def condition(self, schema: StructType) -> Column:
        return col(self.mark)


def add_lookup_flags(df: DataFrame, lookups: Iterable[InLookupTable]) -> DataFrame:
    """Add the flag columns that the lookup filters need, using at most two joins in total."""
    entries = {
        lookup.mark: lookup.usable_entries() for lookup in dict.fromkeys(lookups)
    }
    return with_membership_flags(df, entries) if entries else df


@dataclass(frozen=True)
class Not(Filter):
    """Match rows that do not match ``inner``."""

    inner: Filter

    @property
    def is_empty(self) -> bool:
        return self.inner.is_empty

    @property
    def lists(self) -> tuple[InLookupTable, ...]:
        return self.inner.lists

    def condition(self, schema: StructType) -> Column:
        return lit(True) if self.is_empty else ~self.inner.condition(schema)


@dataclass(frozen=True)
class _CompoundFilter(Filter):
    parts: Iterable[Filter]

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "parts", tuple(p for p in self.parts if not p.is_empty)
        )

    @property
    def is_empty(self) -> bool:
        return not self.parts

    @property
    def is_valid(self) -> bool:
        return all(part.is_valid for part in self.parts)

    @property
    def lists(self) -> tuple[InLookupTable, ...]:
        return tuple(lookup for part in self.parts for lookup in part.lists)

    def _join(
        self, schema: StructType, operation: Callable[[Column, Column], Column]
    ) -> Column:
        """Combine conditions pairwise; a chain of thousands would overflow the planner's stack."""
        conditions = [part.condition(schema) for part in self.parts] or [lit(True)]
        while len(conditions) > 1:
            conditions = [reduce(operation, pair) for pair in batched(conditions, 2)]
        return conditions[0]


class And(_CompoundFilter):
    """Match rows that satisfy every child filter. Empty filters are ignored."""

    @property
    def without_lists(self) -> Filter:
        return And(part.without_lists for part in self.parts)

    def condition(self, schema: StructType) -> Column:
        return self._join(schema, and_)


class Or(_CompoundFilter):
    """Match rows that satisfy any child filter. Empty filters are ignored."""

    def condition(self, schema: StructType) -> Column:
        return self._join(schema, or_)


NO_FILTER = And([])
MATCH_NONE = In("field", [])
ALL_TIME = Interval()


def equals(dimension: str, value: object) -> Filter:
    """Match rows where the dimension equals ``value``."""
    return In(dimension, [value])


def has(dimension: str) -> Filter:
    """Match rows where the dimension is not missing."""
    return ~equals(dimension, None)


def field(*names: str) -> Filter:
    """Match facts for any of the given fields."""
    return In("field", names)


def source(*names: str) -> Filter:
    """Match facts from any of the given sources."""
    return In("source", names)


def on_paths(*paths: Mapping[str, str | None]) -> Filter:
    """Match facts at or below any location path, each mapping some hierarchy levels to values.

    Up to ``_MAX_PUSHDOWN_PATHS`` paths become predicates that can be pushed down. Larger inputs
    become an ``InLookupTable`` filter backed by a DataFrame in the active session.
    """
    non_empty_paths = [path for path in paths if path]
    if len(non_empty_paths) <= _MAX_PUSHDOWN_PATHS:
        return Or(
            And(equals(level, name) for level, name in path.items())
            for path in non_empty_paths
        )
    levels = dict.fromkeys(level for path in non_empty_paths for level in path)
    entries = {
        level: [
            path[level] or "" if level in path else None for path in non_empty_paths
        ]
        for level in levels
    }
    return InLookupTable(
        SparkSession.active().createDataFrame(pa.table(entries)), blank_is_missing=True
    )


def _candidate_fields(test: Filter) -> set[object] | None:
    """Return the fields that the filter can match, or None if it might match any field."""
    if isinstance(test, In) and test.dimension == "field":
        return set(test.values)
    child_fields = (
        list(map(_candidate_fields, test.parts))
        if isinstance(test, _CompoundFilter)
        else []
    )
    constraints = [fields for fields in child_fields if fields is not None]
    if constraints and isinstance(test, And):
        return set.intersection(*constraints)
    return (
        set.union(*constraints) if constraints and constraints == child_fields else None
    )


def union(filters: Iterable[Filter]) -> Filter:
    """Match rows that satisfy any filter. Unlike in ``Or``, an empty filter matches all rows.

    Spark pushes down an OR only if it can push down every branch, so the candidate fields are
    also added as a separate predicate.
    """
    distinct = list(dict.fromkeys(filters)) or [MATCH_NONE]
    if any(part.is_empty for part in distinct):
        return NO_FILTER
    exact_filter = Or(distinct)
    fields = _candidate_fields(Or(distinct))
    if fields is None:
        return exact_filter
    field_filter = In("field", sorted(fields, key=str))
    return (
        field_filter
        if all(isinstance(part, In) for part in distinct)
        else field_filter & exact_filter
    )
