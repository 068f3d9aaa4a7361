"""Grouping keys for queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, year
from pyspark.sql.types import StringType, StructType

from tallyframe.functions.calendars import Calendar, DateBuckets
from tallyframe.functions.text import as_column, blank_to_null
from tallyframe.plans.filters import NO_FILTER, Filter, Interval, Or, has


@dataclass(frozen=True)
class Group(ABC):
    """A grouping key column in a query result.

    With ``total``, the result also includes rollup rows across this key and all following keys.
    These are aggregated from the facts, so ratios and distinct counts remain correct.
    """

    name: str
    _: KW_ONLY
    total: bool = False

    @abstractmethod
    def key(self, schema: StructType) -> Column:
        """Return the grouping key expression."""

    @property
    def filter(self) -> Filter:
        """A filter matching the facts included in this grouping."""
        return NO_FILTER


@dataclass(frozen=True, kw_only=True)
class Dimension(Group):
    """Group by a fact column. A multi-valued column counts a fact once per distinct element.

    ``include_null`` keeps facts whose value is missing. ``include_all`` also returns groups whose
    facts are not used by any of the query's fields.
    """

    include_null: bool = True
    include_all: bool = False

    def key(self, schema: StructType) -> Column:
        column = as_column(self.name)
        is_string = isinstance(schema[self.name].dataType, StringType)
        return blank_to_null(column) if is_string else column

    @property
    def filter(self) -> Filter:
        return NO_FILTER if self.include_null else has(self.name)


@dataclass(frozen=True)
class Period(Group):
    """Group by the calendar bucket of a fact's date, keyed by the bucket's start date."""

    calendar: Calendar

    def key(self, schema: StructType) -> Column:
        return self.calendar.start(col("real_date"))

    @property
    def filter(self) -> Filter:
        if isinstance(self.calendar, DateBuckets):
            return Or(Interval(*bounds) for bounds in self.calendar.intervals)
        return NO_FILTER


@dataclass(frozen=True, eq=False)
class ComputedGroup(Group):
    """Group by an arbitrary expression, such as the year or the period within the year."""

    value: Column

    def key(self, schema: StructType) -> Column:
        return self.value


@dataclass(frozen=True, eq=False)
class LookupGroup(Group):
    """Group by a column of a lookup ``table``, which must have no duplicate rows.

    The table's other columns are fact dimensions and form the join key. A fact counts toward every
    matching lookup value, and unmatched facts are dropped. The join runs after the facts are
    aggregated. Totals over this group are not supported.
    """

    table: DataFrame

    def key(self, schema: StructType) -> Column:
        join_columns = self.table.drop(self.name).columns
        return struct(
            *[Dimension(name).key(schema).alias(name) for name in join_columns]
        )

    def look_up(self, df: DataFrame, join_key: str) -> DataFrame:
        """Inner join to the lookup table, replacing ``join_key`` with each matching value."""
        lookup_df = self.table.select(self.key(self.table.schema), as_column(self.name))
        joined_df = df.join(lookup_df.toDF(join_key, "_value"), join_key)
        return joined_df.withColumn(join_key, col("_value")).drop("_value")


def calendar_year(total: bool = False) -> Group:
    """Group by the year of a fact's date, as the integer column ``calendar_year``."""
    return ComputedGroup("calendar_year", year("real_date"), total=total)


def as_groups(groups: Sequence[Group | str]) -> list[Group]:
    """Convert column names to ``Dimension`` groups, leaving existing groups unchanged."""
    return [Dimension(group) if isinstance(group, str) else group for group in groups]


def group_names(groups: Sequence[Group | str]) -> list[str]:
    """Return the output column names of the given groups."""
    return [group.name for group in as_groups(groups)]
