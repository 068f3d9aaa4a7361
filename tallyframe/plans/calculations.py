"""Calculations: aggregate definitions for result columns, each with its own filter.

They work on both raw facts and pre-aggregated rows. Unless documented otherwise, a calculation
returns null, not 0, for a group with no matching facts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cache
from types import MappingProxyType
from typing import ClassVar, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    least,
    lit,
    max_by,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from tallyframe.functions.calendars import Calendar
from tallyframe.functions.numbers import finite_or_null
from tallyframe.plans.accumulators import Accumulator
from tallyframe.plans.aggregates import AggregateFunction, AggregatePlanner
from tallyframe.plans.filters import NO_FILTER, Filter, Where, field
from tallyframe.plans.formulas import Expression


class Calculation(ABC):
    """Base class for aggregations that produce one value per group."""

    filter: Filter
    # Whether formulas coalesce the value to 0 when no facts match.
    zero_in_formulas: ClassVar[bool] = False

    @abstractmethod
    def _value(self, planner: AggregatePlanner) -> Column:
        """Build the value expression from a planner that already has the filter applied."""

    def column(self, planner: AggregatePlanner) -> Column:
        """Return the expression for the result column."""
        return self._value(planner.where(self.filter))

    def operand(self, planner: AggregatePlanner) -> Column:
        """Return the expression to use as a formula operand."""
        value = self.column(planner)
        return coalesce(value, lit(0)) if self.zero_in_formulas else value

    def has_facts(self, planner: AggregatePlanner) -> Column:
        """Return a boolean column that is true if any fact contributes to the value."""
        return self.column(planner).isNotNull()

    def facts_used(self, schema: StructType) -> Filter:
        """Return a filter matching the facts that this calculation reads."""
        planner = AggregatePlanner(schema)
        self.column(planner)
        return planner.facts_used()

    def where(self, extra_filter: Filter) -> Self:
        """Return a copy of this calculation with an additional filter."""
        return replace(self, filter=self.filter & extra_filter)


@dataclass(frozen=True)
class _FilteredCalculation(Calculation):
    filter: Filter = NO_FILTER


class Sum(_FilteredCalculation):
    """The sum of the values."""

    zero_in_formulas = True

    def _value(self, planner: AggregatePlanner) -> Column:
        return planner.sum()


class Count(_FilteredCalculation):
    """The number of facts, or 0 if none match."""

    def _value(self, planner: AggregatePlanner) -> Column:
        return coalesce(planner.count(), lit(0))

    def has_facts(self, planner: AggregatePlanner) -> Column:
        return self.column(planner) > 0


class StoredRows(Count):
    """The number of stored rows, regardless of how many facts each one aggregates."""

    def _value(self, planner: AggregatePlanner) -> Column:
        return planner.of(count, "1", combine=F.sum)


class Average(_FilteredCalculation):
    """The mean of the fact values."""

    def _value(self, planner: AggregatePlanner) -> Column:
        return try_divide(planner.sum(), planner.count())


class Min(_FilteredCalculation):
    """The minimum pre-aggregated sum across stored rows."""

    def _value(self, planner: AggregatePlanner) -> Column:
        return planner.of(F.min, planner.measure("sum"))


class Max(_FilteredCalculation):
    """The maximum pre-aggregated sum across stored rows."""

    def _value(self, planner: AggregatePlanner) -> Column:
        return planner.of(F.max, planner.measure("sum"))


class RawMin(_FilteredCalculation):
    """The minimum value across individual facts."""

    def _value(self, planner: AggregatePlanner) -> Column:
        return planner.of(F.min, planner.measure("min"))


class RawMax(_FilteredCalculation):
    """The maximum value across individual facts."""

    def _value(self, planner: AggregatePlanner) -> Column:
        return planner.of(F.max, planner.measure("max"))


class FirstDate(_FilteredCalculation):
    """The earliest date with a fact."""

    def _value(self, planner: AggregatePlanner) -> Column:
        return planner.of(F.min, "real_date")


class LastDate(_FilteredCalculation):
    """The latest date with a fact."""

    def _value(self, planner: AggregatePlanner) -> Column:
        return planner.of(F.max, "real_date")


class AverageOverTime(_FilteredCalculation):
    """The average daily sum from the first to the last fact date, for values repeated daily."""

    def _value(self, planner: AggregatePlanner) -> Column:
        return planner.sum() / (
            datediff(LastDate().column(planner), FirstDate().column(planner)) + 1
        )


@dataclass(frozen=True)
class AverageOverSequence(Calculation):
    """The sum of ``values`` divided by the number of reports.

    The ``counter`` facts hold report sequence numbers, which increase by ``step``.
    """

    values: Filter
    counter: Filter
    step: float = 1
    filter: Filter = NO_FILTER

    def _value(self, planner: AggregatePlanner) -> Column:
        counter_range = RawMax(self.counter).column(planner) - RawMin(
            self.counter
        ).column(planner)
        return try_divide(
            Sum(self.values).operand(planner), counter_range / self.step + 1
        )


@dataclass(frozen=True)
class LastValue(Calculation):
    """The value of ``inner`` on the latest date for which it has matching facts.

    A total row uses its own latest date, so it may differ from the sum of its detail rows.
    """

    inner: Calculation
    filter: Filter = NO_FILTER

    @property
    def zero_in_formulas(self) -> bool:
        return isinstance(self.inner, Sum | Count)

    def _value(self, planner: AggregatePlanner) -> Column:
        daily = planner.per("real_date")
        report_date = when(self.inner.has_facts(daily), daily.detail_value)
        return daily.reduce(max_by(self.inner.column(daily), report_date))


@dataclass(frozen=True, eq=False)
class Formula(Calculation):
    """An arithmetic expression over ``inputs``. Any other name resolves to the sum of that field.

    Sums and counts with no matching facts are treated as 0. The result is null if no input has
    matching facts, or on division by zero.
    """

    text: str
    inputs: Mapping[str, Calculation] = MappingProxyType({})
    filter: Filter = NO_FILTER

    def _input(self, name: str) -> Calculation:
        return self.inputs.get(name) or Sum(field(name))

    def _value(self, planner: AggregatePlanner) -> Column:
        resolve_operand = cache(lambda name: self._input(name).operand(planner))
        return Expression(self.text).column(resolve_operand).cast("double")

    def column(self, planner: AggregatePlanner) -> Column:
        return when(self.has_facts(planner), self.operand(planner))

    # Formulas may share inputs. Inlining each use would grow the plan exponentially with depth.
    def operand(self, planner: AggregatePlanner) -> Column:
        return planner.once(
            (self, "value"), lambda: self._value(planner.where(self.filter))
        )

    def has_facts(self, planner: AggregatePlanner) -> Column:
        def any_input_has_facts() -> Column:
            filtered = planner.where(self.filter)
            flags = [
                self._input(name).has_facts(filtered)
                for name in Expression(self.text).names
            ]
            return array_contains(array(lit(False), *flags), True)

        return planner.once((self, "has facts"), any_input_has_facts)


def weighted_average(values: Filter, weights: Filter) -> Formula:
    """Build a formula that divides the sum of pre-weighted values by the sum of their weights."""
    return Formula("values / weights", {"values": Sum(values), "weights": Sum(weights)})


@dataclass(frozen=True)
class ScaledSum(Calculation):
    """The sum divided by a constant."""

    filter: Filter
    divisor: float
    zero_in_formulas = True

    def _value(self, planner: AggregatePlanner) -> Column:
        return try_divide(planner.sum(), lit(self.divisor))


def in_first_subperiod(period: Calendar, part: Calendar) -> Filter:
    """Match facts in the first ``part`` of their ``period``, such as a quarter's first month."""
    day = col("real_date")
    return _in_same_subperiod(period, part, period.start(day))


def in_last_subperiod(period: Calendar, part: Calendar, as_of: date) -> Filter:
    """Match facts in the last ``part`` of their ``period``.

    For a period still in progress, use the subperiod that contains ``as_of``.
    """
    last_day = date_sub(period.end(col("real_date")), 1)
    return _in_same_subperiod(period, part, least(last_day, lit(as_of)))


def _in_same_subperiod(period: Calendar, part: Calendar, day: Column) -> Filter:
    if period.typical_days <= part.typical_days:
        return NO_FILTER
    return Where(part.start(col("real_date")) == part.start(day))


@dataclass(frozen=True)
class Rolling(_FilteredCalculation):
    """A rolling window aggregate: ``function`` over the sums of the last ``size`` periods.

    The result is null if the window is incomplete, as is any formula that references it. In a
    query with no period, and in a total over all periods, it falls back to the plain sum.
    """

    function: AggregateFunction = F.sum
    size: int = 7

    def _value(self, planner: AggregatePlanner) -> Column:
        return planner.rolling(planner.sum(), self.function, self.size)


@dataclass(frozen=True)
class RollingCalculation(Calculation):
    """Like ``Rolling``, but over any calculation, such as a formula or another rolling one."""

    inner: Calculation
    function: AggregateFunction = avg
    size: int = 7
    filter: Filter = NO_FILTER

    def _value(self, planner: AggregatePlanner) -> Column:
        return planner.rolling(self.inner.column(planner), self.function, self.size)


@dataclass(frozen=True)
class ReportCount(Calculation):
    """The number of facts that ``inner`` reads, regardless of how it aggregates them."""

    inner: Calculation
    filter: Filter = NO_FILTER

    def _value(self, planner: AggregatePlanner) -> Column:
        return Count(self.inner.facts_used(planner.schema)).column(planner)

    def has_facts(self, planner: AggregatePlanner) -> Column:
        return self.column(planner) > 0


@dataclass(frozen=True, eq=False)
class PartialAggregate:
    """An aggregate ``function`` applied to ``value``.

    Set ``combine`` if ``function`` cannot merge its own partial results.
    """

    function: AggregateFunction
    value: Column
    combine: AggregateFunction | None = None


@dataclass(frozen=True)
class CustomAggregate(Calculation):
    """A user-defined aggregate. ``finish`` receives the ``parts`` as keyword arguments."""

    parts: Mapping[str, PartialAggregate]
    finish: Callable[..., Column]
    filter: Filter = NO_FILTER

    def _value(self, planner: AggregatePlanner) -> Column:
        parts = {
            name: planner.of(part.function, part.value, part.combine)
            for name, part in self.parts.items()
        }
        return finite_or_null(self.finish(**parts))


@dataclass(frozen=True)
class AccumulatorAggregate(Calculation):
    """The result of a user-defined ``accumulator`` over ``columns``.

    ``part`` selects one field of a struct result. Calculations that differ only in ``part`` share
    accumulator state.
    """

    accumulator: Accumulator
    columns: Sequence[str]
    part: str | None = None
    filter: Filter = NO_FILTER

    def __getitem__(self, part: str) -> AccumulatorAggregate:
        return replace(self, part=part)

    def _value(self, planner: AggregatePlanner) -> Column:
        result = planner.accumulated(self.accumulator, self.columns)
        return result[self.part] if self.part else result
