"""Exact and sketch-based distinct counts of entities, such as patients.

Exact counts aggregate per entity first, so no task ever holds a group's full set of ids. Sketches
have a bounded size and can be stored and rolled up to any coarser grain without rescanning facts.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)
from pyspark.sql.types import BinaryType, StringType

from tallyframe.functions.text import quoted
from tallyframe.model import LOCATION_LEVELS
from tallyframe.plans.aggregates import AggregateFunction, AggregatePlanner
from tallyframe.plans.calculations import Calculation
from tallyframe.plans.filters import NO_FILTER, Filter

SKETCH_SIZE = 16_384
SMALLEST_SKETCH, LARGEST_SKETCH = 2**4, 2**26

_EXACT_SET_OPERATIONS = {
    "|": operator.or_,
    "&": operator.and_,
    "-": lambda left, right: left & ~right,
}
_SKETCH_SET_OPERATIONS = {"&": theta_intersection, "-": theta_difference}


@dataclass(frozen=True)
class CountDistinct(Calculation):
    """The exact distinct count of a dimension. ``count_missing`` counts missing as one value.

    Equal values are counted separately if their ``within`` columns differ. For a location level,
    ``within`` defaults to the ancestor levels that are present in the schema.
    """

    dimension: str
    filter: Filter = NO_FILTER
    count_missing: bool = False
    within: Sequence[str] | None = None
    zero_in_formulas = True

    def _value(self, planner: AggregatePlanner) -> Column:
        ancestors = (
            LOCATION_LEVELS[: LOCATION_LEVELS.index(self.dimension)]
            if self.dimension in LOCATION_LEVELS
            else ()
        )
        ancestor_columns = [
            level for level in ancestors if level in planner.schema.names
        ]
        per_entity = planner.per(
            self.dimension, ancestor_columns if self.within is None else self.within
        )
        weight = (
            lit(1)
            if self.count_missing
            else per_entity.detail_value.isNotNull().cast("int")
        )
        return per_entity.reduce(F.sum(when(per_entity.count().isNotNull(), weight)))


@dataclass(frozen=True)
class EntityCount(Calculation):
    """The number of entities whose per-entity ``totals`` satisfy ``condition``.

    ``condition`` receives the totals as keyword arguments.
    """

    dimension: str
    totals: Mapping[str, Calculation]
    condition: Callable[..., Column]
    filter: Filter = NO_FILTER

    def _value(self, planner: AggregatePlanner) -> Column:
        per_entity = planner.per(self.dimension)
        is_match = self.condition(
            **{name: total.operand(per_entity) for name, total in self.totals.items()}
        )
        has_facts = array_contains(
            array(*[t.has_facts(per_entity) for t in self.totals.values()]), True
        )
        return per_entity.reduce(
            count_if(per_entity.detail_value.isNotNull() & has_facts & is_match)
        )


class EntitySet:
    """A set of entities supporting union (``|``), intersection (``&``) and difference (``-``)."""

    def __or__(self, other: EntitySet) -> EntitySet:
        return _SetOperation("|", self, other)

    def __and__(self, other: EntitySet) -> EntitySet:
        return _SetOperation("&", self, other)

    def __sub__(self, other: EntitySet) -> EntitySet:
        return _SetOperation("-", self, other)


@dataclass(frozen=True)
class Cohort(EntitySet):
    """The entities with at least one fact matching the filter."""

    filter: Filter


@dataclass(frozen=True)
class _SetOperation(EntitySet):
    symbol: str
    left: EntitySet
    right: EntitySet


def _evaluate(
    entities: EntitySet,
    evaluate_cohort: Callable[[Filter], Column],
    operations: Mapping[str, Callable],
) -> Column:
    if isinstance(entities, Cohort):
        return evaluate_cohort(entities.filter)
    left, right = (
        _evaluate(side, evaluate_cohort, operations)
        for side in (entities.left, entities.right)
    )
    return operations[entities.symbol](left, right)


@dataclass(frozen=True)
class SetSize(Calculation):
    """The exact size of a set of entities; 0 if it is empty."""

    dimension: str
    entities: EntitySet
    filter: Filter = NO_FILTER

    def _value(self, planner: AggregatePlanner) -> Column:
        per_entity = planner.per(self.dimension)
        is_member = _evaluate(
            self.entities,
            lambda cohort: per_entity.where(cohort).count().isNotNull(),
            _EXACT_SET_OPERATIONS,
        )
        return per_entity.reduce(
            count_if(per_entity.detail_value.isNotNull() & is_member)
        )


@cache
def _bind_sketch_size(
    function: Callable[..., Column], keyword: str, size: int
) -> AggregateFunction:
    """Bind a size to a sketch function. Cached so that identical sketches are computed once."""
    if size.bit_count() != 1 or not SMALLEST_SKETCH <= size <= LARGEST_SKETCH:
        raise ValueError(f"A sketch size is a power of two from 16 to 2^26, not {size}")
    return partial(function, **{keyword: size.bit_length() - 1})


def _hll_union(sketches: Column) -> Column:
    """Merge HLL sketches, returning null if there are none.

    Spark's empty union produces a sketch with a size that later unions would reject.
    """
    return when(count(sketches) > 0, hll_union_agg(sketches))


@dataclass(frozen=True)
class _Sketch(Calculation):
    dimension: str
    filter: Filter = NO_FILTER
    size: int = SKETCH_SIZE

    def _sketch(
        self,
        planner: AggregatePlanner,
        build: AggregateFunction,
        merge: AggregateFunction,
    ) -> Column:
        data_type = planner.schema[self.dimension].dataType
        value = quoted(self.dimension)
        if isinstance(data_type, StringType):
            value = f"nullif({value}, '')"
        return planner.of(
            merge if isinstance(data_type, BinaryType) else build, value, merge
        )


class HllSketch(_Sketch):
    """A HyperLogLog sketch of a dimension's values, or the union of a column of such sketches."""

    def _value(self, planner: AggregatePlanner) -> Column:
        return self._sketch(
            planner,
            _bind_sketch_size(hll_sketch_agg, "lgConfigK", self.size),
            _hll_union,
        )


class ApproxCountDistinct(HllSketch):
    """The number of distinct values, estimated from an ``HllSketch``."""

    def _value(self, planner: AggregatePlanner) -> Column:
        return coalesce(hll_sketch_estimate(super()._value(planner)), lit(0))


class ThetaSketch(_Sketch):
    """Like ``HllSketch`` but larger, and able to estimate intersections and differences."""

    def _value(self, planner: AggregatePlanner) -> Column:
        build = _bind_sketch_size(theta_sketch_agg, "lgNomEntries", self.size)
        return self._sketch(
            planner,
            build,
            _bind_sketch_size(theta_union_agg, "lgNomEntries", self.size),
        )


@dataclass(frozen=True)
class ApproxSetSize(Calculation):
    """The size of a set of entities, estimated from a ``ThetaSketch`` of each cohort."""

    dimension: str
    entities: EntitySet
    filter: Filter = NO_FILTER
    size: int = SKETCH_SIZE

    def _value(self, planner: AggregatePlanner) -> Column:
        def build_sketch(cohort: Filter) -> Column:
            return ThetaSketch(self.dimension, cohort, self.size).column(planner)

        operations = _SKETCH_SET_OPERATIONS | {
            "|": _bind_sketch_size(theta_union, "lgNomEntries", self.size)
        }
        return theta_sketch_estimate(_evaluate(self.entities, build_sketch, operations))
