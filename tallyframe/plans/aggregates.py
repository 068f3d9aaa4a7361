"""Plan the aggregates for a query's calculations and compute them in one pass over the facts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    grouping,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tallyframe.functions.text import as_column, distinct_non_empty
from tallyframe.operators.timeseries import SeriesWindow, fill_missing_periods
from tallyframe.plans.accumulators import GROUP, Accumulator, accumulate
from tallyframe.plans.filters import NO_FILTER, Filter, InLookupTable, union
from tallyframe.plans.groups import Dimension, Group, LookupGroup, Period
from tallyframe.session import checkpoint

# In a result with totals, the number of leading group keys that a row is grouped by.
DEPTH_COLUMN = "depth"
# True for aggregated rows, and null for rows added to fill missing periods.
HAS_FACTS_COLUMN = "_has_facts"

AggregateFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class _PartialAggregate:
    name: str
    of_facts: Column
    combine: AggregateFunction
    filter: Filter
    detail: str | None


@dataclass(frozen=True, eq=False)
class _DerivedStep:
    """A column derived from earlier ones; ``function``, if set, spans the last ``size`` periods."""

    name: str
    value: Column
    function: AggregateFunction | None = None
    size: int = 1


@dataclass(frozen=True)
class _AccumulatorSpec:
    accumulator: Accumulator
    columns: tuple[str, ...]
    filter: Filter


def _group_id(keys: Sequence[str], depth: int) -> Column:
    """Hash the leading keys to a 128-bit ID, so Python code need not handle every key type."""
    hash_inputs = [lit(depth), *keys[:depth], *map(isnull, keys[:depth])]
    return concat_ws(
        " ", *[F.hex(xxhash64(lit(seed), *hash_inputs)) for seed in range(2)]
    )


def _explode_key(rows: DataFrame, key: str) -> DataFrame:
    """Explode an array key into one row per element; ``<key>_copy`` is null for the first."""
    elements = posexplode_outer(distinct_non_empty(key)).alias(f"{key}_copy", key)
    rows = rows.select(
        *[as_column(name) for name in rows.columns if name != key], elements
    )
    return rows.withColumn(f"{key}_copy", when(col(f"{key}_copy") > 0, True))


@dataclass(frozen=True)
class AggregatePlanner:
    """Registers the aggregate columns that calculations request, then computes them together.

    Every aggregate can be merged from partial results. This allows totals to be rolled up from
    finer-grained rows, and keeps heavily skewed groups as cheap as any other.
    """

    schema: StructType
    filter: Filter = NO_FILTER
    detail: str | None = None
    _partials: dict[object, _PartialAggregate] = field(default_factory=dict)
    _reductions: list[Column] = field(default_factory=list)
    _steps: dict[object, _DerivedStep] = field(default_factory=dict)
    _details: dict[str, Column] = field(default_factory=dict)
    _accumulated: list[_AccumulatorSpec] = field(default_factory=list)

    def where(self, extra_filter: Filter) -> AggregatePlanner:
        """Return a view of this planner with an additional filter on the facts."""
        return replace(self, filter=self.filter & extra_filter)

    def per(self, dimension: str, within: Sequence[str] = ()) -> AggregatePlanner:
        """Aggregate per value or array element of ``dimension``; follow with ``reduce``.

        Identical non-null values are disambiguated by the parent dimensions in ``within``.
        """
        self._refuse_in_detail(f"one per {dimension}")
        name = "__".join([*within, dimension])
        value = Dimension(dimension).key(self.schema)
        parents = [Dimension(parent).key(self.schema) for parent in within]
        detail_key = (
            when(value.isNotNull(), struct(*parents, value)) if within else value
        )
        self._details[name] = detail_key
        return replace(self, detail=name)

    def _refuse_in_detail(self, operation: str) -> None:
        if self.detail:
            raise ValueError(f"A calculation per {self.detail} can't use {operation}")

    @property
    def detail_value(self) -> Column:
        """The value of the dimension passed to ``per``."""
        return col(f"_per_{self.detail}")

    def reduce(self, aggregate: Column) -> Column:
        """Register an aggregate over the rows from ``per``. It must ignore rows without facts."""
        name = f"_reduced{len(self._reductions)}"
        self._reductions.append(aggregate.alias(name))
        return col(name)

    def once(self, key: object, build: Callable[[], Column]) -> Column:
        """Memoize a column derived from aggregates, so callers with the same key share it."""
        if self.detail:
            return build()
        if (key := (key, self.filter)) not in self._steps:
            value = build()
            self._steps[key] = _DerivedStep(f"_step{len(self._steps)}", value)
        return col(self._steps[key].name)

    def rolling(self, value: Column, agg_func: AggregateFunction, size: int) -> Column:
        """Apply ``agg_func`` over the last ``size`` periods; rows with no period keep ``value``."""
        self._refuse_in_detail("a rolling one")
        step = _DerivedStep(
            f"_step{len(self._steps)}",
            when(col(HAS_FACTS_COLUMN), value),
            agg_func,
            size,
        )
        self._steps[step] = step
        return col(step.name)

    @property
    def is_rolling(self) -> bool:
        """Whether any registered step is rolling and therefore needs a row for every period."""
        return any(step.function for step in self._steps.values())

    def accumulated(self, accumulator: Accumulator, columns: Sequence[str]) -> Column:
        """Register a user-defined aggregate over the given columns; null if there are no facts."""
        self._refuse_in_detail("an accumulator")
        spec = _AccumulatorSpec(accumulator, tuple(columns), self.filter)
        if spec not in self._accumulated:
            self._accumulated.append(spec)
        return when(
            self.count().isNotNull(), col(f"_own{self._accumulated.index(spec)}")
        )

    def of(
        self,
        agg_func: AggregateFunction,
        value: Column | str,
        combine: AggregateFunction | None = None,
    ) -> Column:
        """Register ``agg_func`` over a Column or SQL ``value``; it is the default ``combine``."""
        key = (
            agg_func,
            value if isinstance(value, str) else object(),
            self.filter,
            self.detail,
        )
        if key not in self._partials:
            column = expr(value) if isinstance(value, str) else value
            if not self.filter.is_empty:
                column = when(self.filter.condition(self.schema), column)
            name = f"_part{len(self._partials)}"
            self._partials[key] = _PartialAggregate(
                name,
                agg_func(column).alias(name),
                combine or agg_func,
                self.filter,
                self.detail,
            )
        return col(self._partials[key].name)

    def measure(self, name: str) -> str:
        """Return SQL for a raw or pre-aggregated row's ``count``, ``sum``, ``min`` or ``max``."""
        if f"val_{name}" in self.schema.names:
            return f"val_{name}"
        return "1" if name == "count" else "val"

    def sum(self) -> Column:
        """Return the sum of the values, or null if there are no facts."""
        return self.of(F.sum, self.measure("sum"))

    def count(self) -> Column:
        """Return the number of facts, or null if there are none."""
        return self.of(F.sum, self.measure("count"))

    def facts_used(self) -> Filter:
        """Return a filter matching the facts needed by any aggregate registered so far."""
        return union(partial.filter for partial in self._partials.values())

    @property
    def lists(self) -> list[InLookupTable]:
        """The aggregates' lookup table filters, whose marker columns must exist on the facts."""
        return [
            lookup
            for partial in self._partials.values()
            for lookup in partial.filter.lists
        ]

    def compute(
        self,
        facts: DataFrame,
        groups: Sequence[Group],
        fill_period: Period | None = None,
    ) -> DataFrame:
        """Return one row per group and per total, with ``DEPTH_COLUMN`` and all registered columns.

        If ``fill_period`` is set, each series gets a row for every period. Formulas and rolling
        values are then applied in registration order, so each can reference earlier ones.
        """
        groups_by_key = {f"_key{i}": group for i, group in enumerate(groups)}
        keys = list(groups_by_key)
        details = self._detail_keys()
        depths = [len(groups), *(i for i, group in enumerate(groups) if group.total)]
        lookup_groups = {
            key: group
            for key, group in groups_by_key.items()
            if isinstance(group, LookupGroup)
        }
        if lookup_groups.keys() & keys[min(depths) :]:
            raise ValueError(
                "A total over a joined group would count facts more than once"
            )
        keyed_facts = facts.withColumns(
            {k: group.key(self.schema) for k, group in groups_by_key.items()} | details
        )
        rows = self._aggregate(keyed_facts, keys, list(details), depths, lookup_groups)
        if details:
            rows = self._reduce(rows, keys, list(details))
        for index, spec in enumerate(self._accumulated):
            group_ids = [
                when(col(DEPTH_COLUMN) == depth, _group_id(keys, depth))
                for depth in depths
            ]
            grouped = self._with_group_ids(
                keyed_facts, spec, keys, depths, lookup_groups
            )
            results = accumulate(grouped, spec.accumulator, f"_own{index}")
            rows = rows.join(results, coalesce(*group_ids) == col(GROUP), "left").drop(
                GROUP
            )
        rows = rows.withColumnsRenamed(
            {key: group.name for key, group in groups_by_key.items()}
        )
        if fill_period or self.is_rolling:
            rows = rows.withColumn(HAS_FACTS_COLUMN, lit(True))
        return (
            self._along_time(rows, groups, fill_period)
            if fill_period
            else self._with_steps(rows)
        )

    def _with_steps(
        self, rows: DataFrame, window: SeriesWindow | None = None
    ) -> DataFrame:
        for step in self._steps.values():
            use_window = window and step.function
            value = (
                window.rolling(step.value, step.function, step.size)
                if use_window
                else step.value
            )
            rows = rows.withColumn(step.name, value)
        return rows

    def _along_time(
        self, rows: DataFrame, groups: Sequence[Group], period: Period
    ) -> DataFrame:
        """Fill missing periods and apply the derived steps to each series.

        Per-period totals form their own series; totals across all periods are not series.
        """
        rows = checkpoint(rows)
        has_period = col(DEPTH_COLUMN) > groups.index(period)
        keys = [*(group.name for group in groups if group is not period), DEPTH_COLUMN]
        filled = fill_missing_periods(rows.where(has_period), keys, period)
        result = self._with_steps(filled, SeriesWindow(keys, [period.name]))
        if any(group.total for group in groups[: groups.index(period) + 1]):
            return result.union(self._with_steps(rows.where(~has_period)))
        return result

    def _with_group_ids(
        self,
        facts: DataFrame,
        spec: _AccumulatorSpec,
        keys: list[str],
        depths: list[int],
        lookup_groups: Mapping[str, LookupGroup],
    ) -> DataFrame:
        """Return an accumulator's input facts, repeated for each result row they contribute to."""
        rows = facts.where(spec.filter.condition(self.schema))
        rows = rows.select(*keys, *map(as_column, spec.columns))
        array_keys = [
            key for key in keys if isinstance(rows.schema[key].dataType, ArrayType)
        ]
        for key, group in lookup_groups.items():
            rows = group.look_up(rows, key)
        rows = reduce(_explode_key, array_keys, rows)

        def get_group_id(depth: int) -> Column:
            copy_flags = [f"{key}_copy" for key in keys[depth:] if key in array_keys]
            return when(
                coalesce(*copy_flags, lit(None)).isNull(), _group_id(keys, depth)
            )

        group_ids = explode(array(*map(get_group_id, depths))).alias(GROUP)
        return rows.select(group_ids, *map(as_column, spec.columns)).dropna(
            subset=GROUP
        )

    def _detail_keys(self) -> dict[str, Column]:
        """Return the ``per`` keys, nulled on facts that don't need them to reduce cardinality."""
        filters: dict[str, list[Filter]] = {}
        for partial in self._partials.values():
            if partial.detail:
                filters.setdefault(partial.detail, []).append(partial.filter)
        return {
            f"_per_{name}": when(
                union(detail_filters).condition(self.schema), self._details[name]
            )
            for name, detail_filters in filters.items()
        }

    def _aggregate(
        self,
        rows: DataFrame,
        keys: list[str],
        details: list[str],
        depths: list[int],
        lookup_groups: Mapping[str, LookupGroup],
    ) -> DataFrame:
        """Aggregate by each key prefix in ``depths``, paired with each detail key in turn."""
        measures = [partial.of_facts for partial in self._partials.values()]
        array_cols = {
            column.name
            for column in rows.schema
            if isinstance(column.dataType, ArrayType)
        }
        array_keys, array_details = (
            [n for n in names if n in array_cols] for names in (keys, details)
        )
        if array_keys or array_details or lookup_groups or len(depths) > 1:
            # Pre-aggregate before joins, explodes or grouping sets multiply the rows.
            rows = rows.groupBy(*keys, *details).agg(*measures)
            measures = [
                p.combine(col(p.name)).alias(p.name) for p in self._partials.values()
            ]
        for key, group in lookup_groups.items():
            rows = group.look_up(rows, key)
        rows = reduce(_explode_key, [*array_keys, *array_details], rows)
        for key in array_details:
            # To avoid double counting, aggregates not on this detail use only its first element.
            other_measures = [
                p.name for p in self._partials.values() if f"_per_{p.detail}" != key
            ]
            rows = rows.withColumns(
                {n: when(isnull(f"{key}_copy"), col(n)) for n in other_measures}
            )
        if len(depths) == 1 and len(details) <= 1:
            return rows.groupBy(
                *keys, *details, lit(len(keys)).alias(DEPTH_COLUMN)
            ).agg(*measures)

        # Totals over an array key group elements after the first separately, then drop them.
        copy_flags = [f"{key}_copy" for key in array_keys]
        grouping_sets = [
            [
                *keys[:depth],
                *(f"{key}_copy" for key in keys[depth:] if key in array_keys),
                *detail,
            ]
            for depth in depths
            for detail in [[name] for name in details] or [[]]
        ]
        depth = sum((1 - grouping(key) for key in keys), lit(0)).alias(DEPTH_COLUMN)
        in_use_flags = [
            (grouping(name) == 0).alias(f"{name}_in_use") for name in details
        ]
        rows = rows.groupingSets(grouping_sets, *keys, *copy_flags, *details).agg(
            depth, *in_use_flags, *measures
        )
        return rows.where(coalesce(*copy_flags).isNull()) if copy_flags else rows

    def _reduce(
        self, rows: DataFrame, keys: list[str], details: list[str]
    ) -> DataFrame:
        """Roll up the detail rows. Non-detail aggregates are read from the first detail's rows."""
        partials = self._partials.values()
        if len(details) > 1:
            source_details = {
                p.name: f"_per_{p.detail}" if p.detail else details[0] for p in partials
            }
            rows = rows.withColumns(
                {
                    name: when(col(f"{detail}_in_use"), col(name))
                    for name, detail in source_details.items()
                }
            )
        non_detail_measures = [
            p.combine(col(p.name)).alias(p.name) for p in partials if not p.detail
        ]
        return rows.groupBy(*keys, DEPTH_COLUMN).agg(
            *non_detail_measures, *self._reductions
        )
