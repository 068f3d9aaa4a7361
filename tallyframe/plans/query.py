"""General-purpose query that computes multiple independently filtered calculations per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tallyframe.functions.text import quoted
from tallyframe.plans.aggregates import DEPTH_COLUMN, HAS_FACTS_COLUMN, AggregatePlanner
from tallyframe.plans.calculations import Calculation, Sum
from tallyframe.plans.filters import NO_FILTER, And, Filter, field, add_lookup_flags
from tallyframe.plans.groups import Dimension, Group, Period, as_groups

Fields = Mapping[str, Calculation]
Groups = Sequence[Group | str]


def query(
    facts: DataFrame,
    fields: Fields,
    groups: Groups = (),
    where: Filter = NO_FILTER,
    fill_dates: bool = False,
) -> DataFrame:
    """Aggregate raw or pre-aggregated facts into one column per grouping key and one per field.

    A group is returned if any field has a matching fact in it. If totals are requested, the result
    has a ``depth`` column: the number of leading keys that a row is grouped by; the rest are null.
    ``fill_dates`` gap-fills each series with null rows so that it covers every period in the
    result. Per-period totals are treated as separate series.

    Fields are aggregated in a single scan with no joins. An ``AccumulatorAggregate`` adds its own
    scan, and ``InLookupTable`` filters add at most two scans of their level columns and two joins
    in total. Evaluation is lazy, except for lookup flags and date filling, which checkpoints the
    aggregates first. Rolling fields imply date filling.
    """
    if not fields:
        raise ValueError("A query needs at least one field")
    groups = as_groups(groups)
    planner = AggregatePlanner(facts.schema)
    values = {name: calculation.column(planner) for name, calculation in fields.items()}
    should_fill_dates = fill_dates or planner.is_rolling
    periods = [
        group for group in groups if should_fill_dates and isinstance(group, Period)
    ]
    if len(periods) > 1:
        raise ValueError("Dates can be filled only with one period")
    if periods:
        values = {
            name: when(col(HAS_FACTS_COLUMN), value) for name, value in values.items()
        }

    fact_filter = And(group.filter for group in groups)
    if not any(isinstance(group, Dimension) and group.include_all for group in groups):
        fact_filter &= planner.facts_used()
    if lookups := [*where.lists, *planner.lists]:
        prefilter = (where & fact_filter).without_lists.condition(facts.schema)
        facts = add_lookup_flags(facts.where(prefilter), lookups)
    filtered_df = where.apply(facts).where(fact_filter.condition(facts.schema))

    keys = [group.name for group in groups] + [DEPTH_COLUMN] * any(
        group.total for group in groups
    )
    aggregated_df = planner.compute(filtered_df, groups, *periods)
    return aggregated_df.select(
        *map(quoted, keys), *[value.alias(name) for name, value in values.items()]
    )


def sums(*names: str) -> dict[str, Calculation]:
    """Return a ``Sum`` calculation for each field, keyed by field name."""
    return {name: Sum(field(name)) for name in names}


def level_name(names: Mapping[int, str]) -> Column:
    """Map each row's rollup depth to a level name, for a result with totals."""
    return coalesce(
        *[when(col(DEPTH_COLUMN) == depth, name) for depth, name in names.items()]
    )


def is_total(depth: int = 0) -> Column:
    """Return an ``is_total`` column that flags rows grouped by at most ``depth`` keys."""
    return (col(DEPTH_COLUMN) <= depth).alias("is_total")
