"""Bounded-size sketches for counting entities whose totals satisfy a condition.

A sketch is a bottom-k sample with totals (a "tuple sketch"; Dasgupta et al., "A Framework for
Estimating Stream Expression Cardinalities", 2016). It holds every entity in its group whose hash
is at most its ``limit``. An entity has the same hash in every sketch, so any entity below the
minimum limit of several sketches is fully represented and its totals can be summed across them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    inline,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyframe.functions.text import as_column
from tallyframe.operators.joins import as_lookup, null_safe_join
from tallyframe.plans.aggregates import DEPTH_COLUMN
from tallyframe.plans.calculations import Count, CustomAggregate, PartialAggregate, Sum
from tallyframe.plans.entities import SKETCH_SIZE, ApproxCountDistinct
from tallyframe.plans.filters import NO_FILTER, And, Filter, has, union
from tallyframe.plans.groups import ComputedGroup, as_groups
from tallyframe.plans.query import Fields, Groups, query

_MAX_HASH = 2**63 - 1
# Sample more entities than the sketch holds, because the distinct count is approximate.
_OVERSAMPLING_FACTOR = 1.2


def _make_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> CustomAggregate:
    return CustomAggregate(
        {"value": PartialAggregate(agg_func, value)}, lambda value: value
    )


def _with_group_keys(df: DataFrame, groups: Groups) -> tuple[DataFrame, list[str]]:
    """Apply the group filters and add key columns. A constant key guarantees a join key."""
    groups = [ComputedGroup("_all", lit(True)), *as_groups(groups)]
    keys = {group.name: group.key(df.schema) for group in groups}
    keyed = And(group.filter for group in groups).apply(df).withColumns(keys)
    if any(
        g.total or isinstance(keyed.schema[g.name].dataType, ArrayType) for g in groups
    ):
        raise ValueError(
            "Sketches that share facts can't be added up: no totals, no lists"
        )
    return keyed, list(keys)


def _build_bottom_k_sketches(
    df: DataFrame, keys: Sequence[str], totals: Fields, size: int
) -> DataFrame:
    """Build one sketch per key, given all of its rows with ``_hash`` at most ``_limit``.

    The first pass estimates each group's cardinality. The second filters out entities that can't
    be in the bottom k before the shuffle, so a heavily skewed group costs no more than any
    other.
    """
    fraction = size * _OVERSAMPLING_FACTOR / col("_entities")
    limit = col("_limit")
    hash_bound = (
        when(fraction < 1, (fraction * limit).cast("long"))
        .otherwise(limit)
        .alias("_bound")
    )
    cardinalities = query(
        df, {"_entities": ApproxCountDistinct("_hash", size=2**12)}, [*keys, "_limit"]
    )
    with_bounds = null_safe_join(
        df, as_lookup(cardinalities.select(*keys, hash_bound)), keys, "inner"
    )

    entity_totals = struct(
        *[coalesce(as_column(name), lit(0)).alias(name) for name in totals]
    )
    entry = struct(col("_hash").alias("hash"), entity_totals.alias("totals"))
    return (
        query(with_bounds.where("_hash <= _bound"), totals, [*keys, "_bound", "_hash"])
        .groupBy(*keys, "_bound")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .withColumn("limit", coalesce(get("entries", size)["hash"] - 1, "_bound"))
        .withColumn("entries", F.slice("entries", 1, size))
        .drop("_all", "_bound")
    )


def build_sketches(
    facts: DataFrame,
    entity: str,
    totals: Mapping[str, Sum | Count],
    groups: Groups,
    size: int = SKETCH_SIZE,
) -> DataFrame:
    """Build one sketch per group, with a ``limit`` and at most ``size`` ``entries``.

    Each entry holds an entity's ``hash`` and ``totals``. Facts without an entity are excluded.
    """
    if not all(type(total) in (Sum, Count) for total in totals.values()):
        raise ValueError("Only sums and counts add up across sketches")
    fact_filter = union(total.facts_used(facts.schema) for total in totals.values())
    keyed, keys = _with_group_keys((fact_filter & has(entity)).apply(facts), groups)
    entity_hash = shiftrightunsigned(xxhash64(as_column(entity).cast("string")), 1)
    keyed = keyed.withColumns({"_hash": entity_hash, "_limit": lit(_MAX_HASH)})
    return _build_bottom_k_sketches(keyed, keys, totals, size)


def _entries(sketches: DataFrame) -> tuple[DataFrame, Fields]:
    """Return one row per sketch entry with its ``_hash``, plus aggregates that sum the totals."""
    exploded = sketches.select("*", inline("entries").alias("_hash", "_totals")).drop(
        "entries"
    )
    total_names = exploded.schema["_totals"].dataType.names
    return exploded, {
        name: _make_aggregate(F.sum, col("_totals")[name]) for name in total_names
    }


def merge_sketches(
    sketches: DataFrame, groups: Groups, size: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches by group, e.g. to roll months up to a year or add late-arriving facts."""
    keyed, keys = _with_group_keys(sketches, groups)
    limits = as_lookup(keyed.groupBy(*keys).agg(F.min("limit").alias("_limit")))
    entries, totals = _entries(null_safe_join(keyed, limits, keys, "inner"))
    return _build_bottom_k_sketches(
        entries.where("_hash <= _limit"), keys, totals, size
    )


def estimate_entities(
    sketches: DataFrame,
    conditions: Mapping[str, Callable[..., Column]],
    groups: Groups = (),
    where: Filter = NO_FILTER,
) -> DataFrame:
    """Estimate how many entities per group satisfy each condition, using only the sketches.

    Each condition receives an entity's group-wide totals as keyword arguments. ``groups`` and
    ``where`` work as in ``query``, including total rows, and apply to the sketches' key columns.
    A count is exact if no sketch in the group was full. Otherwise its standard error is at most
    the group's entity count divided by the square root of the sketch size: 0.8% by default.
    """
    # Add a constant key so that ungrouped results still have a join key.
    groups = [ComputedGroup("_all", lit(True)), *as_groups(groups)]
    limits = query(
        sketches, {"_limit": _make_aggregate(F.min, col("limit"))}, groups, where
    )
    keys = limits.drop("_limit").columns

    entries, totals = _entries(sketches)
    entities = query(entries, totals, ["_hash", *groups], where)
    if DEPTH_COLUMN in keys:
        limits = limits.withColumn(DEPTH_COLUMN, col(DEPTH_COLUMN) - 1)
        entities = entities.withColumn(DEPTH_COLUMN, col(DEPTH_COLUMN) - 2)

    in_sample = col("_hash") <= col("_limit")
    entity_totals = {name: as_column(name) for name in totals}
    scale = _MAX_HASH / col("_limit")
    counts = [
        F.round(count_if(in_sample & condition(**entity_totals)) * scale)
        .cast("long")
        .alias(name)
        for name, condition in conditions.items()
    ]
    joined = null_safe_join(entities, as_lookup(limits), keys, "inner")
    return joined.groupBy(*keys, "_limit").agg(*counts).drop("_all", "_limit")
