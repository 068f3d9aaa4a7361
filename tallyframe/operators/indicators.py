"""Evaluate a whole indicator catalog at once.

Facts are pre-aggregated per field before the join with the catalog, so the cost of the scan does
not depend on the number of indicators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from tallyframe.functions.text import (
    all_matching_rules,
    blank_to_null,
    field_label,
    distinct_non_empty,
    first_non_empty,
)
from tallyframe.operators.datasets import field_sources
from tallyframe.operators.joins import make_key_filter, as_lookup, first_per_key
from tallyframe.operators.rollup import roll_up
from tallyframe.plans.calculations import Count, Sum
from tallyframe.plans.catalog import (
    COMPOSITE,
    FORMULA,
    KINDS,
    BASE_KIND_CALCULATIONS,
    SUM,
    WEIGHTED_AVG,
)
from tallyframe.plans.groups import group_names
from tallyframe.plans.query import Groups, query


def indicator_fields(catalog: DataFrame) -> DataFrame:
    """Return one row for each non-formula indicator and ``field`` it reads."""
    kind = coalesce("kind", lit(SUM))
    direct_fields = array(
        "indicator_id", when(kind == WEIGHTED_AVG, col("weight_field"))
    )
    input_fields = array_distinct(
        when(kind == COMPOSITE, col("children.field")).otherwise(direct_fields)
    )
    return catalog.where(kind != FORMULA).select(
        "indicator_id",
        kind.alias("kind"),
        "weight_field",
        explode(input_fields).alias("field"),
    )


def unknown_kinds(catalog: DataFrame) -> DataFrame:
    """Return the catalog entries with an unrecognized kind, which default to a sum."""
    return catalog.where(~blank_to_null("kind").isin(*KINDS)).select(
        "indicator_id", "kind"
    )


def aggregate_indicators(
    facts: DataFrame, catalog: DataFrame, groups: Groups
) -> DataFrame:
    """Aggregate each base and composite indicator per group into ``val``, according to its kind."""
    per_field = query(facts, BASE_KIND_CALCULATIONS, ["field", *groups]).join(
        indicator_fields(catalog), "field"
    )

    def sum_matching_field(id_column: str) -> Column:
        return F.sum(when(col("field") == col(id_column), col(SUM)))

    weighted_avg = try_divide(
        coalesce(sum_matching_field("indicator_id"), lit(0.0)),
        sum_matching_field("weight_field"),
    )
    value = when(col("kind") == WEIGHTED_AVG, weighted_avg)
    for kind in BASE_KIND_CALCULATIONS:
        value = value.when(col("kind") == kind, F.max(kind))
    grouped = per_field.groupBy("indicator_id", *group_names(groups), "kind")
    return grouped.agg(value.otherwise(F.sum(SUM)).alias("val")).drop("kind")


def as_indicator_rows(
    facts: DataFrame, catalog: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Roll facts up by day and join each row to every ``indicator_id`` that reads its field."""
    daily = roll_up(facts, ["field", "real_date", *dimensions])
    return daily.join(
        indicator_fields(catalog).select("field", "indicator_id"), "field"
    )


def _declarable_dimensions(catalog: DataFrame) -> list[str]:
    """Return the dimensions for which a composite's child can declare a value."""
    return [
        name
        for name in catalog.schema["children"].dataType.elementType.names
        if name != "field"
    ]


def composite_children(catalog: DataFrame) -> DataFrame:
    """Return one row per composite ``child``, with its ``missing`` required dimensions."""
    declared = all_matching_rules(
        {name: col("child")[name] != "" for name in _declarable_dimensions(catalog)}
    )
    required = distinct_non_empty(coalesce("required_dimensions", array()))
    children = catalog.where(col("kind") == COMPOSITE).select(
        "indicator_id",
        "required_dimensions",
        posexplode("children").alias("position", "child"),
    )
    missing = array_except(required, declared).alias("missing")
    return children.select("indicator_id", "position", "child.field", "child", missing)


def composite_rows(
    facts: DataFrame, catalog: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate facts by composite, applying dimension overrides. Skips incomplete children."""
    complete_children = (
        composite_children(catalog).where(size("missing") == 0).drop("missing")
    )
    children = first_per_key(complete_children, ["indicator_id", "field"], "position")
    # Filter explicitly for predicate pushdown; the join alone would scan every field.
    child_facts = facts.transform(make_key_filter(complete_children.select("field")))
    overrides = {
        name: first_non_empty(f"child.{name}", name)
        for name in _declarable_dimensions(catalog)
        if name in dimensions
    }
    joined = child_facts.join(as_lookup(children), "field").withColumns(overrides)
    return query(
        joined,
        {"val": Sum(), "facts": Count()},
        ["indicator_id", "real_date", *dimensions],
    )


def uncatalogued_fields(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return draft catalog entries for fields that have facts but are not in the catalog."""
    catalog_fields = catalog.select(col("indicator_id").alias("field"))
    label = field_label("field", get("sources", 0)).alias("label")
    unmatched = field_sources(facts).join(catalog_fields, "field", "left_anti")
    return unmatched.select("field", label, lit(SUM).alias("kind"), "sources", "facts")


def groups_with_data(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog groups that have facts, listing indicators with multiple sources."""
    entries = catalog.where(col("group_name") != "").join(
        field_sources(facts), col("field") == col("indicator_id"), "left"
    )
    shared_fields = collect_list(when(size("sources") > 1, col("field")))
    return (
        entries.groupBy("group_name")
        .agg(
            count("*").alias("indicators"),
            count("field").alias("with_data"),
            sort_array(shared_fields).alias("shared_fields"),
        )
        .where(col("with_data") > 0)
    )
