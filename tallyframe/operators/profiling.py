"""Profile a datasource and its load runs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    explode_outer,
    format_string,
    greatest,
    grouping,
    isnotnull,
    least,
    length,
    lit,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from tallyframe.functions.text import all_matching_rules, as_column
from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators.datasets import union_sources
from tallyframe.operators.dependencies import indicator_dependencies
from tallyframe.operators.matching import canonicalize
from tallyframe.operators.policies import UserAccess
from tallyframe.operators.rows import blanks_to_null, stack
from tallyframe.operators.timeseries import with_share
from tallyframe.plans.calculations import Count, FirstDate, LastDate, StoredRows
from tallyframe.plans.entities import (
    LARGEST_SKETCH,
    SMALLEST_SKETCH,
    ApproxCountDistinct,
    CountDistinct,
)
from tallyframe.plans.filters import NO_FILTER, Filter, has
from tallyframe.plans.query import Groups, query
from tallyframe.session import checkpoint

ALL_SOURCES = "ALL_SOURCES"


def summarize_facts(
    facts: DataFrame, groups: Groups = (), where: Filter = NO_FILTER
) -> DataFrame:
    """Return the ``facts`` count, ``first_date`` and ``last_date``, overall or per group."""
    fields = {"facts": Count(), "first_date": FirstDate(), "last_date": LastDate()}
    return query(facts, fields, groups, where)


def reporting_stats(
    stored_facts: DataFrame, groups: Groups = (), where: Filter = NO_FILTER
) -> DataFrame:
    """Extend ``summarize_facts`` with counts of ``stored_rows`` and distinct ``report_dates``."""
    fields = {
        "facts": Count(),
        "stored_rows": StoredRows(),
        "report_dates": CountDistinct("real_date"),
        "first_date": FirstDate(),
        "last_date": LastDate(),
    }
    return query(stored_facts, fields, groups, where)


def dimension_catalog(
    facts: DataFrame,
    dimensions: Sequence[str],
    levels: Sequence[str] = LOCATION_LEVELS,
    visible: Mapping[str, Filter | UserAccess] | None = None,
) -> DataFrame:
    """Return the distinct values of ``levels``, with their parents, and of ``dimensions``.

    ``visible`` maps a dimension to a ``Filter`` or ``UserAccess`` that restricts the facts its
    values are read from. The facts are scanned once per distinct restriction.
    """
    names_by_filter = defaultdict(list)
    for name in [*levels, *dimensions]:
        names_by_filter[(visible or {}).get(name, NO_FILTER)].append(name)
    catalogs = [
        _values(where.apply(facts), names, levels)
        for where, names in names_by_filter.items()
    ]
    return union_sources(catalogs)


def _values(facts: DataFrame, names: Sequence[str], levels: Sequence[str]) -> DataFrame:
    flat_dimensions = [name for name in names if name not in levels]
    grouping_sets = [list(levels), *[[name] for name in flat_dimensions]]
    grouped = facts.groupingSets(grouping_sets, *levels, *flat_dimensions).count()
    for name in flat_dimensions:
        if isinstance(grouped.schema[name].dataType, ArrayType):
            grouped = grouped.withColumn(name, explode_outer(name))
    entries = stack(*[_entry(name, levels) for name in names])
    unpivoted = blanks_to_null(grouped, [*levels, *flat_dimensions]).select(entries)
    return unpivoted.where(isnotnull("dimension_value")).distinct()


def _entry(name: str, levels: Sequence[str]) -> dict[str, Column]:
    value = col(name).cast("string")
    ancestors = levels[: levels.index(name)] if name in levels else []
    parents = {
        f"parent_{level}": when(lit(level in ancestors), col(level))
        for level in levels[:-1]
    }
    qualified_label = format_string(
        "%s (%s)", value, concat_ws(", ", value, *reversed(ancestors))
    )
    label = qualified_label if ancestors else value
    return {"dimension": lit(name), "dimension_value": value, **parents, "label": label}


def dimension_coverage(
    facts: DataFrame, catalog: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """List the ``dimensions`` populated for each field.

    Derived indicators inherit the dimensions of the raw fields they depend on.
    """
    field_coverage = facts.groupBy("field").agg(
        *[bool_or(has(name).condition(facts.schema)).alias(name) for name in dimensions]
    )
    field_coverage = checkpoint(field_coverage)
    dependencies = indicator_dependencies(catalog).select(
        "indicator_id", explode_outer("raw_fields").alias("field")
    )
    derived_coverage = (
        dependencies.join(field_coverage, "field", "left")
        .groupBy("indicator_id", lit(True).alias("derived"))
        .agg(*[bool_or(name).alias(name) for name in dimensions])
    )
    raw_coverage = field_coverage.select(
        col("field").alias("indicator_id"), lit(False).alias("derived"), *dimensions
    )
    names = all_matching_rules({name: col(name) for name in dimensions})
    return raw_coverage.union(derived_coverage).select(
        "indicator_id", "derived", names.alias("dimensions")
    )


def dimension_cardinality(facts: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Estimate each dimension's ``distinct_values`` and the sketch size needed to hold them."""
    estimates = query(facts, {name: ApproxCountDistinct(name) for name in dimensions})
    # A global aggregation returns one row even when the input is empty.
    cardinalities = estimates.agg(
        *[coalesce(F.max(name), lit(0)).alias(name) for name in dimensions]
    )
    count = col("distinct_values")
    next_power_of_two = F.pow(lit(2), length(F.bin(count))).cast("long")
    sketch_size = least(
        greatest(next_power_of_two, lit(SMALLEST_SKETCH)), lit(LARGEST_SKETCH)
    )
    unpivoted = cardinalities.unpivot(
        [], list(dimensions), "dimension", "distinct_values"
    )
    return unpivoted.withColumn(
        "summary_size", when(count == 0, 0).otherwise(sketch_size)
    )


def _aggregate_by_source_with_total(df: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate ``measures`` per source and overall.

    The measures must include ``data_points``, which is used to compute each source's ``share``.
    """
    is_total = grouping("source") == 1
    summary = df.rollup("source").agg(
        is_total.alias("is_total"),
        *[expr.alias(name) for name, expr in measures.items()],
    )
    source = when(col("is_total"), ALL_SOURCES).otherwise(col("source"))
    labeled = summary.withColumn("source", source)
    return with_share(checkpoint(labeled), "share", "data_points", ["is_total"])


def run_history(facts: DataFrame) -> DataFrame:
    """Count the ``runs`` that loaded facts and compute their mean gap, per source and overall."""
    run_count = count_distinct("loaded_at")
    elapsed_hours = (
        unix_micros(F.max("loaded_at")) - unix_micros(F.min("loaded_at"))
    ) / 3.6e9
    return _aggregate_by_source_with_total(
        facts.groupBy("source", "loaded_at").count(),
        runs=run_count,
        first_run=F.min("loaded_at"),
        last_run=F.max("loaded_at"),
        mean_gap_hours=try_divide(elapsed_hours, run_count - 1),
        data_points=F.sum("count"),
    )


def summarize_run(
    facts: DataFrame, mapping: DataFrame, levels: Sequence[str] = LOCATION_LEVELS
) -> DataFrame:
    """Summarize fact counts, date range and location mapping coverage, per source and overall.

    The location paths in ``facts`` must already be cleaned.
    """
    aggregated = canonicalize(
        summarize_facts(facts, ["source", *levels, "field"]), mapping, levels
    )
    path = array(*levels)
    return _aggregate_by_source_with_total(
        aggregated,
        data_points=F.sum("facts"),
        field_count=count_distinct("field"),
        start_date=F.min("first_date"),
        end_date=F.max("last_date"),
        mapped_locations=count_distinct(when(col("matched"), path)),
        unmatched_locations=count_distinct(when(~col("matched"), path)),
    )


def validate_table(
    df: DataFrame,
    required_columns: Sequence[str],
    rules: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return one row with the ``missing`` and ``extra`` columns and a violation count per rule."""
    violation_counts = [
        count_if(~rule(as_column(name)).eqNullSafe(True)).alias(f"bad_{name}")
        for name, rule in rules.items()
        if name in df.columns
    ]
    return df.agg(
        lit([name for name in required_columns if name not in df.columns])
        .cast("array<string>")
        .alias("missing"),
        lit([name for name in df.columns if name not in required_columns])
        .cast("array<string>")
        .alias("extra"),
        F.count("*").alias("row_count"),
        *violation_counts,
    )
