"""Prepare data for charts. This module does no rendering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    format_string,
    get,
    lit,
    map_from_entries,
    posexplode,
    reverse,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tallyframe.functions.text import as_column
from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators.joins import null_safe_join
from tallyframe.operators.ordering import top_rows, with_row_numbers
from tallyframe.operators.places import geocode
from tallyframe.operators.results import (
    with_custom_fields,
    label_totals,
    nest_result,
    with_series_label,
)
from tallyframe.operators.rows import stack
from tallyframe.operators.running import WindowFrame
from tallyframe.operators.timeseries import period_bounds
from tallyframe.plans.aggregates import DEPTH_COLUMN
from tallyframe.plans.calculations import Calculation, StoredRows, Sum
from tallyframe.plans.filters import NO_FILTER, Filter, In, equals, field, has
from tallyframe.plans.groups import Period, as_groups, group_names
from tallyframe.plans.query import Fields, Groups, level_name, query
from tallyframe.session import checkpoint


def pivot_calculation(
    calculation: Calculation,
    dimension: str,
    columns: Mapping[str, str],
    other: str | None = None,
) -> dict[str, Calculation]:
    """Pivot a calculation into one field per dimension value in ``columns``."""
    fields = {
        name: calculation.where(equals(dimension, value))
        for name, value in columns.items()
    }
    if other:
        fields[other] = calculation.where(~In(dimension, columns.values()))
    return fields


def pivot_result(
    result: DataFrame,
    by: Sequence[str],
    dimension: str,
    pivot_values: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Pivot ``value_col`` into one column per entry in ``pivot_values`` and add a row ``total``."""
    wide = result.groupBy(*by).pivot(dimension, list(pivot_values)).sum(value_col)
    cells = [coalesce(as_column(name), lit(0)) for name in wide.columns[len(by) :]]
    return wide.withColumn("total", sum(cells, lit(0)))


def indicator_matrix(
    stored: DataFrame, names: Sequence[str], groups: Groups, include_counts: bool = True
) -> DataFrame:
    """Build a wide table of field sums, with optional stored row counts in ``<field>_rows``."""
    fields: dict[str, Calculation] = {}
    for name in names:
        fields[name] = Sum(field(name))
        if include_counts:
            fields[f"{name}_rows"] = StoredRows(field(name))
    return query(stored, fields, groups)


def bar_chart(
    facts: DataFrame, fields: Fields, groups: Groups, where: Filter = NO_FILTER
) -> DataFrame:
    """Return one row per bar with ``dimensions``, ``metrics`` and ordered ``dimension_names``.

    Total bars are labelled "TOTAL". Their ``total_of`` column names the group, which distinguishes
    them from an actual dimension value "TOTAL".
    """
    result = query(facts, fields, groups, where)
    names = group_names(groups)
    if DEPTH_COLUMN in result.columns:
        result = label_totals(
            result.withColumn("total_of", level_name(dict(enumerate(names))))
        )
    else:
        result = result.withColumn("total_of", lit(None).cast("string"))
    return nest_result(result, names, ["total_of"]).withColumn(
        "dimension_names", lit(names)
    )


def line_series(
    facts: DataFrame,
    fields: Fields,
    series: Sequence[str],
    period: Period,
    where: Filter = NO_FILTER,
    count: int | None = None,
    descending: bool = True,
) -> DataFrame:
    """Return the top ``count`` series by their largest field total, with a row for every period.

    Each ``total_<field>`` is aggregated over the series' facts rather than its data points.
    For a ``Rolling`` field, the total is the plain sum.
    """
    result = checkpoint(
        query(facts, fields, [*series, replace(period, total=True)], where)
    )
    is_total = col(DEPTH_COLUMN) == len(series)
    totals = result.where(is_total).select(
        *series, *[col(n).alias(f"total_{n}") for n in fields]
    )
    max_total = array_max(array(*[f"total_{name}" for name in fields]))
    order = [max_total.desc() if descending else max_total.asc_nulls_last(), *series]
    date_spine = (
        top_rows(totals, order, count, "series_no")
        .withColumn("_all", period_bounds(result, period))
        .withColumn("_index", explode(sequence("_all.first", "_all.last")))
        .withColumn(period.name, period.calendar.start_of(col("_index")))
    )
    points = result.where(~is_total).drop(DEPTH_COLUMN)
    return null_safe_join(
        date_spine.drop("_all", "_index"), points, [*series, period.name]
    )


def number_trend(
    facts: DataFrame,
    fields: Fields,
    by: Groups,
    period: Period,
    where: Filter = NO_FILTER,
) -> DataFrame:
    """Compute each field over all facts, with its per-period values in the ``trend`` array."""
    result = query(facts, fields, [*by, replace(period, total=True)], where)
    is_total = col(DEPTH_COLUMN) == len(by)
    points = collect_list(when(~is_total, struct(period.name, *fields)))
    return result.groupBy(*group_names(by)).agg(
        *[F.max(when(is_total, col(name))).alias(name) for name in fields],
        sort_array(points).alias("trend"),
    )


def align_series(
    result: DataFrame, series: Sequence[str], period: Period, value_col: str
) -> DataFrame:
    """Return one row per series with its ``total`` and ``values`` aligned to shared ``periods``."""
    result = checkpoint(result)
    points = collect_list(struct(period.calendar.index(col(period.name)), value_col))
    per_series = result.groupBy(*series).agg(
        F.sum(value_col).alias("total"), map_from_entries(points).alias("_points")
    )
    indexes = sequence("_all.first", "_all.last")
    return per_series.withColumn("_all", period_bounds(result, period)).select(
        *series,
        "total",
        transform(indexes, period.calendar.start_of).alias("periods"),
        transform(indexes, lambda index: col("_points")[index]).alias("values"),
    )


def heat_tiles(
    result: DataFrame,
    series: Sequence[str],
    period: Period,
    value_col: str,
    by_total: bool = True,
) -> DataFrame:
    """Return ``align_series`` output with a ``row_no``, ordered by descending total or by name."""
    order = [desc("total"), *series] if by_total else series
    return with_row_numbers(align_series(result, series, period, value_col), order)


def bump_ranks(
    result: DataFrame,
    series: Sequence[str],
    period: Period,
    value_col: str,
    count: int,
    descending: bool = True,
) -> DataFrame:
    """Compute zero-based ranks per period for the top ``count`` series of the first period.

    Missing values count as 0. Ties keep the previous period's order, which is equivalent to
    sorting by the full value history, most recent first.
    """
    direction = desc if descending else asc
    filled = transform("values", lambda x: coalesce(x, lit(0)))
    aligned = align_series(result, series, period, value_col).withColumn(
        "values", filled
    )
    top_series = aligned.orderBy(direction(col("values")[0]), *series).limit(count)
    points = top_series.select(
        *series, "values", posexplode("periods").alias("_at", period.name)
    )
    history = reverse(F.slice("values", 1, col("_at") + 1))
    rank = row_number().over(
        Window.partitionBy(period.name).orderBy(direction(history), *series)
    )
    return points.select(
        *series,
        period.name,
        get("values", "_at").alias(value_col),
        (rank - 1).alias("rank_no"),
    )


def pie_with_other(result: DataFrame, segment: str, count: int) -> DataFrame:
    """Return the top ``count`` segments plus an "Other" segment, with ``total`` and ``share``."""
    values = [name for name in result.columns if name != segment]
    segments = checkpoint(
        result.fillna(0, values).withColumn("total", sum(map(col, values)))
    )
    top_segments = top_rows(segments, [desc("total"), segment], count, "segment_no")
    slices = null_safe_join(
        segments, top_segments.select(segment, "segment_no"), [segment]
    )
    is_other = col("segment_no") > count
    other_label = format_string("Other (%d)", F.count("*"))
    return (
        slices.fillna(count + 1, ["segment_no"])
        .withColumn("segment", when(~is_other, col(segment)))
        .groupBy("segment_no", "segment")
        .agg(
            other_label.alias("_other"),
            *[F.sum(name).alias(name) for name in [*values, "total"]],
        )
        .withColumns(
            {
                "segment": when(is_other, col("_other")).otherwise(col("segment")),
                "share": try_divide("total", segments.agg(F.sum("total")).scalar()),
            }
        )
        .drop("_other")
    )


def hierarchy_tree(
    facts: DataFrame,
    fields: Fields,
    levels: Groups = LOCATION_LEVELS,
    where: Filter = NO_FILTER,
) -> DataFrame:
    """Aggregate fields at every level under the root "Overall", with ``name`` and ``children``.

    A level can be a dimension or any other group, so a period may appear at any depth.
    """
    nodes = query(
        facts,
        fields,
        [replace(group, total=True) for group in as_groups(levels)],
        where,
    )
    levels = group_names(levels)
    names = array(lit("Overall"), *[col(level).cast("string") for level in levels])
    # Emit each node for itself and for its parent, so a single aggregation also counts children.
    stacked = nodes.select("*", stack({"_up": lit(0)}, {"_up": lit(1)}))
    depth = col(DEPTH_COLUMN) - col("_up")
    path = [when(depth > i, col(level)).alias(level) for i, level in enumerate(levels)]
    return (
        stacked.where(depth >= 0)
        .groupBy(depth.alias(DEPTH_COLUMN), *path)
        .agg(
            *[F.max(when(col("_up") == 0, col(name))).alias(name) for name in fields],
            F.sum("_up").alias("children"),
        )
        .withColumn("name", get(names, DEPTH_COLUMN))
        .select(DEPTH_COLUMN, *levels, "name", *fields, "children")
    )


def hierarchy_series(
    facts: DataFrame,
    fields: Fields,
    levels: Groups,
    period: Period,
    formulas: Mapping[str, str],
    where: Filter = NO_FILTER,
    no_data_as_zero: bool = False,
) -> DataFrame:
    """Compute fields and formulas (see ``with_custom_fields``) per hierarchy node and period.

    The root has ``depth`` 0. Running functions in the formulas use a window partitioned by depth
    and ordered by the levels (nulls last), then by period.
    """
    groups = [period, *(replace(level, total=True) for level in as_groups(levels))]
    nodes = query(facts, fields, groups, where, fill_dates=True).withColumn(
        DEPTH_COLUMN, col(DEPTH_COLUMN) - 1
    )
    keys = [*group_names(levels), period.name]
    frame = WindowFrame([asc_nulls_last(key) for key in keys], by=[DEPTH_COLUMN])
    result = with_custom_fields(checkpoint(nodes), formulas, no_data_as_zero, frame)
    return result.select(DEPTH_COLUMN, *keys, *fields, *formulas)


def map_points(
    facts: DataFrame,
    fields: Fields,
    level: str,
    gazetteer: DataFrame,
    where: Filter = NO_FILTER,
    ancestors: Sequence[str] = (),
    levels: Sequence[str] = LOCATION_LEVELS,
) -> DataFrame:
    """Aggregate fields per location at ``level``, adding a unique ``label`` and map coordinates."""
    path = levels[: levels.index(level) + 1]
    locations = checkpoint(query(facts, fields, path, where & has(level)))
    return geocode(
        with_series_label(locations, path, [level]),
        gazetteer,
        [level, *ancestors],
        levels,
    )
