"""Queries driven by the indicator catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.calendars import DAY
from tallyframe.jobs import catalog as jobs
from tallyframe.model import DIMENSIONS
from tallyframe.operators import dependencies, indicators, profiling
from tallyframe.operators.formula_sets import Indicators
from tallyframe.plans.aggregates import DEPTH_COLUMN
from tallyframe.plans.calculations import Count
from tallyframe.plans.filters import NO_FILTER, Regex, equals
from tallyframe.plans.groups import Period, calendar_year
from tallyframe.plans.query import query
from tallyframe.queries.deployment import QUARTERLY, REPORTING_YEARS, read_full_catalog
from tallyframe.session import new_scratch_path
from tallyframe.sources.tables import read_facts, read_table


def _facts_and_catalog(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_facts(spark, tables), read_table(spark, tables, "indicator_catalog")


def sync_field_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Return fields missing from the catalog, running the sync twice to exercise idempotency."""
    facts, catalog = _facts_and_catalog(spark, tables)
    output_dir = new_scratch_path(spark, "unpublished-fields")
    jobs.sync_field_catalog(facts, catalog, output_dir)
    return jobs.sync_field_catalog(facts, catalog, output_dir).read("unpublished")


def composite_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Derive composite indicator facts from their child indicators, by facility and day."""
    facts, catalog = _facts_and_catalog(spark, tables)
    output_dir = new_scratch_path(spark, "composites")
    output = jobs.emit_composites(
        facts, catalog, ["facility", "age_group", "sex"], output_dir
    )
    return output.read("facts")


def catalog_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate all base and composite indicators by state and quarter."""
    facts, catalog = _facts_and_catalog(spark, tables)
    output_dir = new_scratch_path(spark, "indicators")
    return jobs.compute_indicators(
        facts, catalog, ["state", QUARTERLY], output_dir
    ).read("values")


def calculated_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate all computable formulas by district and year."""
    facts, catalog = _facts_and_catalog(spark, tables)
    groups = ["state", "district", calendar_year()]
    output = jobs.compute_formulas(
        facts, catalog, groups, new_scratch_path(spark, "formulas")
    )
    return output.read("values")


def catalog_query(spark: SparkSession, tables: str) -> DataFrame:
    """Compute unfiltered and filtered values for every indicator by state and quarter.

    The filtered value excludes males and municipalities matching "Porto".
    """
    exclusion_filter = ~equals("sex", "male") & ~Regex("municipality", "Porto")
    output = jobs.query_indicators(
        read_facts(spark, tables),
        Indicators(read_full_catalog(spark, tables)),
        new_scratch_path(spark, "catalog-query"),
        groups=["state", QUARTERLY],
        where=REPORTING_YEARS,
        values={"val": NO_FILTER, "filtered_val": exclusion_filter},
    )
    return output.read("values")


def indicator_dependencies(spark: SparkSession, tables: str) -> DataFrame:
    """Return each derived indicator's raw field dependencies, with its depth or cycle."""
    return dependencies.indicator_dependencies(
        read_table(spark, tables, "indicator_catalog")
    )


def report_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count facts by indicator, state and day. Rows with a null date hold totals across days."""
    indicator_rows = indicators.as_indicator_rows(
        *_facts_and_catalog(spark, tables), ["state"]
    )
    groups = ["indicator_id", "state", Period("real_date", DAY, total=True)]
    return query(indicator_rows, {"reports": Count()}, groups).drop(DEPTH_COLUMN)


def dimension_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Return the grouping dimensions available for each field and derived indicator."""
    dimensions = sorted([*DIMENSIONS, "patient_id", "risk_factors"])
    return profiling.dimension_coverage(*_facts_and_catalog(spark, tables), dimensions)


def groups_with_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return indicator groups that have data, listing their fields shared by multiple sources."""
    return indicators.groups_with_data(*_facts_and_catalog(spark, tables))
