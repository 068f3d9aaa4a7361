"""Data quality and fact table profiling queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.model import DIMENSIONS
from tallyframe.operators import profiling, quality
from tallyframe.operators.formula_sets import Indicators
from tallyframe.operators.rollup import roll_up
from tallyframe.plans.aggregates import DEPTH_COLUMN
from tallyframe.plans.catalog import COMPOSITE, FORMULA, WEIGHTED_AVG
from tallyframe.plans.filters import Interval
from tallyframe.plans.groups import Dimension
from tallyframe.plans.query import level_name
from tallyframe.queries.deployment import REPORTING_YEARS, TODAY, read_full_catalog
from tallyframe.sources.tables import read_facts

# Exclude today from scoring because its reports are still arriving.
YEAR_SO_FAR = Interval(TODAY.replace(month=1, day=1), TODAY)


def completeness_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score how consistently each facility reports each field."""
    return quality.completeness_scores(
        read_facts(spark, tables), "facility", REPORTING_YEARS
    )


def indicator_characteristics(spark: SparkSession, tables: str) -> DataFrame:
    """Return each field's reporting period, and its age, freshness and trend per facility."""
    return quality.indicator_characteristics(
        read_facts(spark, tables), "facility", YEAR_SO_FAR
    )


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each field's year-to-date quality score and grade, overall and per state."""
    return quality.quality_report(read_facts(spark, tables), "state", YEAR_SO_FAR)


def derived_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Grade the year-to-date input reports of each formula, composite and weighted average."""
    catalog = read_full_catalog(spark, tables)
    derived = catalog.where(col("kind").isin(FORMULA, COMPOSITE, WEIGHTED_AVG))
    facts = read_facts(spark, tables)
    selected = Indicators(catalog, derived.select("indicator_id"))
    return quality.indicator_quality_report(facts, selected, "state", YEAR_SO_FAR)


def reporting_table(spark: SparkSession, tables: str) -> DataFrame:
    """Return each facility's submitted and missed reports, and the time since its last report."""
    return quality.reporting_table(
        read_facts(spark, tables), "facility", REPORTING_YEARS.start, TODAY
    )


def field_reporting_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize facts, stored rows and report dates overall and by source, field and state."""
    groups = [Dimension(name, total=True) for name in ("source", "field", "state")]
    stats = profiling.reporting_stats(roll_up(read_facts(spark, tables)), groups)
    level = level_name({0: "all", 1: "source", 2: "field", 3: "state"}).alias(
        "group_level"
    )
    return stats.select(level, "*").drop(DEPTH_COLUMN)


def dimension_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """List the available filter values for each dimension, with display labels."""
    extra_dimensions = ["facility", "age_group", "sex", "source", "risk_factors"]
    return profiling.dimension_catalog(read_facts(spark, tables), extra_dimensions)


def dimension_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each dimension's cardinality and the sketch size needed for an exact count."""
    dimensions = ["field", "source", *DIMENSIONS, "patient_id"]
    return profiling.dimension_cardinality(read_facts(spark, tables), dimensions)


def run_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each source's delivery count and share of all facts."""
    return profiling.run_history(read_facts(spark, tables))
