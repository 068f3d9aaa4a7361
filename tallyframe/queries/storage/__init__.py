"""Building, publishing, comparing and exporting datasources."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyframe.jobs import indexing, integration, nightly, reports, runs
from tallyframe.model import DIMENSIONS, FACT_KEY, MONTH_COLUMN, LOCATION_LEVELS
from tallyframe.operators.ordering import SortKey
from tallyframe.plans.calculations import Average, Formula, LastValue, Sum
from tallyframe.plans.filters import Interval, field
from tallyframe.plans.query import sums
from tallyframe.queries.deployment import INDEXED_DATES, TODAY, all_sources
from tallyframe.session import new_scratch_path
from tallyframe.sources.datasource import Datasource
from tallyframe.sources.tables import (
    read_facts,
    read_landed_lines,
    read_table,
    table_path,
)

MID_YEAR_BUILD = datetime(2021, 7, 1, tzinfo=UTC)
PREVIOUS_RUN = datetime(2021, 12, 1, tzinfo=UTC)


def index_fact_files(spark: SparkSession, tables: str) -> DataFrame:
    """Build a datasource from JSON fact files with mixed record layouts."""
    lines = read_landed_lines(spark, tables, "fact_rows")
    path = new_scratch_path(spark, "index")
    datasource = indexing.index_fact_files(
        lines, path, [*LOCATION_LEVELS, "sex"], INDEXED_DATES
    )
    return datasource.read().drop(MONTH_COLUMN)


def publish_datasource(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest version after a mid-year build, a current build and a no-change rerun."""
    facts_path = table_path(tables, "indicator_facts")
    datasource = Datasource(spark, new_scratch_path(spark, "datasource"))
    for loaded_before in (MID_YEAR_BUILD, None, None):
        indexing.publish_files(
            facts_path, datasource, loaded_before, dates=INDEXED_DATES
        )
    return (
        datasource.read()
        .drop(MONTH_COLUMN)
        .withColumn("version_no", lit(datasource.version.number))
    )


def nightly_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Run the nightly refresh on the raw feed and return the resulting datasource rows."""
    datasource = nightly.nightly_refresh(
        spark,
        table_path(tables, "feed_rows"),
        read_table(spark, tables, "location_mapping"),
        new_scratch_path(spark, "nightly"),
        TODAY,
        INDEXED_DATES,
    )
    return datasource.read().drop(MONTH_COLUMN, "source")


def integrate_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Combine the feed, case, death and daily population sources into one datasource."""
    sources = all_sources(spark, tables)
    path = new_scratch_path(spark, "joint")
    datasource = integration.integrate_sources(
        spark, sources, path, TODAY, INDEXED_DATES, downloads=["deaths"]
    )
    return datasource.read().drop(MONTH_COLUMN)


def run_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize today's base rows, per source and overall.

    The summary covers data points, dates, fields, and mapped and unmapped locations.
    """
    return runs.record_run(
        read_landed_lines(spark, tables, "base_rows"),
        read_table(spark, tables, "location_mapping"),
        new_scratch_path(spark, "run-history"),
        datetime.combine(TODAY, time(), UTC),
    )


def compare_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the facts present in the current run but not in the previous run."""
    facts = read_facts(spark, tables)
    in_previous_run = col("loaded_at") < PREVIOUS_RUN
    # The current run contains all facts, but only those loaded since the previous run can be new.
    previous, recent = (
        facts.where(cond).drop("loaded_at")
        for cond in (in_previous_run, ~in_previous_run)
    )
    added = runs.compare_runs(
        previous, recent, new_scratch_path(spark, "comparison")
    ).read("new_rows")
    return added.select(*FACT_KEY, "val", *DIMENSIONS, "patient_id")
