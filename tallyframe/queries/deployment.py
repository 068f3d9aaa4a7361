"""Dates, catalog and sources shared by the deployment's queries. None use the system clock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.calendars import MONTH, QUARTER, WEEK
from tallyframe.jobs import integration
from tallyframe.plans.catalog import with_custom_entries
from tallyframe.plans.filters import Interval, source
from tallyframe.plans.groups import Period
from tallyframe.sources.tables import read_facts, read_table

TODAY = date(2021, 12, 31)
# Latest stocktaking date, used as the as-of date for stock levels and relative date ranges.
STOCKTAKING_DAY = date(2021, 11, 17)
FISCAL_START_MONTH = 7

# Dashboard date range, and the wider range datasources retain. Dates outside both are data errors.
REPORTING_YEARS = Interval.through(date(2020, 1, 1), TODAY)
INDEXED_DATES = Interval.through(date(1979, 1, 1), date(2022, 12, 31))

WEEKLY = Period("week_start", WEEK)
MONTHLY = Period("month_start", MONTH)
QUARTERLY = Period("quarter_start", QUARTER)


def read_full_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Read the indicator catalog, including custom indicators saved by analysts."""
    catalog = read_table(spark, tables, "indicator_catalog")
    return with_custom_entries(catalog, read_table(spark, tables, "custom_indicators"))


def all_sources(spark: SparkSession, tables: str) -> list[integration.Source]:
    """Return the feed, case, death and census sources for the combined datasource."""
    mapping, gazetteer = (
        read_table(spark, tables, n) for n in ("location_mapping", "gazetteer")
    )
    return [
        integration.feed_source(read_table(spark, tables, "feed_rows"), mapping),
        integration.case_source(read_table(spark, tables, "case_reports"), gazetteer),
        integration.death_source(read_table(spark, tables, "death_records"), gazetteer),
        integration.census_source(source("census").apply(read_facts(spark, tables))),
    ]
