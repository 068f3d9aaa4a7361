"""Queries that ingest feeds, uploads and the case line list as facts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, translate, trim, upper

from tallyframe.functions.dates import ISO_DATE, parse_date
from tallyframe.functions.numbers import parse_integer
from tallyframe.functions.text import null_to_blank
from tallyframe.jobs import feeds, uploads
from tallyframe.jobs.locations import with_municipality_path
from tallyframe.operators.feeds import FeedConfig, extract_facts
from tallyframe.operators.matching import canonicalize_flat
from tallyframe.operators.profiling import validate_table
from tallyframe.operators.uploads import DATE_COLUMN, validate_files
from tallyframe.plans.calculations import Formula, Sum
from tallyframe.plans.groups import Dimension
from tallyframe.plans.query import is_total, query, sums
from tallyframe.queries.deployment import TODAY
from tallyframe.session import new_scratch_path
from tallyframe.sources.delimited import read_delivery
from tallyframe.sources.json_rows import explode_data_map
from tallyframe.sources.tables import read_landed_lines, read_table, table_path


def ingest_long_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the national feed, summing values by cleaned location, date and field ID."""
    feed_rows = read_delivery(
        spark, table_path(tables, "feed_rows"), feeds.NATIONAL_FEED_COLUMNS
    )
    return (
        feeds.ingest_feed(feed_rows, new_scratch_path(spark, "feed"))
        .read("facts")
        .drop("source")
    )


def feed_reject_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count accepted and rejected rows per feed file, with rejection reasons."""
    feed_rows = read_table(spark, tables, "feed_rows")
    return feeds.report_rejects(
        feed_rows, new_scratch_path(spark, "feed-rejects")
    ).read("outcomes")


def ingest_with_hooks(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the feed as manual entries by state, with age groups in field IDs and zeros dropped."""
    config = FeedConfig(
        source=None,
        prefix="manual",
        dimensions=["state"],
        date_layouts=[ISO_DATE],
        joined={"field": ["field", "age_group"]},
        constants={"source": "manual"},
        column_hooks={"val": lambda value: translate(value, ",%", "")},
        rename={"report_date": "date"},
        cleaners={"state": lambda state: upper(trim(state))},
        exclude_zeros=True,
        tracer_field="reported",
    )
    facts = extract_facts(read_table(spark, tables, "feed_rows"), config)
    return facts.select("state", "real_date", "field", "source", "val")


def ingest_wide_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the wildcard columns of all uploads into facts, counting each category as a field."""
    lines = read_landed_lines(spark, tables, "uploads")
    facts = uploads.ingest_uploads(lines, new_scratch_path(spark, "uploads")).read(
        "facts"
    )
    return facts.drop("source", "input_rows")


def merge_drifting_files(spark: SparkSession, tables: str) -> DataFrame:
    """Merge uploads into a common schema, returning the header as line 0 with an empty path."""
    lines = read_landed_lines(spark, tables, "uploads")
    merged = uploads.merge_files(lines, new_scratch_path(spark, "merged-uploads"))
    header = merged.read("names").select(lit(""), lit(0), "names")
    return merged.read("rows").dropna(subset="cells").union(header)


def validate_upload_files(spark: SparkSession, tables: str) -> DataFrame:
    """Report header and row validation errors for each uploaded file."""
    lines = read_landed_lines(spark, tables, "uploads")
    return validate_files(lines, [DATE_COLUMN, *uploads.UPLOAD_DIMENSIONS])


def feed_by_sex_and_age(spark: SparkSession, tables: str) -> DataFrame:
    """Sum feed fields by sex and age group after mapping spelling variants to canonical values."""
    config = replace(feeds.NATIONAL_FEED, dimensions=["sex", "age_group"])
    facts = extract_facts(read_table(spark, tables, "feed_rows"), config)
    canonical_facts = canonicalize_flat(
        facts, read_table(spark, tables, "code_lists"), config.dimensions
    )
    return query(canonical_facts, {"total": Sum()}, ["field", *config.dimensions])
