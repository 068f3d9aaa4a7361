"""Queries over death certificates and their reference code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.ages import AgeRange, age_hours
from tallyframe.jobs import deaths, lookups
from tallyframe.operators import causes
from tallyframe.session import new_scratch_path
from tallyframe.sources.tables import read_table

AGE_RANGES = {
    "newborn": AgeRange(0, age_hours(days=28)),
    "infant": AgeRange(0, age_hours(years=1)),
    "under_five": AgeRange(0, age_hours(years=5)),
    "working_age": AgeRange(age_hours(years=15), age_hours(years=65)),
    "older": AgeRange(age_hours(years=60), age_hours(years=200)),
}


def ingest_death_records(spark: SparkSession, tables: str) -> DataFrame:
    """Count daily deaths by age group and sex, separately by residence and by place of death."""
    certificates = read_table(spark, tables, "death_records")
    return deaths.ingest_death_records(
        certificates, new_scratch_path(spark, "deaths")
    ).read("counts")


def enrich_death_records(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich certificates that have a date with canonical residence, occupation and cause lists."""
    inputs = (
        read_table(spark, tables, n)
        for n in ("death_records", "code_lists", "gazetteer")
    )
    return deaths.enrich_death_records(
        *inputs, new_scratch_path(spark, "certificates")
    ).read("records")


def build_cause_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Build a lookup of cause codes with their parents, disambiguated titles and code ranges."""
    code_lists = read_table(spark, tables, "code_lists")
    return lookups.build_cause_lookup(
        code_lists, new_scratch_path(spark, "causes")
    ).read("lookup")


def build_occupation_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Build a lookup of current, short and legacy occupation codes with titles and ancestors."""
    code_lists = read_table(spark, tables, "code_lists")
    return lookups.build_occupation_lookup(
        code_lists, new_scratch_path(spark, "jobs")
    ).read("lookup")


def resolve_death_causes(spark: SparkSession, tables: str) -> DataFrame:
    """Count occurrences of each cause of death by certificate line."""
    certificates = read_table(spark, tables, "death_records")
    return causes.resolve_causes(certificates, read_table(spark, tables, "code_lists"))


def deaths_by_cause_chapter(spark: SparkSession, tables: str) -> DataFrame:
    """Count deaths by residence municipality and cause chapter, each at most once per chapter."""
    certificates = read_table(spark, tables, "death_records")
    with_municipality = certificates.withColumn(
        "municipality_code", deaths.place_code("residence")
    )
    code_lists = read_table(spark, tables, "code_lists")
    return causes.count_deaths_by_chapter(
        with_municipality, code_lists, ["municipality_code"]
    )


def deaths_by_occupation(spark: SparkSession, tables: str) -> DataFrame:
    """Count deaths by occupation and sex, resolving both current and legacy occupation codes."""
    certificates = read_table(spark, tables, "death_records")
    code_lists = read_table(spark, tables, "code_lists")
    output = deaths.deaths_by_occupation(
        certificates, code_lists, new_scratch_path(spark, "occupations")
    )
    return output.read("deaths")


def deaths_by_age_range(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the death count and mean age for each of the overlapping ``AGE_RANGES``."""
    return deaths.deaths_by_age_range(
        read_table(spark, tables, "death_records"), AGE_RANGES
    )
