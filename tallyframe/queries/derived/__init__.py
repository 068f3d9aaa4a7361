"""Queries that derive new facts from existing facts before indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.jobs import derive
from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators import reshape
from tallyframe.operators.rejects import accepted
from tallyframe.plans.filters import equals, field, source
from tallyframe.queries.deployment import TODAY
from tallyframe.session import new_scratch_path
from tallyframe.sources.tables import read_facts, read_table


def resample_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Return census facts with population values forward-filled to daily frequency."""
    census = source("census").apply(read_facts(spark, tables))
    output_dir = new_scratch_path(spark, "census")
    output = derive.resample_source(
        census, output_dir, ["population"], [*LOCATION_LEVELS, "facility"], TODAY
    )
    return output.read("facts")


def cumulative_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Build daily snapshots for the current month, each listing all vaccinations to date."""
    columns = ["state", "municipality", "facility", "patient_id", "val"]
    vaccinations = (
        field("vaccinated")
        .apply(read_facts(spark, tables))
        .select("real_date", *columns)
    )
    output = derive.accumulate_rows(
        vaccinations, new_scratch_path(spark, "vaccinated"), TODAY.replace(day=1), TODAY
    )
    return output.read("rows").select("real_date", "original_date", *columns)


def disaggregate_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate lab fields by state and day, adding fields disaggregated by sex and age group."""
    lab_facts = source("lab").apply(read_facts(spark, tables))
    return reshape.disaggregate(lab_facts, by=["sex", "age_group"], keep=["state"])


def merge_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Merge facility sources by location and date, joining this year's census to every date."""
    facts = read_facts(spark, tables)
    facility_facts = source("routine", "surveillance", "hospital").apply(facts)
    census = (
        source("census") & equals("real_date", TODAY.replace(month=1, day=1))
    ).apply(facts)
    output_dir = new_scratch_path(spark, "merged-sources")
    return derive.merge_sources(
        facility_facts, census, output_dir, allow_shared_fields=True
    ).read("merged")


def explode_risk_factors(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each patient's risk score into per-factor contributions."""
    scores = field("risk_score").apply(read_facts(spark, tables))
    return reshape.explode_risk_factors(scores, "patient_id", "risk_blob")
