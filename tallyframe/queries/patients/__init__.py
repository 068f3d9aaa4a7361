"""Patient count queries, both exact and estimated from stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyframe.jobs.indexing import store_entity_sketches, store_sketches
from tallyframe.operators.entity_sketches import estimate_entities
from tallyframe.plans.entities import (
    ApproxCountDistinct,
    ApproxSetSize,
    Cohort,
    CountDistinct,
    EntityCount,
    HllSketch,
    SetSize,
    ThetaSketch,
)
from tallyframe.plans.filters import Where, field, has
from tallyframe.plans.groups import ComputedGroup, Dimension, calendar_year
from tallyframe.plans.query import is_total, level_name, query, sums
from tallyframe.queries.deployment import MONTHLY
from tallyframe.session import new_scratch_path
from tallyframe.sources.tables import read_facts

PATIENT = "patient_id"

# Per-patient aggregates, and the predicates on them that select which patients to count.
TOTALS = sums("tests", "positives", "hospitalized", "vaccinated")
CONDITIONS = {
    "patients": lambda **_: lit(True),
    "retested": lambda tests, **_: tests >= 2,
    "mostly_positive": lambda tests, positives, **_: (tests > 0)
    & (positives > tests / 2),
    "severe_unvaccinated": lambda hospitalized, vaccinated, **_: (
        (hospitalized >= 1) & (vaccinated == 0)
    ),
}


def distinct_patients(spark: SparkSession, tables: str) -> DataFrame:
    """Count distinct tested patients, diagnosed patients and facilities per district and month."""
    tests_or_cases = field("tests", "cases")
    fields = {
        "tested_patients": CountDistinct(PATIENT, field("tests")),
        "case_patients": CountDistinct(PATIENT, field("cases")),
        "facilities": CountDistinct("facility", tests_or_cases),
        "facilities_with_missing": CountDistinct(
            "facility", tests_or_cases, count_missing=True
        ),
    }
    return query(read_facts(spark, tables), fields, ["state", "district", MONTHLY])


def patients_meeting_condition(spark: SparkSession, tables: str) -> DataFrame:
    """Count the patients matching each predicate in ``CONDITIONS``, per state and year."""
    fields = {
        name: EntityCount(PATIENT, TOTALS, cond) for name, cond in CONDITIONS.items()
    }
    return query(
        read_facts(spark, tables), fields, ["state", calendar_year()], has(PATIENT)
    )


def cohort_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Compute positive, hospitalized and vaccinated cohort overlaps, per state and overall."""
    positive, hospitalized, vaccinated = (
        Cohort(field(name)) for name in ("positives", "hospitalized", "vaccinated")
    )
    cohorts = {
        "any_cohort": positive | hospitalized | vaccinated,
        "positive": positive,
        "positive_and_hospitalized": positive & hospitalized,
        "ill_not_vaccinated": (positive | hospitalized) - vaccinated,
    }
    fields = {name: SetSize(PATIENT, cohort) for name, cohort in cohorts.items()}
    has_event = has(PATIENT) & Where(col("val") > 0)
    result = query(
        read_facts(spark, tables), fields, [Dimension("state", total=True)], has_event
    )
    return result.select("state", is_total(), *fields)


def approx_cohort_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate tested and vaccinated overlap from one stored theta sketch per region and cohort."""
    sketch = ThetaSketch(PATIENT, field("tests", "vaccinated") & has(PATIENT))
    path = new_scratch_path(spark, "cohorts")
    sketches = store_sketches(
        read_facts(spark, tables), sketch, ["region", "field"], path
    )
    tested = Cohort(field("tests"))
    vaccinated = Cohort(field("vaccinated"))
    cohorts = {
        "tested": tested,
        "vaccinated": vaccinated,
        "either": tested | vaccinated,
        "both_cohorts": tested & vaccinated,
        "tested_only": tested - vaccinated,
    }
    fields = {name: ApproxSetSize("sketch", cohort) for name, cohort in cohorts.items()}
    result = query(sketches, fields, [Dimension("region", total=True)])
    return result.select("region", is_total(), *fields)


def approx_patient_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct patients per field by month, state and overall from monthly sketches."""
    sketch = HllSketch(PATIENT, has(PATIENT))
    path = new_scratch_path(spark, "patients")
    sketches = store_sketches(
        read_facts(spark, tables), sketch, ["field", "state", MONTHLY], path
    )
    groups = [
        "field",
        Dimension("state", total=True),
        Dimension(MONTHLY.name, total=True),
    ]
    result = query(sketches, {"patients": ApproxCountDistinct("sketch")}, groups)
    level = level_name({1: "all", 2: "state", 3: "month"}).alias("group_level")
    return result.select("field", level, "state", MONTHLY.name, "patients")


def approx_patient_conditions(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate patients per condition on yearly and all-time totals, using monthly sketches."""
    facts = read_facts(spark, tables)
    path = new_scratch_path(spark, "patient-totals")
    sketches = store_entity_sketches(facts, PATIENT, TOTALS, ["region", MONTHLY], path)
    year = ComputedGroup("calendar_year", F.year(MONTHLY.name), total=True)
    result = estimate_entities(
        sketches, CONDITIONS, [year, Dimension("region", total=True)]
    )
    level = level_name({0: "all", 1: "year", 2: "region"}).alias("group_level")
    return result.select(level, "region", year.name, *CONDITIONS)
