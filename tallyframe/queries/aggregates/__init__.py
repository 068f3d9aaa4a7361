"""Aggregation queries covering filters, formulas, averages, stock levels and subtotals."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log, sqrt, try_divide, when

from tallyframe.functions.calendars import MONTH, QUARTER
from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators import policies
from tallyframe.operators.datasets import union_sources
from tallyframe.operators.rollup import roll_up
from tallyframe.plans import calculations as calc
from tallyframe.plans.accumulators import WeeklyStreaks
from tallyframe.plans.entities import CountDistinct
from tallyframe.plans.filters import (
    In,
    Interval,
    InLookupTable,
    Regex,
    Where,
    equals,
    field,
    has,
    on_paths,
)
from tallyframe.plans.groups import Dimension, calendar_year, group_names
from tallyframe.plans.query import is_total, level_name, query, sums
from tallyframe.queries.deployment import (
    MONTHLY,
    QUARTERLY,
    REPORTING_YEARS,
    STOCKTAKING_DAY,
)
from tallyframe.sources.tables import read_facts, read_table

POSITIVITY = calc.Formula("positives / tests")


def indicator_table(spark: SparkSession, tables: str) -> DataFrame:
    """Compute tests, overall and female positivity, and doses by municipality and quarter."""
    metrics = {
        **sums("tests", "positives"),
        "positivity": POSITIVITY,
        "female_positivity": POSITIVITY.where(equals("sex", "female")),
        "doses": calc.Formula("doses_first + doses_second"),
    }
    return query(
        read_facts(spark, tables),
        metrics,
        [*LOCATION_LEVELS, QUARTERLY],
        REPORTING_YEARS,
    )


def basic_aggregates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the sum, count, average, min, max and date range by field, state and year."""
    metrics = {
        "total": calc.Sum(),
        "facts": calc.Count(),
        "average": calc.Average(),
        "min_stored": calc.Min(),
        "max_stored": calc.Max(),
        "max_single": calc.RawMax(),
        "first_date": calc.FirstDate(),
        "last_date": calc.LastDate(),
    }
    return query(
        roll_up(read_facts(spark, tables)), metrics, ["field", "state", calendar_year()]
    )


def filter_tree_query(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate cases, tests and visits using nested date, IN-list, location and regex filters."""
    wave_intervals = (
        Interval(date(2020, 3, 1), date(2020, 10, 1))
        | Interval(date(2020, 9, 1), date(2021, 1, 1))
        | Interval(date(2021, 6, 1), date(2022, 1, 1))
    )
    where = (
        field("cases", "tests", "visits")
        & wave_intervals
        & ~equals("sex", "male")
        & In("age_group", ["60-69", "70-79", "80+", None])
        & ~on_paths(
            {"region": "Corvanda"}, {"region": "Belquira", "district": "Zona 2"}
        )
        & ~Regex("facility", "^(Hospital|CLINICA) ")
    )
    metrics = {"total": calc.Sum(), "facts": calc.Count()}
    return query(
        read_facts(spark, tables), metrics, ["region", "state", "field"], where
    )


def risk_factor_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Sum cases and deaths by state and risk factor, without double counting in state totals."""
    metabolic_filter = field("cases") & In("risk_factors", ["diabetes", "obesity"])
    metrics = {**sums("cases", "deaths"), "metabolic_cases": calc.Sum(metabolic_filter)}
    result = query(
        read_facts(spark, tables),
        metrics,
        ["state", Dimension("risk_factors", total=True)],
    )
    return result.select(
        "state", col("risk_factors").alias("risk_factor"), is_total(1), *metrics
    )


def authorized_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum each field per user, restricted by that user's access policies."""
    access_policies = read_table(spark, tables, "access_policies")
    return policies.authorized_totals(
        read_facts(spark, tables), access_policies, ["field"]
    )


def weighted_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Compute average wait per visit, beds per day and visits per report by facility and year."""
    metrics = {
        "mean_wait": calc.weighted_average(field("wait_minutes"), field("visits")),
        "beds_per_day": calc.AverageOverTime(field("beds_occupied")),
        "visits_per_report": calc.AverageOverSequence(
            field("visits"), field("report_no")
        ),
        "visits_in_thousands": calc.ScaledSum(field("visits"), 1000),
    }
    return query(read_facts(spark, tables), metrics, ["facility", calendar_year()])


def last_value_stock(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate stock on each quarter's latest reporting date by facility, by state and overall."""
    aggregates = {
        "stock": calc.Sum(),
        "facts": calc.Count(),
        "average": calc.Average(),
        "smallest": calc.RawMin(),
        "largest": calc.RawMax(),
    }
    last_values = {name: calc.LastValue(agg) for name, agg in aggregates.items()}
    metrics = {"last_date": calc.LastDate(), **last_values}
    groups = [
        QUARTERLY,
        Dimension("state", total=True),
        Dimension("facility", total=True),
    ]
    result = query(read_facts(spark, tables), metrics, groups, field("stock_on_hand"))
    level = level_name({1: "all", 2: "state", 3: "facility"}).alias("group_level")
    return result.select(QUARTERLY.name, level, "state", "facility", *metrics)


def period_end_stock(spark: SparkSession, tables: str) -> DataFrame:
    """Sum stock by facility for each quarter's first and last month, as of the stocktaking date."""
    stock = calc.Sum(field("stock_on_hand"))
    metrics = {
        "opening_stock": stock.where(calc.in_first_subperiod(QUARTER, MONTH)),
        "closing_stock": stock.where(
            calc.in_last_subperiod(QUARTER, MONTH, STOCKTAKING_DAY)
        ),
    }
    return query(
        read_facts(spark, tables), metrics, ["facility", QUARTERLY], REPORTING_YEARS
    )


def subtotal_table(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate testing metrics by state, year and sex, with subtotals computed from the facts."""
    metrics = {
        **sums("tests", "positives"),
        "positivity": POSITIVITY,
        "patients": CountDistinct("patient_id", field("tests")),
    }
    groups = [
        Dimension("state", total=True, include_null=False, include_all=True),
        calendar_year(total=True),
        Dimension("sex", total=True),
    ]
    group_cols = [group.name for group in groups]
    total_of = level_name(dict(enumerate(group_cols))).alias("total_of")
    return query(read_facts(spark, tables), metrics, groups).select(
        *group_cols, total_of, *metrics
    )


def custom_aggregates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the built-in sum and custom geometric mean and RMS aggregates by field and state."""
    value = col("val")
    log_value = log(when(value > 0, value))
    metrics = {
        "total": calc.Sum(),
        "geometric_mean": calc.CustomAggregate(
            {
                "logs": calc.PartialAggregate(F.sum, log_value),
                "count": calc.PartialAggregate(F.count, log_value, F.sum),
            },
            lambda logs, count: exp(try_divide(logs, count)),
        ),
        "root_mean_square": calc.CustomAggregate(
            {
                "squares": calc.PartialAggregate(F.sum, value * value),
                "count": calc.PartialAggregate(F.count, value, F.sum),
            },
            lambda squares, count: sqrt(squares / count),
        ),
    }
    return query(read_facts(spark, tables), metrics, ["field", "state"])


def place_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count locations reporting each field and compute the share of known municipalities covered."""
    gazetteer = read_table(spark, tables, "gazetteer")
    known_locations = (
        has("municipality")
        .apply(gazetteer)
        .select(*LOCATION_LEVELS)
        .fillna("")
        .distinct()
    )
    counts = {
        "states": CountDistinct("state"),
        "districts": CountDistinct("district"),
        "municipalities": CountDistinct("municipality"),
        "affected": CountDistinct("municipality", Where(col("val") > 0)),
    }
    metrics = counts | {
        "known": CountDistinct(
            "municipality", InLookupTable(known_locations, blank_is_missing=True)
        )
    }
    groups = [Dimension("field", total=True), replace(MONTHLY, total=True)]
    known_count = known_locations.agg(F.count("*")).scalar()
    return query(read_facts(spark, tables), metrics, groups).select(
        level_name({0: "all", 1: "field", 2: "month"}).alias("group_level"),
        *group_names(groups),
        *counts,
        try_divide(coalesce("known", lit(0)), known_count).alias("coverage"),
    )


def place_list_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum each field by state for locations on and off a watchlist.

    The priority total covers watchlist locations or ages 80+, excluding facilities with deaths.
    """
    facts = read_facts(spark, tables)
    levels = [*LOCATION_LEVELS, "facility"]

    def find_facilities(field_name: str, condition: Column) -> DataFrame:
        return (
            (field(field_name) & has("facility"))
            .apply(facts)
            .where(condition)
            .select(*levels)
        )

    southern_locations = (
        read_table(spark, tables, "gazetteer")
        .where("lat < -12")
        .select(*LOCATION_LEVELS)
    )
    on_watchlist = InLookupTable(
        union_sources(
            [southern_locations, find_facilities("stockout_days", col("val") >= 4)]
        )
    )
    has_deaths = InLookupTable(find_facilities("deaths", col("val") > 0))
    metrics = {
        "watched": calc.Sum(on_watchlist),
        "unwatched": calc.Sum(~on_watchlist),
        "priority": calc.Sum(~has_deaths & (on_watchlist | equals("age_group", "80+"))),
    }
    return query(facts, metrics, ["region", "state", "field"])


def reporting_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find each field's longest weekly reporting streak and gap by facility, state and overall."""
    streaks = calc.AccumulatorAggregate(WeeklyStreaks(), ["real_date"])
    metrics = {"total": calc.Sum()} | {
        name: streaks[name] for name in WeeklyStreaks.result.names
    }
    groups = [
        "field",
        Dimension("state", total=True),
        Dimension("facility", total=True),
    ]
    level = level_name({1: "all", 2: "state", 3: "facility"}).alias("group_level")
    result = query(read_facts(spark, tables), metrics, groups, REPORTING_YEARS)
    return result.select("field", level, "state", "facility", *metrics)
