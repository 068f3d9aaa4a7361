"""Calendar bucketing, relative date range and time series queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, desc, lit, when

from tallyframe.functions import calendars
from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators.buckets import explode_date_buckets, query_date_ranges
from tallyframe.operators.results import with_custom_fields
from tallyframe.operators.running import WindowFrame
from tallyframe.operators.timeseries import (
    SeriesWindow,
    daily_forward_filled_totals,
    with_share,
)
from tallyframe.plans.calculations import (
    Average,
    AverageOverTime,
    Count,
    Formula,
    Rolling,
    Sum,
)
from tallyframe.plans.filters import ALL_TIME, field
from tallyframe.plans.groups import group_names
from tallyframe.plans.query import query
from tallyframe.plans.relative_dates import RelativeDates
from tallyframe.queries.deployment import (
    FISCAL_START_MONTH,
    MONTHLY,
    REPORTING_YEARS,
    STOCKTAKING_DAY,
    TODAY,
    WEEKLY,
)
from tallyframe.session import checkpoint
from tallyframe.sources.tables import read_facts

# Date ranges of the response phases. They are not all contiguous.
PHASES = calendars.DateBuckets(
    [
        (date(2020, 3, 15), date(2020, 10, 1)),
        (date(2020, 10, 1), date(2021, 7, 20)),
        (date(2021, 11, 1), date(2022, 1, 1)),
    ]
)
UNITS = {
    "day": calendars.DAY,
    "week": calendars.WEEK,
    "month": calendars.MONTH,
    "quarter": calendars.QUARTER,
}
ETHIOPIAN_UNITS = {
    "month": calendars.ETHIOPIAN_MONTH,
    "quarter": calendars.ETHIOPIAN_QUARTER,
    "year": calendars.ETHIOPIAN_YEAR,
    "fiscal_month": calendars.ETHIOPIAN_FISCAL_MONTH,
    "fiscal_quarter": calendars.ETHIOPIAN_FISCAL_QUARTER,
    "fiscal_year": calendars.ETHIOPIAN_FISCAL_YEAR,
}
TOTAL = {"total": Sum()}
SUM_AND_COUNT = {"total": Sum(), "facts": Count()}


def calendar_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each field per region by day, week, month, quarter, year, phase and all time."""
    units = UNITS | {"year": calendars.YEAR, "custom": PHASES}
    starts = {name: unit.start(col("real_date")) for name, unit in units.items()}
    starts["all"] = lit(None).cast("date")
    buckets = [
        {"granularity": lit(name), "bucket_start": day} for name, day in starts.items()
    ]
    bucketed_df = explode_date_buckets(
        read_facts(spark, tables), ["region", "field"], buckets
    )
    in_range_df = bucketed_df.where("bucket_start IS NOT NULL OR granularity = 'all'")
    return query(
        in_range_df, SUM_AND_COUNT, ["granularity", "bucket_start", "region", "field"]
    )


def relative_date_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each field over date picker ranges relative to ``STOCKTAKING_DAY``."""
    relative_dates = RelativeDates(STOCKTAKING_DAY, FISCAL_START_MONTH)
    ranges = {
        "this_month": relative_dates.this("month"),
        "last_30_days": relative_dates.last(30, "day"),
        "last_2_quarters": relative_dates.last(2, "quarter"),
        "last_2_quarters_and_current": relative_dates.last(
            2, "quarter", include_current=True
        ),
        "this_fiscal_year": relative_dates.this("fiscal_year"),
        "last_fiscal_half": relative_dates.last(1, "fiscal_half"),
        "year_to_date": relative_dates.year_to_date(),
        "previous_year_to_date": relative_dates.year_to_date(years_back=1),
        "since_2021_03_01": relative_dates.since(date(2021, 3, 1)),
        "all_time": ALL_TIME,
    }
    totals = query_date_ranges(
        read_facts(spark, tables), SUM_AND_COUNT, ["field"], ranges
    )
    return totals.select("range_name", "field", "from_date", "to_date", *SUM_AND_COUNT)


def seasonal_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each field by day, week, month and quarter of year, across all years."""
    buckets = [
        {"unit": lit(f"{name}_of_year"), "slot": unit.slot_of_year(col("real_date"))}
        for name, unit in UNITS.items()
    ]
    bucketed_df = explode_date_buckets(read_facts(spark, tables), ["field"], buckets)
    return query(
        bucketed_df, SUM_AND_COUNT | {"average": Average()}, ["unit", "slot", "field"]
    )


def epi_weeks(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the surveillance fields per state by WHO and CDC epidemiological week."""
    buckets = [
        {"scheme": lit(name), "week_start": scheme.start(col("real_date"))}
        for name, scheme in {
            "WHO": calendars.WHO_WEEK,
            "CDC": calendars.CDC_WEEK,
        }.items()
    ]
    case_facts = field("cases", "fever_cases", "measles_cases").apply(
        read_facts(spark, tables)
    )
    groups = ["scheme", "week_start", "state", "field"]
    totals = query(
        explode_date_buckets(case_facts, ["state", "field"], buckets), TOTAL, groups
    )
    start = col("week_start")
    epi_columns = [
        calendars.epi_year(start).alias("epi_year"),
        calendars.epi_week(start).alias("epi_week"),
    ]
    return totals.select(*groups, *epi_columns, "total")


def fiscal_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Sum each field per region by fiscal quarter, half and year, for July and February starts."""
    units = [
        (name, calendars.Months(num_months, start_month))
        for start_month in (FISCAL_START_MONTH, 2)
        for name, num_months in {"quarter": 3, "half": 6, "year": 12}.items()
    ]
    buckets = [
        {
            "start_month": lit(unit.start_month),
            "unit": lit(name),
            "bucket_start": unit.start(col("real_date")),
            "label": unit.label(col("real_date")),
        }
        for name, unit in units
    ]
    df = explode_date_buckets(
        read_facts(spark, tables), ["region", "field"], buckets, calendars.MONTH
    )
    return query(
        df, TOTAL, ["start_month", "unit", "bucket_start", "region", "field", "label"]
    )


def ethiopian_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Sum each field by month, quarter and year in the Ethiopian civil and fiscal calendars."""
    buckets = [
        {"unit": lit(name), "bucket_start": unit.start(col("real_date"))}
        for name, unit in ETHIOPIAN_UNITS.items()
    ]
    groups = ["unit", "bucket_start", "field"]
    start = col("bucket_start")
    totals = query(
        explode_date_buckets(read_facts(spark, tables), ["field"], buckets),
        TOTAL,
        groups,
    )
    fiscal_year = when(
        col("unit").startswith("fiscal"), calendars.ethiopian_fiscal_year(start)
    )
    ethiopian_date = calendars.to_ethiopian(start)
    return totals.select(
        *groups,
        ethiopian_date["year"].alias("et_year"),
        ethiopian_date["month"].alias("et_month"),
        fiscal_year.alias("fiscal_year"),
        "total",
    )


def incidence_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly cases per 100,000 people by state, forward-filling population reports."""
    facts = read_facts(spark, tables)
    population = daily_forward_filled_totals(
        field("population").apply(facts),
        series=["field", *LOCATION_LEVELS, "facility"],
        by=["field", "state"],
        first_date=REPORTING_YEARS.start,
        last_date=TODAY,
    )
    cases = field("cases").apply(facts).select(*population.columns)
    inputs = {
        "population": AverageOverTime(field("population")),
        "cases": Sum(field("cases")),
    }
    fields = inputs | {"per_100k": Formula("100000 * cases / population", inputs)}
    return query(population.union(cases), fields, ["state", MONTHLY], REPORTING_YEARS)


def rolling_window(spark: SparkSession, tables: str) -> DataFrame:
    """Return gap-filled weekly fever cases per facility, with trailing seven-week aggregates."""
    fever = field("fever_cases")
    agg_funcs = {"sum": F.sum, "avg": avg, "min": F.min, "max": F.max}
    rolling = {
        f"rolling_{name}": Rolling(fever, func, 7) for name, func in agg_funcs.items()
    }
    fields = {"val": Sum(fever), **rolling}
    return query(
        read_facts(spark, tables), fields, ["facility", WEEKLY], REPORTING_YEARS
    )


def running_calculations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute running total, moving average, change and shares of monthly facility first doses."""
    facts = read_facts(spark, tables)
    fields = {"val": Sum(field("doses_first"))}
    monthly = query(
        facts, fields, ["facility", MONTHLY], REPORTING_YEARS, fill_dates=True
    )
    window = SeriesWindow(["facility"], [MONTHLY.name])
    running_df = monthly.withColumns(
        {
            "cumulative": window.cumulative_sum("val"),
            "moving_avg": window.moving_average("val", 3),
            "change": window.change("val"),
        }
    )
    shares_df = with_share(checkpoint(running_df), "share_of_all", "val")
    shares_df = with_share(shares_df, "share_of_month", "val", [MONTHLY.name])
    return shares_df.select(*running_df.columns, "share_of_month", "share_of_all")


def visit_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the cumulative share of visits over facility-months, ordered by visits descending."""
    groups = ["state", "facility", MONTHLY]
    monthly = checkpoint(
        query(read_facts(spark, tables), {"visits": Sum(field("visits"))}, groups)
    )
    formulas = {
        "cumulative": "cumulative_sum(visits)",
        "share_reached": "cumulative / total(visits)",
        "moving_avg": "moving_average(visits, 10)",
        "step": "difference_from_previous(visits)",
    }
    sort_keys = [desc("visits"), *map(asc_nulls_last, group_names(groups))]
    return with_custom_fields(monthly, formulas, frame=WindowFrame(sort_keys))
