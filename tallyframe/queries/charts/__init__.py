"""Queries for dashboard tables and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, element_at

from tallyframe.functions.ages import AGE_BANDS
from tallyframe.model import LOCATION_LEVELS
from tallyframe.operators import charts, results, rules
from tallyframe.operators.ordering import paginate
from tallyframe.operators.rollup import roll_up
from tallyframe.plans.calculations import Average, Formula, LastValue, Rolling, Sum
from tallyframe.plans.entities import CountDistinct
from tallyframe.plans.filters import field, has
from tallyframe.plans.groups import Dimension
from tallyframe.plans.query import is_total, query, sums
from tallyframe.queries.deployment import MONTHLY, REPORTING_YEARS, WEEKLY
from tallyframe.session import new_scratch_path
from tallyframe.sources.tables import read_facts, read_table

NAMED_FACILITY = Dimension("facility", include_null=False)


def _monthly_per_facility(facts: DataFrame, field_name: str) -> DataFrame:
    return query(
        facts,
        {"val": Sum(field(field_name))},
        [NAMED_FACILITY, MONTHLY],
        REPORTING_YEARS,
    )


def bump_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Return monthly ranks for the 25 facilities with the most births in the first month."""
    births = _monthly_per_facility(read_facts(spark, tables), "births")
    return charts.bump_ranks(births, ["facility"], MONTHLY, "val", count=25)


def heat_tiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each facility's months and stockout days as parallel arrays, highest total first."""
    stockout_days = _monthly_per_facility(read_facts(spark, tables), "stockout_days")
    tiles = charts.heat_tiles(stockout_days, ["facility"], MONTHLY, "val")
    return tiles.selectExpr(
        "facility", "row_no", "total", "periods AS months", "values AS tile_values"
    )


def line_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return monthly testing metrics and two-year totals for the top 20 municipalities by tests."""
    metrics = {**sums("tests", "positives"), "positivity": Formula("positives / tests")}
    where = REPORTING_YEARS & has("municipality")
    series = charts.line_series(
        read_facts(spark, tables), metrics, LOCATION_LEVELS, MONTHLY, where, count=20
    )
    return series.select(
        "series_no",
        MONTHLY.name,
        *LOCATION_LEVELS,
        *metrics,
        "total_tests",
        "total_positivity",
    )


def rolling_line_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return weekly cases and a seven-week rolling average for the top five districts by cases."""
    metrics = {**sums("cases"), "rolling_avg": Rolling(field("cases"), avg, size=7)}
    series_keys = LOCATION_LEVELS[:3]
    where = REPORTING_YEARS & has("district")
    series = charts.line_series(
        read_facts(spark, tables), metrics, series_keys, WEEKLY, where, count=5
    )
    return series.select(
        "series_no", WEEKLY.name, *series_keys, *metrics, "total_cases"
    )


def number_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return each field's total, average, monthly totals and latest monthly total."""
    facts = read_facts(spark, tables)
    metrics = {"total": Sum(), "average": Average()}
    last_point = element_at("trend", -1)
    return charts.number_trend(
        facts, metrics, ["field"], MONTHLY, REPORTING_YEARS
    ).select(
        "field",
        *metrics,
        col("trend")[MONTHLY.name].alias("months"),
        col("trend")["total"].alias("monthly_totals"),
        last_point[MONTHLY.name].alias("last_month"),
        last_point["total"].alias("last_total"),
    )


def filter_results(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten facilities by births after filtering on stockouts, visits and doses."""
    metrics = sums("visits", "doses_first", "births", "stockout_days")
    filter_steps = [
        rules.Remove("births", rules.is_null),
        rules.Keep("stockout_days", rules.between(1, 40)),
        rules.Keep("visits", rules.above_average),
        rules.Remove("doses_first", rules.in_quantile(1, of=4)),
        rules.Keep("births", rules.top(10)),
    ]
    return rules.filter_results(
        query(read_facts(spark, tables), metrics, [NAMED_FACILITY]), filter_steps
    )


def scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Rank and classify active facilities by stockout days."""
    classification_rules = {
        "below_average": rules.below_average,
        "above_average": rules.above_average,
        "top_quartile": rules.in_quantile(4, of=4),
        "lowest_ten": rules.bottom(10),
        "zero": rules.is_zero,
        "no_data": rules.is_null,
    }
    result = query(
        read_facts(spark, tables), sums("visits", "stockout_days"), [NAMED_FACILITY]
    )
    return rules.scorecard(result.drop("visits"), "stockout_days", classification_rules)


def sorted_table(spark: SparkSession, tables: str) -> DataFrame:
    """Sum tests by state and facility with state subtotals, naturally sorted in pages of 50."""
    groups = ["state", Dimension("facility", total=True)]
    pages = paginate(
        query(read_facts(spark, tables), sums("tests"), groups),
        ["state", "facility"],
        50,
    )
    return pages.select("row_no", "page_no", "state", "facility", is_total(1), "tests")


def search_with_total_row(spark: SparkSession, tables: str) -> DataFrame:
    """Compute vaccine dropout for locations matching a text search, with a total row."""
    keys = ["municipality", "facility"]
    doses = query(read_facts(spark, tables), sums("doses_first", "doses_second"), keys)
    matches_with_total = results.with_total_row(
        results.search(doses, keys, ["sao", "clínica"]), keys
    )
    formulas = {"gap": "doses_first - doses_second", "dropout": "gap / doses_first"}
    return results.with_custom_fields(matches_with_total, formulas)


def pie_with_other(spark: SparkSession, tables: str) -> DataFrame:
    """Sum malaria cases for the top ten municipalities, grouping the rest into one slice."""
    metrics = sums("malaria_child", "malaria_adult")
    result = query(
        read_facts(spark, tables), metrics, ["municipality"], has("municipality")
    )
    return charts.pie_with_other(result, "municipality", count=10)


def hierarchy_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Compute cases, deaths, fatality rate and distinct patients at every location level."""
    metrics = {
        **sums("cases", "deaths"),
        "fatality": Formula("deaths / cases"),
        "patients": CountDistinct("patient_id", field("cases", "deaths")),
    }
    return charts.hierarchy_tree(read_facts(spark, tables), metrics)


def period_hierarchy(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up first doses and latest stock by region, month and state, with a grand total."""
    metrics = {**sums("doses_first"), "stock": LastValue(Sum(field("stock_on_hand")))}
    levels = ["region", MONTHLY, "state"]
    return charts.hierarchy_tree(read_facts(spark, tables), metrics, levels).drop(
        "name"
    )


def map_points(spark: SparkSession, tables: str) -> DataFrame:
    """Sum cases and tests by municipality, with a unique label and map coordinates."""
    facts = read_facts(spark, tables)
    gazetteer = read_table(spark, tables, "gazetteer")
    metrics = sums("cases", "tests")
    points = charts.map_points(
        facts, metrics, "municipality", gazetteer, ancestors=["state"]
    )
    coordinate_exprs = ["municipality_lat AS lat", "municipality_lon AS lon"]
    return points.selectExpr(
        *LOCATION_LEVELS, "label", *coordinate_exprs, "state_lat", "state_lon", *metrics
    )


def pivot_by_age_group(spark: SparkSession, tables: str) -> DataFrame:
    """Sum cases by state and week, pivoted to one column per age group."""
    cases = Sum(field("cases"))
    columns = {
        "age_" + band.replace("-", "_").replace("+", "_plus"): band
        for band in AGE_BANDS
    }
    metrics = charts.pivot_calculation(
        cases, "age_group", columns, other="age_other"
    ) | {"total": cases}
    return query(read_facts(spark, tables), metrics, ["state", WEEKLY])


def windowed_formulas(spark: SparkSession, tables: str) -> DataFrame:
    """Apply window formulas to monthly testing across each level: overall, state and facility."""
    rolling_sums = {
        name: Rolling(field(name), size=3) for name in ("tests", "positives")
    }
    metrics = sums(*rolling_sums) | {
        "rolling_positivity": Formula("positives / tests", rolling_sums)
    }
    formulas = {
        "negatives": "tests - positives",
        "cumulative_share": "cumulative_sum(negatives) / total(negatives)",
        "moving_avg": "moving_average(negatives, 3)",
        "change": "difference_from_previous(moving_avg)",
    }
    facts = read_facts(spark, tables)
    levels = ["state", "facility"]
    return charts.hierarchy_series(
        facts, metrics, levels, MONTHLY, formulas, REPORTING_YEARS, no_data_as_zero=True
    )
