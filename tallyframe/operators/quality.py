"""Data quality: how regularly, how recently and how completely each location reports each field.

A field's reporting periods are the dates on which any location reported it, and a missed period
counts as 0. Scores are computed from aggregates over the reported periods only, which avoids
materializing the sparse cross join of all locations and all periods.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    exp,
    expr,
    flatten,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    median,
    rint,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tallyframe.functions.text import first_matching_rule
from tallyframe.operators.formula_sets import Indicators
from tallyframe.operators.joins import as_lookup
from tallyframe.operators.rollup import roll_up
from tallyframe.plans.aggregates import DEPTH_COLUMN
from tallyframe.plans.calculations import Count, FirstDate, LastDate
from tallyframe.plans.entities import CountDistinct
from tallyframe.plans.filters import NO_FILTER, Filter, Interval, has
from tallyframe.plans.groups import ComputedGroup, Dimension
from tallyframe.plans.query import query
from tallyframe.session import stage

# Scoring requires at least five periods. The maximum score is 6, with up to 4 for completeness.
MIN_PERIODS = 5
MAX_SCORE, MAX_COMPLETENESS = 6, 4
# Exponential rates per period at which the age score grows and the freshness score decays.
AGE_RATE, STALENESS_RATE = 0.05, 0.5
# The fraction of the maximum score that must be exceeded for each grade.
GRADE_THRESHOLDS = {"very_high": 0.8, "high": 0.6, "medium": 0.4, "low": 0.2}


def field_periods(facts: DataFrame, dates: Interval) -> DataFrame:
    """Return each field's periods with their ``index``, count and median gap ``period_days``."""
    field_window = Window.partitionBy("field")
    ordered_window = field_window.orderBy("period")
    indexed_df = (
        dates.apply(facts)
        .select("field", col("real_date").alias("period"))
        .distinct()
        .withColumn("index", row_number().over(ordered_window) - 1)
        .withColumn("gap", datediff("period", lag("period").over(ordered_window)))
    )
    return indexed_df.withColumns(
        {
            "periods": F.count("*").over(field_window),
            "period_days": median("gap").over(field_window),
        }
    ).drop("gap")


def reporting_profile(
    facts: DataFrame,
    place: str,
    dates: Interval,
    where: Filter = NO_FILTER,
    overall: bool = False,
    listed: bool = False,
) -> DataFrame:
    """Compute the aggregates used for scoring, per field and location with facts in ``dates``.

    ``where`` filters the facts that are counted, without affecting the periods or ``first_report``.
    ``overall`` adds a row per field, with a null location, aggregated over all facts. ``listed``
    adds ``counts``, a map from the index of each reported period to its count.
    """
    period = ComputedGroup("period", dates.keep(col("real_date")))
    counts_df = query(
        facts,
        {"count": Count(where), "first_report": FirstDate()},
        ["field", period, Dimension(place, total=overall, include_null=overall)],
    )
    if overall:
        counts_df = counts_df.where((col(DEPTH_COLUMN) == 2) | col(place).isNotNull())
    counts_df = counts_df.join(
        as_lookup(field_periods(facts, dates)), ["field", "period"], "left"
    )
    is_reported = col("period").isNotNull() & (col("count") > 0)
    passthrough_funcs = {"periods": F.max, "period_days": F.max, "first_report": F.min}
    passthrough_aggs = [
        agg_func(name).alias(name) for name, agg_func in passthrough_funcs.items()
    ]
    histogram_df = counts_df.groupBy(
        "field", place, when(is_reported, col("count")).alias("count")
    ).agg(
        count_if(is_reported).alias("times"),
        F.sum("index").alias("indexes"),
        F.max(when(is_reported, col("period"))).alias("last_report"),
        *passthrough_aggs,
        *(
            [collect_list(when(is_reported, struct("index", "count"))).alias("listed")]
            * listed
        ),
    )
    count, frequency = col("count"), col("times")
    profile_df = histogram_df.groupBy("field", place).agg(
        F.sum(frequency).alias("reported"),
        F.sum(count * frequency).alias("total"),
        F.sum(_to_decimal(count) * count * frequency).alias("squares"),
        F.sum(_to_decimal(count) * col("indexes")).alias("index_total"),
        F.min(count).alias("smallest"),
        F.max(count).alias("max_count"),
        F.max(struct(frequency, (-count).alias("negated"))).alias("commonest"),
        F.max("last_report").alias("last_report"),
        *passthrough_aggs,
        *([map_from_entries(flatten(collect_list("listed"))).alias("counts")] * listed),
    )
    return profile_df.where(col("reported") > 0)


def _to_decimal(count: Column) -> Column:
    """Cast to decimal: products of counts can overflow 64 bits, and rounding ties must be exact."""
    return count.cast("decimal(38, 0)")


def _scaled_stddev() -> Column:
    """Return the population standard deviation of the counts times the number of periods."""
    return sqrt(
        col("squares") * col("periods") - _to_decimal(col("total")) * col("total")
    )


def _has_enough_periods() -> Column:
    return col("periods") >= MIN_PERIODS


def _round_score(score: Column) -> Column:
    return when(_has_enough_periods(), rint(score).cast("int")).otherwise(0)


def _completeness_score() -> Column:
    uniformity = greatest(1 - _scaled_stddev() / col("total"), lit(0.0))
    return _round_score(MAX_COMPLETENESS * uniformity)


def _score_components(as_of: date | None) -> dict[str, Column]:
    if as_of is None:
        raise ValueError(
            "Dates without an end need as_of, the day on which freshness is judged"
        )
    periods = col("periods")
    total = _to_decimal(col("total"))
    age_in_periods = datediff("last_report", "first_report") / col("period_days")
    periods_since_report = datediff(lit(as_of), "last_report") / col("period_days")
    # Least-squares slope of the counts against the indexes 0 to n - 1, divided by the mean count.
    relative_slope = try_divide(
        (12 * col("index_total") - 6 * (periods - 1) * total).cast("double"),
        ((periods * periods - 1) * total).cast("double"),
    )
    return {
        "age_score": 1 - exp(-AGE_RATE * age_in_periods),
        "freshness": exp(-STALENESS_RATE * periods_since_report),
        "trend": F.round(greatest(least(relative_slope, lit(0.0)), lit(-1.0)), 12),
    }


def period_name(days: Column) -> Column:
    """Map the typical number of days between reports to a frequency label."""
    frequency_rules = {
        "daily": days < 2,
        "weekly": (days >= 5) & (days < 10),
        "monthly": (days >= 25) & (days < 40),
        "quarterly": (days > 75) & (days <= 120),
        "yearly": (days > 300) & (days < 450),
    }
    return coalesce(first_matching_rule(frequency_rules), lit("unknown"))


def completeness_scores(
    facts: DataFrame, place: str, dates: Interval, where: Filter = NO_FILTER
) -> DataFrame:
    """Score from 0 to 4 how evenly each location's facts are distributed over a field's periods."""
    missed_periods = col("periods") - col("reported")
    return reporting_profile(dates.apply(facts), place, dates, where).select(
        "field",
        place,
        "periods",
        "total",
        expr("total div periods").alias("average"),
        when(missed_periods > 0, 0).otherwise(col("smallest")).alias("min_count"),
        "max_count",
        when(missed_periods >= col("commonest.times"), 0)
        .otherwise(-col("commonest.negated"))
        .alias("mode_count"),
        (_scaled_stddev() / col("periods")).alias("deviation"),
        _completeness_score().alias("score"),
        _has_enough_periods().alias("success"),
    )


def indicator_characteristics(
    facts: DataFrame,
    place: str,
    dates: Interval,
    where: Filter = NO_FILTER,
    as_of: date | None = None,
) -> DataFrame:
    """Return each field's reporting period and per-location age, freshness and downward ``trend``.

    Freshness is measured relative to ``as_of``, which defaults to the end of ``dates``.
    """
    return (
        reporting_profile(facts, place, dates, where)
        .where(_has_enough_periods())
        .select(
            "field",
            place,
            "period_days",
            period_name(col("period_days")).alias("period_name"),
            "first_report",
            "last_report",
            *[
                score.alias(name)
                for name, score in _score_components(as_of or dates.end).items()
            ],
        )
    )


def quality_report(
    facts: DataFrame,
    place: str,
    dates: Interval,
    where: Filter = NO_FILTER,
    as_of: date | None = None,
) -> DataFrame:
    """Return each field's ``score`` and ``grade``, per location and overall (null location)."""
    profile_df = reporting_profile(facts, place, dates, where, overall=True)
    return _with_score_and_grade(profile_df, as_of or dates.end, "field", place)


def _with_score_and_grade(
    profile_df: DataFrame, as_of: date | None, *passthrough_cols: Column | str
) -> DataFrame:
    characteristics = sum(_score_components(as_of).values())
    components_df = profile_df.select(
        *passthrough_cols,
        _has_enough_periods().alias("success"),
        _round_score(characteristics).alias("characteristics"),
        _completeness_score().alias("completeness"),
    )
    score = col("characteristics") + col("completeness")
    grade_rules = {
        name: score / MAX_SCORE > threshold
        for name, threshold in GRADE_THRESHOLDS.items()
    }
    grade = first_matching_rule(grade_rules | {"very_low": score.isNotNull()})
    return components_df.withColumns({"score": score, "grade": grade})


def indicator_quality_report(
    facts: DataFrame,
    indicators: Indicators,
    place: str,
    dates: Interval,
    as_of: date | None = None,
) -> DataFrame:
    """Build a ``quality_report`` for indicators, adding total ``reports`` and ``period_reports``.

    An indicator uses the facts of every field it depends on, each counted once. Facts are
    pre-aggregated to daily counts before the join fans them out to the indicators.
    """
    key = ["field", "real_date", place]
    measures = {"val_count": F.sum}
    daily_df = roll_up(indicators.keep_facts_used(facts), key, measures)
    joined_df = daily_df.join(indicators.fields, "field").withColumn(
        "field", col("indicator_id")
    )
    indicator_counts_df = stage(roll_up(joined_df, key, measures))
    profile_df = reporting_profile(
        indicator_counts_df, place, dates, overall=True, listed=True
    )
    indexes = sequence(lit(0), col("periods").cast("int") - 1)
    period_counts = transform(
        indexes, lambda index: coalesce(col("counts")[index], lit(0))
    )
    report_cols = col("total").alias("reports"), period_counts.alias("period_reports")
    return _with_score_and_grade(
        profile_df,
        as_of or dates.end,
        col("field").alias("indicator_id"),
        place,
        *report_cols,
    )


def reporting_table(
    facts: DataFrame,
    place: str,
    start_date: date,
    today: date,
    where: Filter = NO_FILTER,
) -> DataFrame:
    """Count expected, received and missed reports per field and location.

    ``silent_days`` is the number of days since the last report.
    """
    dates = Interval.through(start_date, today)
    expected_df = query(
        facts, {"expected": CountDistinct("real_date")}, ["field"], dates
    )
    calculations = {"reported": CountDistinct("real_date"), "last_report": LastDate()}
    reported_df = query(
        facts, calculations, ["field", place], dates & has(place) & where
    )
    return reported_df.join(as_lookup(expected_df), "field").select(
        "field",
        place,
        "expected",
        "reported",
        (col("expected") - col("reported")).alias("missed"),
        (100 * col("reported") / col("expected")).alias("percent_reported"),
        "last_report",
        datediff(lit(today), "last_report").alias("silent_days"),
    )
