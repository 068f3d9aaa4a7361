"""Evaluate alert checks on the latest period with data.

Alert definitions are kept in a DataFrame and joined to the facts, so any number of alerts needs
only two scans: one to find the latest dates, and one restricted to the resulting periods.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    equal_null,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)
from pyspark.sql.types import StringType, StructType

from tallyframe.functions.calendars import DAY, MONTH, WEEK, Calendar
from tallyframe.functions.text import is_allowed, null_to_blank
from tallyframe.operators.formula_sets import Indicators
from tallyframe.operators.joins import (
    LOOKUP_LIMIT_BYTES,
    MAX_IN_LIST_KEYS,
    make_key_filter,
    estimate_total_bytes,
)
from tallyframe.operators.rollup import VALUE_MEASURES, Measures, roll_up
from tallyframe.plans.calculations import LastDate
from tallyframe.plans.filters import NO_FILTER, MATCH_NONE, And, Filter, Interval, union
from tallyframe.plans.groups import ComputedGroup, Dimension, Period
from tallyframe.plans.query import Fields, query
from tallyframe.session import checkpoint

GRANULARITIES = {"day": DAY, "week": WEEK, "month": MONTH}
COMPARISON_OPERATORS = {
    "<": operator.lt,
    ">": operator.gt,
    "=": operator.eq,
    "<=": operator.le,
    ">=": operator.ge,
    "!=": operator.ne,
}
VALUE_COLUMNS = ["reported_val", "compared_val"]

_PERIOD_COLUMNS = ["period_start", "period_end"]
_MEMBERS_PER_BUCKET = 16
_MAX_BUCKETS = 64


def _select_option(name: Column, options: Mapping[str, Column]) -> Column:
    """Return the option whose key equals ``name``, or null if none matches."""
    return coalesce(*[when(name == key, value) for key, value in options.items()])


def _alert_field_names() -> Column:
    return array_distinct(array_compact(array("left_field", "right_field")))


def _value_for_field(name_column: Column | str, value_column: str) -> Column:
    return when(equal_null("_name", name_column), col(value_column))


def _filter_value_lists(position: int, dimension: str) -> dict[str, Column]:
    """Build a dimension's include and exclude lists for ``is_allowed`` from ``_tests``."""
    included = f"""aggregate(
        filter(_tests, test -> test.place = {position} AND NOT test.inverted).members,
        CAST(NULL AS array<string>),
        (so_far, members) -> array_intersect(coalesce(so_far, members), members))"""
    excluded = f"flatten(filter(_tests, test -> test.place = {position} AND test.inverted).members)"
    return {f"only_{dimension}": expr(included), f"not_{dimension}": expr(excluded)}


def _split_into_hash_buckets(members: str) -> Column:
    """Split an array into hash buckets so that a membership check scans only a few elements."""
    num_buckets = f"int(least({_MAX_BUCKETS}, 1 + array_size({members}) div {_MEMBERS_PER_BUCKET}))"
    buckets = f"""transform(
        sequence(0, {num_buckets} - 1),
        bucket -> filter({members}, member -> pmod(hash(member), {num_buckets}) = bucket))"""
    return expr(f"if({members} IS NULL, NULL, {buckets})")


def _lookup_bucket(dimension: str, buckets: str) -> Column:
    """Return the hash bucket for a fact's dimension value."""
    return get(buckets, pmod(F.hash(null_to_blank(dimension)), array_size(buckets)))


def _flatten_filters(
    definitions: DataFrame, filter_dimensions: Sequence[str]
) -> DataFrame:
    """Flatten nested filters, once per alert, into columns that are cheap to evaluate per fact.

    The expressions are written in SQL because each Column lambda costs dozens of JVM calls.
    """
    # ``place`` is the 1-based index of the filter's dimension in filter_dimensions; 0 if unknown.
    filters_sql = """transform(filters, test -> struct(
        coalesce(array_position(_tested, test.dimension), 0) AS place,
        array_compact(coalesce(test.members, array())) AS members,
        test.invert <=> true AS inverted))"""
    keeps_blanks = (
        "dimension_name IS NULL OR array_contains(filters.dimension, dimension_name)"
    )
    fails_on_blank = (
        "test.place = 0 AND array_contains(test.members, '') = test.inverted"
    )
    flag_columns = {
        "keeps_blanks": expr(keeps_blanks),
        "matches_nothing": expr(f"exists(_tests, test -> {fails_on_blank})"),
    }
    value_lists = {}
    for position, dimension in enumerate(filter_dimensions, start=1):
        value_lists |= _filter_value_lists(position, dimension)
    return (
        definitions.withColumn("_tested", lit(list(filter_dimensions)))
        .withColumn("_tests", expr(filters_sql))
        .withColumns(flag_columns | value_lists)
        .withColumns({name: _split_into_hash_buckets(name) for name in value_lists})
        .drop("filters", "_tested", "_tests")
    )


class Alerts:
    """Evaluates alert definitions against facts or stored rows with the schema ``columns``.

    An alert sums one or two fields, grouped by ``dimension_name``, over the facts that pass all
    its ``filters``. A missing, unknown or non-string dimension is treated as an empty string.
    Empty values are reported only if a filter references that dimension.
    """

    # Aggregates required from the daily rollup.
    measures: Measures = {"val_sum": F.sum}

    def __init__(self, definitions: DataFrame, columns: StructType) -> None:
        string_cols = [
            column.name for column in columns if isinstance(column.dataType, StringType)
        ]
        exploded = definitions.withColumn(
            "_filtered", explode_outer("filters.dimension")
        )
        known_dims = [
            when(col(n).isin(string_cols), col(n))
            for n in ("_filtered", "dimension_name")
        ]
        alert_fields = array_union(
            collect_set("left_field"), collect_set("right_field")
        )
        filter_dims, group_dims, self._first_watched = exploded.agg(
            *map(collect_set, known_dims),
            F.slice(alert_fields, 1, MAX_IN_LIST_KEYS + 1),
        ).first()
        filter_dims, used_dims = {"field", *filter_dims}, {
            "field",
            *filter_dims,
            *group_dims,
        }
        self.dimensions = [name for name in string_cols if name in used_dims]
        self._tested = [name for name in string_cols if name in filter_dims]
        self._definitions = _flatten_filters(definitions, self._tested)

    @cached_property
    def keep_facts_used(self) -> Callable[[DataFrame], DataFrame]:
        """A transform that filters facts to the fields referenced by any alert."""
        if len(self._first_watched) <= MAX_IN_LIST_KEYS:
            return lambda facts: facts.where(
                col("field").isin(sorted(self._first_watched))
            )
        return make_key_filter(self._per_field(self._definitions).select("field"))

    def _per_field(self, alerts: DataFrame) -> DataFrame:
        """Explode each alert into one row per referenced ``_name`` and underlying ``field``."""
        exploded = alerts.withColumn("_name", explode(_alert_field_names()))
        return exploded.withColumn("field", col("_name"))

    def _once_per_field(self, alerts: DataFrame) -> DataFrame:
        """Return one row per alert and ``field``, even if both operands depend on that field."""
        return self._per_field(alerts).drop("_name")

    def _values(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Convert an alert's stored rows to partial values that sum to ``val`` per ``_name``."""
        return df.select(
            *keys, col("field").alias("_name"), col("val_sum").alias("val")
        )

    def _faults(self, alerts: DataFrame) -> DataFrame:
        """Validate the definitions and add ``_fault``: the skip reason, or null if valid."""
        is_supported = col("time_granularity").isin(*GRANULARITIES)
        return alerts.withColumn(
            "_fault", when(~is_supported, "unsupported_granularity")
        )

    def latest_dates(self, facts: DataFrame) -> DataFrame:
        """Aggregate facts to the latest dates ``periods`` needs. Also accepts its own output."""
        # For dimensions that no filter uses, only the presence of a value matters.
        keys = [
            name if name in self._tested else when(col(name) != "", "*").alias(name)
            for name in self.dimensions
        ]
        latest = F.max("real_date").alias("real_date")
        return self.keep_facts_used(facts).groupBy(*keys).agg(latest)

    def periods(self, latest_dates: DataFrame) -> DataFrame:
        """Return the definitions with their evaluation period or ``skipped`` reason.

        The period is the date bucket containing the earliest of the fields' latest dates, truncated
        after the last day with data for any field. Daily alerts get a second row for the previous
        day to cover late-arriving facts.
        """
        right_or_left = coalesce("right_field", "left_field")
        latest = (
            latest_dates.join(self._per_field(self._definitions), "field")
            .where(self._concerns_alert)
            .groupBy("alert_id")
            .agg(
                F.max(_value_for_field("left_field", "real_date")).alias("_left"),
                F.max(_value_for_field(right_or_left, "real_date")).alias("_right"),
            )
        )
        granularity = col("time_granularity")
        anchor_date = least("_left", "_right")
        start = _select_option(
            granularity,
            {name: cal.start(anchor_date) for name, cal in GRANULARITIES.items()},
        )
        end = _select_option(
            granularity,
            {name: cal.end(anchor_date) for name, cal in GRANULARITIES.items()},
        )
        end = least(end, date_add(greatest("_left", "_right"), 1))
        skip_reason = coalesce(
            "_fault", when(isnull("_left") | isnull("_right"), "no_data")
        )
        days_back = sequence(
            lit(0), ((granularity == "day") & skip_reason.isNull()).cast("int")
        )
        validated = self._faults(self._definitions).join(latest, "alert_id", "left")
        return checkpoint(
            validated.withColumn("_back", explode(days_back)).select(
                *self._definitions.columns,
                date_sub(start, "_back").alias("period_start"),
                date_sub(end, "_back").alias("period_end"),
                skip_reason.alias("skipped"),
            )
        )

    def fired(self, facts: DataFrame, periods: DataFrame) -> DataFrame:
        """Return one row per triggered check, dimension value and period."""
        checks = self._definitions.select(
            "alert_id", "right_field", posexplode("checks").alias("_position", "check")
        )
        check_no = (col("_position") + 1).alias("check_no")
        return (
            self._reported(facts, periods.where(isnull("skipped")))
            .join(checks, "alert_id")
            .where(_evaluate_check())
            .select(
                "alert_id",
                "dimension_value",
                "period_start",
                check_no,
                "period_end",
                *VALUE_COLUMNS,
            )
        )

    def _reported(self, facts: DataFrame, periods: DataFrame) -> DataFrame:
        """Compute the reported and compared values per alert, dimension value and period."""
        # A week can span two months.
        months = array(
            MONTH.start(col("period_start")), MONTH.start(date_sub("period_end", 1))
        )
        alert_periods = self._once_per_field(periods.drop("checks", "title"))
        alert_periods = alert_periods.withColumn(
            "_month", explode(array_distinct(months))
        )
        # Safe to collect: one row per calendar month, regardless of the number of alerts.
        per_month = alert_periods.groupBy("_month").agg(
            F.min("period_start"), F.max("period_end"), estimate_total_bytes()
        )
        month_stats = sorted(per_month.collect())
        date_filter = union(Interval(start, end) for _, start, end, _ in month_stats)
        if sum(size for *_, size in month_stats) <= LOOKUP_LIMIT_BYTES:
            alert_periods = broadcast(alert_periods)
        filtered_facts = self.keep_facts_used(date_filter.apply(facts))
        daily = roll_up(filtered_facts, ["real_date", *self.dimensions], self.measures)
        joined = (
            daily.withColumn("_month", MONTH.start(col("real_date")))
            .join(alert_periods, ["field", "_month"])
            .where("real_date >= period_start AND real_date < period_end")
            .where(self._concerns_alert)
            .withColumn("dimension_value", self._dimension_value)
        )
        keys = ["alert_id", "dimension_value", *_PERIOD_COLUMNS]
        return (
            self._values(joined, [*keys, "left_field", "right_field"])
            .groupBy(*keys)
            .agg(
                F.sum(_value_for_field("left_field", "val")).alias("reported_val"),
                F.sum(_value_for_field("right_field", "val")).alias("compared_val"),
            )
        )

    @cached_property
    def _dimension_value(self) -> Column:
        """A fact's value for the alert's grouping dimension."""
        values = {name: col(name) for name in self.dimensions}
        return null_to_blank(_select_option(col("dimension_name"), values))

    @cached_property
    def _concerns_alert(self) -> Column:
        """Whether a fact passes the alert's filters and has a reportable dimension value."""
        has_value = col("keeps_blanks") | (self._dimension_value != "")
        predicates = [
            is_allowed(
                name,
                _lookup_bucket(name, f"only_{name}"),
                _lookup_bucket(name, f"not_{name}"),
            )
            for name in self._tested
        ]
        return reduce(operator.and_, predicates, has_value & ~col("matches_nothing"))


class IndicatorAlerts(Alerts):
    """Alerts whose fields reference catalog indicators, each evaluated with its own calculation.

    An alert's filters apply to every input. An indicator's latest date is the maximum over the
    fields it depends on. Alerts on invalid indicators are skipped as ``broken_indicator``.
    """

    measures = VALUE_MEASURES

    def __init__(
        self, definitions: DataFrame, columns: StructType, catalog: DataFrame
    ) -> None:
        super().__init__(definitions, columns)
        self._indicators = Indicators(
            catalog, definitions.select(explode(_alert_field_names()))
        )

    @property
    def keep_facts_used(self) -> Callable[[DataFrame], DataFrame]:
        return self._indicators.keep_facts_used

    def _per_field(self, alerts: DataFrame) -> DataFrame:
        exploded = super()._per_field(alerts).drop("field")
        return exploded.join(self._indicators.fields.toDF("_name", "field"), "_name")

    def _once_per_field(self, alerts: DataFrame) -> DataFrame:
        return super()._once_per_field(alerts).distinct()

    def _values(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        groups = [ComputedGroup(key, col(key)) for key in keys]
        values = self._indicators.query(df, groups, only=_alert_field_names())
        return values.withColumnRenamed("indicator_id", "_name")

    def _faults(self, alerts: DataFrame) -> DataFrame:
        exploded = alerts.select(
            "alert_id", explode(_alert_field_names()).alias("indicator_id")
        )
        invalid = (
            exploded.join(self._indicators.skipped, "indicator_id")
            .select("alert_id")
            .distinct()
        )
        flagged = invalid.withColumn("_broken", lit("broken_indicator"))
        validated = super()._faults(alerts).join(flagged, "alert_id", "left")
        return validated.withColumn("_fault", coalesce("_fault", "_broken"))


def load_alerts(
    definitions: DataFrame, columns: StructType, catalog: DataFrame | None = None
) -> Alerts:
    """Create indicator alerts if a ``catalog`` is given, otherwise alerts that sum raw fields."""
    if catalog is None:
        return Alerts(definitions, columns)
    return IndicatorAlerts(definitions, columns, catalog)


def _evaluate_check() -> Column:
    check, (reported, compared) = col("check"), map(col, VALUE_COLUMNS)
    rhs = _select_option(
        check["kind"], {"THRESHOLD": check["threshold"], "COMPARATIVE": compared}
    )
    outcomes = {
        symbol: compare(reported, rhs)
        for symbol, compare in COMPARISON_OPERATORS.items()
    }
    has_all_fields = isnull("right_field") | compared.isNotNull()
    return has_all_fields & _select_option(check["operation"], outcomes)


def check_calculations(
    facts: DataFrame,
    fields: Fields,
    check: Column,
    calendar: Calendar,
    dimensions: Sequence[str] = (),
    where: Filter = NO_FILTER,
) -> DataFrame:
    """Evaluate an ad hoc alert on arbitrary calculations.

    Returns the ``query`` rows that satisfy ``check`` in the period containing the earliest of the
    fields' latest dates. A daily calendar also includes the previous day.
    """
    groups = [Dimension(name, include_null=False) for name in dimensions]
    where &= And(group.filter for group in groups)
    date_fields = {
        name: LastDate(calc.facts_used(facts.schema)) for name, calc in fields.items()
    }
    latest_dates = tuple(query(facts, date_fields, where=where).first() or [None])
    period = MATCH_NONE
    if None not in latest_dates:
        day = lit(min(latest_dates))
        bounds = date_sub(calendar.start(day), int(calendar == DAY)), calendar.end(day)
        period = Interval(*facts.sparkSession.range(1).select(*bounds).first())
    result = query(
        facts, fields, [Period("period_start", calendar), *groups], where & period
    )
    return result.where(check)
