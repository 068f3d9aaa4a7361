"""Gap filling, forward filling and cumulative calculations for time series.

Every window here covers a single series already aggregated by date, so its size is bounded by
the number of dates rather than the number of facts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    equal_null,
    explode,
    explode_outer,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from tallyframe.functions.text import as_column, quoted
from tallyframe.operators.joins import null_safe_join, with_group_aggregates
from tallyframe.operators.rows import blanks_to_null, spread, spread_by_range, stack
from tallyframe.plans.groups import Period
from tallyframe.session import checkpoint


def explode_date_range(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one row per ``real_date`` from ``start`` to ``end``, inclusive."""
    days = when(start <= end, sequence(unix_date(start), unix_date(end)))
    exploded = df.withColumn("_day", explode(days))
    return exploded.withColumn("real_date", date_from_unix_date("_day")).drop("_day")


def period_bounds(df: DataFrame, period: Period) -> Column:
    """Return the ``first`` and ``last`` period indexes in ``df`` as a scalar subquery."""
    first, last = (
        period.calendar.index(agg_func(period.name)) for agg_func in (F.min, F.max)
    )
    return df.agg(struct(first.alias("first"), last.alias("last"))).scalar()


def fill_missing_periods(
    df: DataFrame, series: Sequence[str], period: Period
) -> DataFrame:
    """Add null-valued rows so that each series covers the full period range of ``df``.

    Each row is exploded over the gap that follows it, which avoids a cross join with a period
    table. This reads ``df`` twice, so checkpoint it first if it is expensive to compute.
    """
    period_index = period.calendar.index(col(period.name))
    window = Window.partitionBy(*series).orderBy(period.name)
    with_bounds = df.withColumns(
        {"_own": period_index, "_all": period_bounds(df, period)}
    )
    fill_range = sequence(
        when(lag("_own").over(window).isNull(), col("_all.first")).otherwise(
            col("_own")
        ),
        coalesce(lead("_own").over(window) - 1, col("_all.last")),
    )
    exploded = with_bounds.withColumn("_covered", fill_range).withColumn(
        "_index", explode_outer("_covered")
    )
    is_original = equal_null("_index", "_own")
    filled_cols = {
        name: when(is_original, as_column(name))
        for name in df.columns
        if name not in series
    }
    filled_cols[period.name] = period.calendar.start_of(col("_index"))
    return exploded.withColumns(filled_cols).select(*map(quoted, df.columns))


@dataclass(frozen=True)
class SeriesWindow:
    """Window calculations over each series, partitioned by ``keys`` and sorted by ``order``.

    Each series must fit in one task. For a whole result or large groups, see ``operators.running``.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _of_one_series(self) -> WindowSpec:
        if not self.keys:
            raise ValueError(
                "A whole result is too long for one task; use with_running"
            )
        return self._window()

    def rolling(
        self, value: Column | str, agg_func: Callable[[Column], Column], size: int
    ) -> Column:
        """Apply ``agg_func`` to the last ``size`` values; null if any is null or missing."""
        window = self._window().rowsBetween(1 - size, 0)
        column = as_column(value)
        return when(count(column).over(window) == size, agg_func(column).over(window))

    def cumulative_sum(self, value: str) -> Column:
        """Return the running total, treating nulls as 0."""
        window = self._of_one_series().rowsBetween(Window.unboundedPreceding, 0)
        return F.sum(_null_to_zero(value)).over(window)

    def moving_average(self, value: str, size: int) -> Column:
        """Return the mean over a trailing window of up to ``size`` rows, treating nulls as 0."""
        return avg(_null_to_zero(value)).over(
            self._of_one_series().rowsBetween(1 - size, 0)
        )

    def change(self, value: str) -> Column:
        """Return the difference from the previous row, treating nulls and a missing row as 0."""
        return _null_to_zero(value) - lag(_null_to_zero(value), default=0).over(
            self._of_one_series()
        )


def _null_to_zero(value: str) -> Column:
    return coalesce(as_column(value), lit(0))


def with_share(
    df: DataFrame, name: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each value's share of its group total or the grand total; null if the total is 0."""
    totals = with_group_aggregates(df, by, _total=F.sum(value))
    return totals.withColumn(name, try_divide(_null_to_zero(value), "_total")).drop(
        "_total"
    )


def report_spans(facts: DataFrame, series: Sequence[str], last_date: date) -> DataFrame:
    """Sum each series by date and add ``holds_until``, the day before its next report.

    ``holds_until`` is capped at ``last_date``, so for later reports it precedes the report date.
    """
    per_date = blanks_to_null(facts, series).groupBy(*series, "real_date")
    reports = per_date.agg(F.sum("val").alias("val"))
    next_date = lead("real_date").over(Window.partitionBy(*series).orderBy("real_date"))
    return reports.withColumn(
        "holds_until", least(date_sub(next_date, 1), lit(last_date))
    )


def drop_forward_filled(facts: DataFrame) -> DataFrame:
    """Drop the rows that were forward-filled by an earlier resampling."""
    if "reported_on" not in facts.columns:
        return facts
    return facts.where(col("reported_on") == col("real_date")).drop("reported_on")


def resample_daily(
    facts: DataFrame,
    fields: Sequence[str],
    dimensions: Sequence[str],
    last_date: date,
    closing_dates: DataFrame | None = None,
) -> DataFrame:
    """Forward-fill the reports of ``fields`` daily until the next report, through ``last_date``.

    ``reported_on`` holds the date of each row's source report, which also lets a rerun ignore
    filled rows. Other fields and reports after ``last_date`` are not filled. ``closing_dates`` has
    a ``closed_on`` date keyed by a subset of the dimensions; nothing is filled past that date.
    """
    series = ["field", *dimensions]
    reports = report_spans(drop_forward_filled(facts), series, last_date)
    reports = reports.withColumn("reported_on", col("real_date"))
    fill_until = col("holds_until")
    if closing_dates is not None:
        join_keys = [name for name in closing_dates.columns if name != "closed_on"]
        closings = blanks_to_null(closing_dates, join_keys).groupBy(*join_keys)
        reports = null_safe_join(
            reports, closings.agg(F.min("closed_on").alias("closed_on")), join_keys
        )
        fill_until = least(fill_until, "closed_on")
    end = greatest("real_date", when(col("field").isin(*fields), fill_until))
    # Range partitioning co-locates adjacent series, so a later rollup shuffles only partial sums.
    daily = explode_date_range(spread_by_range(reports, series), col("real_date"), end)
    return daily.select(*series, "real_date", "val", "reported_on")


def daily_forward_filled_totals(
    facts: DataFrame,
    series: Sequence[str],
    by: Sequence[str],
    first_date: date,
    last_date: date,
) -> DataFrame:
    """Compute daily totals of forward-filled reports per ``by``, a subset of the series key.

    Equivalent to resampling and then summing, but reports with the same span are pre-aggregated,
    so individual series are never exploded into daily rows.
    """
    spans = report_spans(facts, series, last_date).groupBy(
        *by, "real_date", "holds_until"
    )
    start = greatest("real_date", lit(first_date))
    daily = explode_date_range(
        spread(spans.agg(F.sum("val").alias("val"))), start, col("holds_until")
    )
    return daily.drop("holds_until")


def count_line_list(
    cases: DataFrame, dimensions: Sequence[str], count_field: str, cumulative_field: str
) -> DataFrame:
    """Convert dated rows to facts: daily counts and cumulative counts through the latest date.

    Each row counts as 1, or as its ``val`` if that column exists.
    """
    weight = col("val") if "val" in cases.columns else lit(1)
    daily = blanks_to_null(cases, dimensions).groupBy(
        *dimensions, col("real_date").alias("_on")
    )
    daily = checkpoint(daily.agg(F.sum(weight).alias("_new")))
    window = Window.partitionBy(*dimensions).orderBy("_on")
    running_totals = with_group_aggregates(daily, [], _last=F.max("_on")).withColumns(
        {
            "_total": F.sum("_new").over(window),
            "_until": coalesce(date_sub(lead("_on").over(window), 1), "_last"),
        }
    )
    new_cases = when(col("real_date") == col("_on"), col("_new"))
    facts = stack(
        {"field": lit(count_field), "val": new_cases},
        {"field": lit(cumulative_field), "val": col("_total")},
    )
    dense = explode_date_range(running_totals, col("_on"), col("_until"))
    return dense.select(*dimensions, "real_date", facts).where(col("val").isNotNull())


def cumulative_rows(df: DataFrame, start: date, today: date) -> DataFrame:
    """Repeat each row daily from its date or ``start``, whichever is later, through ``today``."""
    dated = df.withColumn("original_date", col("real_date"))
    return explode_date_range(dated, greatest("real_date", lit(start)), lit(today))
