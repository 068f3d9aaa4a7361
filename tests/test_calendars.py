"""Tests for calendars and relative dates."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import struct

from tallyframe.functions import calendars as cal
from tallyframe.plans.relative_dates import RelativeDates
from tests.helpers import assert_column_function, day, evaluate

# Cover the Unix epoch, where day numbers change sign, and two leap years (Gregorian and Ethiopian).
DAYS = [
    start + timedelta(n)
    for start in (date(1969, 1, 1), date(2019, 1, 1))
    for n in range(800)
]
CALENDARS = [
    cal.DAY,
    cal.WHO_WEEK,
    cal.CDC_WEEK,
    cal.MONTH,
    cal.HALF,
    cal.Months(3, 2),
    cal.Months(12, 7),
    cal.ETHIOPIAN_MONTH,
    cal.ETHIOPIAN_QUARTER,
    cal.ETHIOPIAN_FISCAL_MONTH,
    cal.ETHIOPIAN_FISCAL_QUARTER,
    cal.ETHIOPIAN_FISCAL_YEAR,
]


@pytest.mark.parametrize("calendar", CALENDARS, ids=repr)
def test_buckets_are_contiguous(spark, calendar):
    def get_bounds(col):
        return struct(
            calendar.start(col), calendar.end(col), calendar.start(calendar.end(col))
        )

    for d, (start, end, next_start) in zip(
        DAYS, evaluate(spark, get_bounds, DAYS, "date")
    ):
        assert start <= d < end == next_start


def test_who_weeks_are_iso_weeks(spark):
    labels = [f"W{d.isocalendar().week:02} {d.isocalendar().year}" for d in DAYS]
    assert evaluate(spark, cal.WHO_WEEK.label, DAYS, "date") == labels


def test_cdc_weeks_start_on_sunday(spark):
    cases = {
        "2021-01-02": "W53 2020",
        "2021-01-03": "W01 2021",
        "2019-12-29": "W01 2020",
    }
    assert_column_function(spark, cal.CDC_WEEK.label, cases, "date")


@pytest.mark.parametrize(
    ("calendar", "start", "label"),
    [
        (cal.DAY, "2020-03-15", "2020-03-15"),
        (cal.MONTH, "2020-03-01", "Mar 2020"),
        (cal.QUARTER, "2020-01-01", "Q1 2020"),
        (cal.YEAR, "2020-01-01", "2020"),
        (cal.Months(3, 7), "2020-01-01", "FY2019 Q3"),
        (cal.Months(6, 7), "2020-01-01", "FY2019 H2"),
        (cal.Months(12, 7), "2019-07-01", "FY2019"),
        (cal.ETHIOPIAN_MONTH, "2020-03-10", "Megabit 2012"),
        (cal.ETHIOPIAN_FISCAL_YEAR, "2019-07-08", "Hamle 2011"),
    ],
)
def test_start_and_label(spark, calendar, start, label):
    assert_column_function(spark, calendar.start, {"2020-03-15": day(start)}, "date")
    assert_column_function(spark, calendar.label, {"2020-03-15": label}, "date")


def test_ethiopian_dates(spark):
    cases = {"2019-09-11": "6 Pagume 2011", "2019-09-12": "1 Meskerem 2012"}
    assert_column_function(spark, cal.ethiopian_text, cases, "date")
    short_cases = {"2020-09-11": "1 Mes 2013", "2021-04-09": "1 Mia 2013"}
    assert_column_function(
        spark, lambda d: cal.ethiopian_text(d, short=True), short_cases, "date"
    )

    def round_trip(col):
        ethiopian = cal.to_ethiopian(col)
        return cal.from_ethiopian(
            ethiopian["year"], ethiopian["month"], ethiopian["day"]
        )

    assert evaluate(spark, round_trip, DAYS, "date") == DAYS


def test_short_ethiopian_month_is_merged_into_next_fiscal_month(spark):
    cases = dict.fromkeys(["2019-09-06", "2019-10-11"], day("2019-09-06"))
    assert_column_function(spark, cal.ETHIOPIAN_FISCAL_MONTH.start, cases, "date")


def test_rejects_invalid_calendars():
    with pytest.raises(ValueError, match="No such calendar"):
        cal.Months(5)
    with pytest.raises(ValueError, match="overlap"):
        cal.DateBuckets(
            [(date(2020, 1, 1), date(2020, 3, 1)), (date(2020, 2, 1), date(2020, 4, 1))]
        )


def test_relative_dates_around_leap_day():
    relative = RelativeDates(date(2020, 2, 29), fiscal_start_month=5)
    expected = {
        relative.this("week"): "2020-02-24 2020-03-01",
        relative.this("fiscal_quarter"): "2020-02-01 2020-04-30",
        relative.this("fiscal_year"): "2019-05-01 2020-04-30",
        relative.last(2, "day"): "2020-02-27 2020-02-28",
        relative.last(3, "month", include_current=True): "2019-11-01 2020-02-29",
        relative.last(1, "fiscal_half"): "2019-05-01 2019-10-31",
        relative.since(date(2020, 2, 2)): "2020-02-02 2020-02-29",
        relative.year_to_date(years_back=1): "2019-01-01 2019-02-28",
    }
    assert {
        interval: f"{interval.start} {interval.last}" for interval in expected
    } == expected
    with pytest.raises(ValueError, match="at least one"):
        relative.last(0, "day")
    with pytest.raises(ValueError, match="Unknown unit"):
        relative.this("decade")
