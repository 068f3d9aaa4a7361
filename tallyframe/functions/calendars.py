"""Calendars that group dates into consecutive time buckets.

Every calendar assigns its buckets an integer index, so finding the next bucket or a range of
buckets is integer arithmetic for weeks, fiscal half-years and Ethiopian months alike.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    dayofyear,
    element_at,
    format_string,
    get,
    lit,
    monthname,
    pmod,
    right,
    struct,
    substring_index,
    trunc,
    unix_date,
    when,
)

from tallyframe.functions.numbers import floor_divide

MONDAY, SUNDAY = 0, 6

_WEEKDAY_OF_1970_01_01 = 3
# Days from the first day of the Ethiopian year 0 to 1970-01-01.
_ETHIOPIAN_EPOCH = 716_732
# Full and abbreviated Ethiopian month names, in calendar order.
ETHIOPIAN_MONTHS = (
    "Meskerem",
    "Tikimt",
    "Hidar",
    "Tahisas",
    "Tire",
    "Yekatit",
    "Megabit",
    "Miyaziya",
    "Ginbot",
    "Sene",
    "Hamle",
    "Nehase",
    "Pagume",
)
SHORT_ETHIOPIAN_MONTHS = (
    "Mes",
    "Tik",
    "Hid",
    "Tah",
    "Tir",
    "Yek",
    "Meg",
    "Mia",
    "Gin",
    "Sen",
    "Ham",
    "Neh",
    "Pag",
)


class Calendar(ABC):
    """Base class for grouping dates into buckets, each identified by its start date."""

    @property
    @abstractmethod
    def typical_days(self) -> int:
        """Approximate bucket length in days, used to compare calendar granularity."""

    @abstractmethod
    def index(self, day: Column) -> Column:
        """Return the index of the bucket containing ``day``."""

    @abstractmethod
    def start_of(self, index: Column) -> Column:
        """Return the start date of the bucket at ``index``."""

    def start(self, day: Column) -> Column:
        """Return the start date of the bucket containing ``day``."""
        return self.start_of(self.index(day))

    def end(self, day: Column) -> Column:
        """Return the exclusive end date of the bucket containing ``day``."""
        return self.start_of(self.index(day) + 1)

    def label(self, day: Column) -> Column:
        """Return a display label for the bucket containing ``day``."""
        return self.start(day).cast("string")

    def slot_of_year(self, day: Column) -> Column:
        """Return the bucket's start date as MM-dd, for grouping the same bucket across years."""
        return right(self.start(day).cast("string"), lit(5))


@dataclass(frozen=True)
class Days(Calendar):
    """One bucket per day."""

    typical_days = 1

    def index(self, day: Column) -> Column:
        return unix_date(day)

    def start_of(self, index: Column) -> Column:
        return date_from_unix_date(index)

    def start(self, day: Column) -> Column:
        return day


@dataclass(frozen=True)
class Weeks(Calendar):
    """Weeks starting on ``first_weekday``. Week 1 of an epidemiological year contains 4 January."""

    first_weekday: int = MONDAY
    typical_days = 7

    def index(self, day: Column) -> Column:
        return floor_divide(
            unix_date(day) + (_WEEKDAY_OF_1970_01_01 - self.first_weekday), 7
        )

    def start_of(self, index: Column) -> Column:
        return date_from_unix_date(
            index * 7 - (_WEEKDAY_OF_1970_01_01 - self.first_weekday)
        )

    def label(self, day: Column) -> Column:
        week_start = self.start(day)
        return format_string("W%02d %d", epi_week(week_start), epi_year(week_start))


def epi_year(week_start: Column) -> Column:
    """Return the epidemiological year, which is the year containing most days of the week."""
    return F.year(date_add(week_start, 3))


def epi_week(week_start: Column) -> Column:
    """Return the 1-based week number within the epidemiological year."""
    return floor_divide(dayofyear(date_add(week_start, 3)) + 6, 7)


@dataclass(frozen=True)
class Months(Calendar):
    """Monthly, quarterly, half-yearly or yearly buckets for a year starting in ``start_month``."""

    length: int = 1
    start_month: int = 1

    def __post_init__(self) -> None:
        if self.length not in (1, 3, 6, 12) or not 1 <= self.start_month <= 12:
            raise ValueError(f"No such calendar: {self}")

    @property
    def typical_days(self) -> int:
        return 30 * self.length

    def index(self, day: Column) -> Column:
        return floor_divide(
            F.year(day) * 12 + F.month(day) - self.start_month, self.length
        )

    def start_of(self, index: Column) -> Column:
        return add_months(
            lit(date(2000, self.start_month, 1)), index * self.length - 24_000
        )

    def start(self, day: Column) -> Column:
        unit = {1: "month", 3: "quarter", 12: "year"}.get(self.length)
        if unit and (self.start_month - 1) % self.length == 0:
            return trunc(day, unit)
        return super().start(day)

    def label(self, day: Column) -> Column:
        """Return a label such as "Mar 2020", "Q1 2020" or "FY2019 Q3".

        Fiscal years are labelled by the year in which they start.
        """
        if self.length == 1:
            return concat_ws(" ", monthname(day), F.year(day))
        shifted_date = add_months(day, 1 - self.start_month)
        prefix = {3: "Q", 6: "H"}.get(self.length)
        period = (
            [concat(lit(prefix), ceil(F.month(shifted_date) / self.length))]
            if prefix
            else []
        )
        if self.start_month == 1:
            return concat_ws(" ", *period, F.year(shifted_date))
        return concat_ws(" ", concat(lit("FY"), F.year(shifted_date)), *period)


def to_ethiopian(day: Column) -> Column:
    """Convert a Gregorian date to a struct of the Ethiopian ``year``, ``month`` and ``day``."""
    days_since_epoch = unix_date(day) + _ETHIOPIAN_EPOCH
    year = floor_divide(days_since_epoch * 4 + 3, 1461)
    day_of_year = floor_divide(pmod(days_since_epoch * 4 + 3, lit(1461)), 4)
    return struct(
        year.alias("year"),
        (floor_divide(day_of_year, 30) + 1).alias("month"),
        (day_of_year % 30 + 1).alias("day"),
    )


def from_ethiopian(year: Column, month: Column | int, day: Column | int) -> Column:
    """Convert an Ethiopian date to a Gregorian date."""
    year_start = floor_divide(year * 1461, 4) - _ETHIOPIAN_EPOCH
    return date_from_unix_date(year_start + (month - 1) * 30 + (day - 1))


def ethiopian_text(day: Column, short: bool = False) -> Column:
    """A Gregorian date written as an Ethiopian one, such as "1 Meskerem 2012" or "1 Mes 2012"."""
    ethiopian_date = to_ethiopian(day)
    month_names = list(SHORT_ETHIOPIAN_MONTHS if short else ETHIOPIAN_MONTHS)
    month_name = element_at(lit(month_names), ethiopian_date["month"])
    return concat_ws(" ", ethiopian_date["day"], month_name, ethiopian_date["year"])


@dataclass(frozen=True)
class Ethiopian(Calendar):
    """Buckets starting on day 1 of each Ethiopian month in ``start_months`` (sorted ascending)."""

    start_months: tuple[int, ...]

    @property
    def typical_days(self) -> int:
        return max(30, 360 // len(self.start_months))

    def index(self, day: Column) -> Column:
        bucket_by_month = [
            sum(start <= month for start in self.start_months) for month in range(1, 14)
        ]
        ethiopian_date = to_ethiopian(day)
        index_in_year = element_at(lit(bucket_by_month), ethiopian_date["month"]) - 1
        return ethiopian_date["year"] * len(self.start_months) + index_in_year

    def start_of(self, index: Column) -> Column:
        buckets_per_year = len(self.start_months)
        month = get(lit(list(self.start_months)), pmod(index, lit(buckets_per_year)))
        return from_ethiopian(floor_divide(index, buckets_per_year), month, 1)

    def label(self, day: Column) -> Column:
        return substring_index(ethiopian_text(self.start(day)), " ", -2)


def ethiopian_fiscal_year(day: Column) -> Column:
    """Return the Ethiopian fiscal year of a Gregorian date, numbered by the year it ends in."""
    return ETHIOPIAN_FISCAL_YEAR.index(day) + 1


@dataclass(frozen=True)
class DateBuckets(Calendar):
    """Custom buckets given as half-open ``(start, end)`` intervals. Other dates map to null."""

    intervals: Sequence[tuple[date, date]]

    def __post_init__(self) -> None:
        object.__setattr__(self, "intervals", tuple(sorted(self.intervals)))
        bounds = [bound for interval in self.intervals for bound in interval]
        if not bounds or any(
            previous > current for previous, current in pairwise(bounds)
        ):
            raise ValueError("Date buckets must be given, run forwards and not overlap")

    @property
    def typical_days(self) -> int:
        return max((end - start).days for start, end in self.intervals)

    def index(self, day: Column) -> Column:
        return coalesce(
            *[
                when((day >= start) & (day < end), index)
                for index, (start, end) in enumerate(self.intervals)
            ]
        )

    def start_of(self, index: Column) -> Column:
        return get(lit([start for start, _ in self.intervals]), index)

    def end(self, day: Column) -> Column:
        return get(lit([end for _, end in self.intervals]), self.index(day))


DAY = Days()
WEEK = WHO_WEEK = Weeks(MONDAY)
CDC_WEEK = Weeks(SUNDAY)
MONTH = Months(1)
QUARTER = Months(3)
HALF = Months(6)
YEAR = Months(12)

ETHIOPIAN_MONTH = Ethiopian(tuple(range(1, 14)))
ETHIOPIAN_QUARTER = Ethiopian((1, 4, 7, 10))
ETHIOPIAN_YEAR = Ethiopian((1,))
# The fiscal year starts in month 11, and the short month 13 is reported with the following month.
ETHIOPIAN_FISCAL_MONTH = Ethiopian(tuple(range(2, 14)))
ETHIOPIAN_FISCAL_QUARTER = Ethiopian((2, 5, 8, 11))
ETHIOPIAN_FISCAL_YEAR = Ethiopian((11,))
