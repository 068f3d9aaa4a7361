"""Helpers for ten-year age bands, unit-coded ages and age ranges in hours."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, get, greatest, least, lit, rint, when

from tallyframe.functions.text import as_column

AGE_BANDS = (*(f"{start}-{start + 9}" for start in range(0, 80, 10)), "80+")

_SECONDS_PER_HOUR = 3_600
# A year is 365.2425 days and a month is one twelfth of a year.
_SECONDS_PER_YEAR = 31_556_952
_SECONDS_PER_MONTH = _SECONDS_PER_YEAR // 12
# Seconds per unit, indexed by the first digit of a coded age. The last unit is years above 100.
_SECONDS_BY_UNIT_CODE = [
    1,
    60,
    _SECONDS_PER_HOUR,
    _SECONDS_PER_MONTH,
    _SECONDS_PER_YEAR,
    _SECONDS_PER_YEAR,
]
_CENTENARIAN_UNIT_CODE = 5


def age_band(years: Column) -> Column:
    """Return the ten-year age band. Negative ages map to the first band and nulls are preserved."""
    band_index = least(greatest(floor(years / 10), lit(0)), lit(len(AGE_BANDS) - 1))
    return when(years.isNotNull(), get(lit(list(AGE_BANDS)), band_index.cast("int")))


def _decode_age(
    code: Column | str, convert: Callable[[Column, Column], Column]
) -> Column:
    code = as_column(code)
    unit = F.ascii(code) - ord("0")
    amount = code.substr(2, 2).try_cast("long") + when(
        unit == _CENTENARIAN_UNIT_CODE, 100
    ).otherwise(0)
    return when(
        code.rlike(rf"\A[0-{_CENTENARIAN_UNIT_CODE}][0-9]{{2}}\z"),
        convert(unit, amount),
    )


def coded_age_hours(code: Column | str) -> Column:
    """Convert a coded age (unit digit, then two-digit amount) to whole hours; null if invalid."""
    seconds = _decode_age(
        code, lambda unit, amount: amount * get(lit(_SECONDS_BY_UNIT_CODE), unit)
    )
    return rint(seconds / _SECONDS_PER_HOUR).cast("long")


def coded_age_years(code: Column | str) -> Column:
    """Convert a coded age to years. Units smaller than a year denote infants and map to 0."""
    year_unit_code = _SECONDS_BY_UNIT_CODE.index(_SECONDS_PER_YEAR)
    return _decode_age(
        code, lambda unit, amount: when(unit >= year_unit_code, amount).otherwise(0)
    )


def age_hours(
    years: float = 0, months: float = 0, days: float = 0, hours: float = 0
) -> int:
    """Convert an age to whole hours, rounding half to even."""
    if min(years, months, days, hours) < 0:
        raise ValueError("No part of an age can be negative")
    return round(
        (years * _SECONDS_PER_YEAR + months * _SECONDS_PER_MONTH) / _SECONDS_PER_HOUR
        + days * 24
        + hours
    )


@dataclass(frozen=True)
class AgeRange:
    """A half-open age range ``[lower, upper)``, in hours."""

    lower: int
    upper: int

    def __post_init__(self) -> None:
        if self.lower >= self.upper:
            raise ValueError(
                "The lower bound of an age range must be below the upper one"
            )

    def holds(self, hours: Column) -> Column:
        """Check whether an age falls within this range."""
        return (hours >= self.lower) & (hours < self.upper)

    def covers(self, lower: Column, upper: Column) -> Column:
        """Check whether a reported age range is fully contained in this range."""
        return (lower >= self.lower) & (upper <= self.upper)
