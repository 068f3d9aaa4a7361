"""Date ranges such as "last two quarters", relative to a caller-supplied as-of date."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from tallyframe.functions.calendars import MONDAY
from tallyframe.plans.filters import Interval

_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "half": 6, "year": 12}


@dataclass(frozen=True)
class RelativeDates:
    """Builds intervals relative to ``as_of``, not the system clock, so results are reproducible.

    Supported units are ``day``, ``week``, ``month``, ``quarter``, ``half`` and ``year``. Prefix
    the last three with ``fiscal_`` to use a fiscal year starting in ``fiscal_start_month``.
    """

    as_of: date
    fiscal_start_month: int = 1
    first_weekday: int = MONDAY

    def this(self, unit: str) -> Interval:
        """Return the full period that contains the as-of date."""
        return Interval(self._start(unit, 0), self._start(unit, 1))

    def last(self, count: int, unit: str, include_current: bool = False) -> Interval:
        """Return the previous ``count`` full periods, optionally plus the current period."""
        if count < 1:
            raise ValueError("Look back at least one unit")
        return Interval(
            self._start(unit, -count), self._start(unit, int(include_current))
        )

    def since(self, start_date: date) -> Interval:
        """Return the interval from ``start_date`` to the as-of date, inclusive."""
        return Interval.through(start_date, self.as_of)

    def year_to_date(self, years_back: int = 0) -> Interval:
        """Return 1 January through the as-of date, shifted back by ``years_back`` years."""
        year = self.as_of.year - years_back
        month = self.as_of.month
        day = min(self.as_of.day, monthrange(year, month)[1])
        return Interval.through(date(year, 1, 1), date(year, month, day))

    def _start(self, unit: str, offset: int) -> date:
        """Return the start date of the period ``offset`` units after the current one."""
        if unit == "day":
            return self.as_of + timedelta(days=offset)
        if unit == "week":
            days_into_week = (self.as_of.weekday() - self.first_weekday) % 7
            return self.as_of + timedelta(weeks=offset, days=-days_into_week)
        unit_months = _MONTHS_PER_UNIT.get(unit.removeprefix("fiscal_"))
        if unit_months is None:
            raise ValueError(f"Unknown unit of time: {unit!r}")
        fiscal_offset = self.fiscal_start_month - 1 if unit.startswith("fiscal_") else 0
        period_index = (
            self.as_of.year * 12 + self.as_of.month - 1 - fiscal_offset
        ) // unit_months
        year, month = divmod((period_index + offset) * unit_months + fiscal_offset, 12)
        return date(year, month + 1, 1)
