"""Holiday rules and business-day arithmetic as column expressions.

The arithmetic scans every day in a short range, so on large tables evaluate it once per distinct date with
:func:`tapeloom.operators.joins.derive_per_distinct_value`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions.numeric import any_of, as_column
from tapeloom.functions.temporal import FRIDAY, MONDAY, SATURDAY, SUNDAY, THURSDAY

# Observance rules map the weekday a holiday falls on to the offset, in days, of its observed date.
NEAREST_WEEKDAY = {SATURDAY: -1, SUNDAY: 1}
SUNDAY_TO_MONDAY = {SUNDAY: 1}
WEEKEND_TO_MONDAY = {SATURDAY: 2, SUNDAY: 1}
WEEKEND_TO_FRIDAY = {SATURDAY: -1, SUNDAY: -2}
SECOND_OF_TWO_DAYS = {SATURDAY: 2, SUNDAY: 2, MONDAY: 1}


@dataclass(frozen=True)
class FixedHoliday:
    """A fixed-date holiday, shifted by its ``observance`` rule. An empty rule applies no shift."""

    month: int
    day: int
    observance: Mapping[int, int] = field(default_factory=lambda: NEAREST_WEEKDAY)

    def falls_on(self, date: Column) -> Column:
        """Check whether the holiday is observed on the date."""
        offsets = {weekday: self.observance.get(weekday, 0) for weekday in range(7)}

        def is_observed_at_offset(offset: int) -> Column:
            nominal_date = F.date_sub(date, offset)
            weekdays = [weekday for weekday in offsets if offsets[weekday] == offset]
            is_holiday_date = (F.month(nominal_date) == self.month) & (
                F.dayofmonth(nominal_date) == self.day
            )
            return is_holiday_date & F.weekday(nominal_date).isin(weekdays)

        return any_of(map(is_observed_at_offset, sorted(set(offsets.values()))))


@dataclass(frozen=True)
class WeekdayHoliday:
    """A holiday on the ``nth`` occurrence of a weekday in a month (-1 for the last), starting in year ``since``."""

    month: int
    weekday: int
    nth: int
    since: int = 1

    def falls_on(self, date: Column) -> Column:
        """Check whether the holiday falls on the date."""
        days_from_boundary = (
            F.dayofmonth(date) - 1
            if self.nth > 0
            else F.datediff(F.last_day(date), date)
        )
        in_week = F.floor(days_from_boundary / 7) == abs(self.nth) - 1
        in_month = (F.month(date) == self.month) & (F.year(date) >= self.since)
        return in_month & in_week & (F.weekday(date) == self.weekday)


@dataclass(frozen=True)
class EasterHoliday:
    """A holiday ``offset`` days after Western Easter Sunday; Good Friday is -2."""

    offset: int

    def falls_on(self, date: Column) -> Column:
        """Check whether the holiday falls on the date, using Lichtenberg's (1997) form of Gauss's Easter algorithm."""
        sunday = F.date_sub(date, self.offset)
        century = F.floor(F.year(sunday) / 100)
        metonic_year = F.year(sunday) % 19
        moon_offset = (
            19 * metonic_year
            + 15
            + F.floor((3 * century + 3) / 4)
            - F.floor((8 * century + 13) / 25)
        ) % 30
        days_after_equinox = moon_offset - F.floor(
            (moon_offset + F.floor(metonic_year / 11)) / 29
        )
        full_moon = F.date_add(
            F.make_date(F.year(sunday), F.lit(3), F.lit(21)),
            days_after_equinox.cast("int"),
        )
        return (F.weekday(sunday) == SUNDAY) & F.datediff(sunday, full_moon).between(
            1, 7
        )


@dataclass(frozen=True)
class BusinessCalendar:
    """A Monday-to-Friday calendar that excludes the given holidays, keyed by name."""

    holidays: Mapping[str, FixedHoliday | WeekdayHoliday | EasterHoliday] = field(
        default_factory=dict
    )

    def holiday_name(self, date: Column | str) -> Column:
        """Return the name of the first holiday observed on the date, or null."""
        names = [
            F.when(holiday.falls_on(as_column(date)), name)
            for name, holiday in self.holidays.items()
        ]
        return F.coalesce(*names, F.lit(None).cast("string"))

    def is_holiday(self, date: Column | str) -> Column:
        """Check whether any holiday is observed on the date."""
        return any_of(
            holiday.falls_on(as_column(date)) for holiday in self.holidays.values()
        )

    def is_business_day(self, date: Column | str) -> Column:
        """Check whether the date is a weekday and not a holiday."""
        return (F.weekday(date) <= FRIDAY) & ~self.is_holiday(date)

    def business_days(self, start: Column | str, end: Column | str) -> Column:
        """Return the business days from ``start`` to ``end`` inclusive, in descending order if ``start`` is later."""
        return F.filter(F.sequence(start, end), self.is_business_day)

    def add_business_days(self, date: Column | str, days: int) -> Column:
        """Add ``days`` business days to a date, or subtract if negative. Zero rolls a non-business day forward."""
        direction = -1 if days < 0 else 1
        search_days = 2 * abs(days) + 2 * len(self.holidays) + 7
        candidates = self.business_days(
            F.date_add(date, direction if days else 0),
            F.date_add(date, direction * search_days),
        )
        return F.get(candidates, max(abs(days) - 1, 0))

    def business_day_of_month(self, date: Column | str) -> Column:
        """Count the business days from the start of the month through the date."""
        return F.size(self.business_days(F.trunc(date, "month"), date))

    def business_month_end(self, date: Column | str) -> Column:
        """Return the last business day of the date's month."""
        return F.array_max(self.business_days(F.trunc(date, "month"), F.last_day(date)))


# US federal holidays, in calendar order. Banks observe these; exchanges use a different calendar.
US_BANK_CALENDAR = BusinessCalendar(
    {
        "new_year": FixedHoliday(1, 1),
        "king": WeekdayHoliday(1, MONDAY, 3),
        "presidents": WeekdayHoliday(2, MONDAY, 3),
        "memorial": WeekdayHoliday(5, MONDAY, -1),
        "independence": FixedHoliday(7, 4),
        "labor": WeekdayHoliday(9, MONDAY, 1),
        "columbus": WeekdayHoliday(10, MONDAY, 2),
        "veterans": FixedHoliday(11, 11),
        "thanksgiving": WeekdayHoliday(11, THURSDAY, 4),
        "christmas": FixedHoliday(12, 25),
    }
)

# US stock exchange holidays, in calendar order. Exchanges never observe New Year's Day on December 31.
US_EXCHANGE_CALENDAR = BusinessCalendar(
    {
        "new_year": FixedHoliday(1, 1, SUNDAY_TO_MONDAY),
        "king": WeekdayHoliday(1, MONDAY, 3, since=1986),
        "presidents": WeekdayHoliday(2, MONDAY, 3),
        "good_friday": EasterHoliday(-2),
        "memorial": WeekdayHoliday(5, MONDAY, -1),
        "independence": FixedHoliday(7, 4),
        "labor": WeekdayHoliday(9, MONDAY, 1),
        "thanksgiving": WeekdayHoliday(11, THURSDAY, 4),
        "christmas": FixedHoliday(12, 25),
    }
)
