"""Parsing, rounding and calendar fields for ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions.numeric import as_column

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(7)
MONTHS_IN_PERIOD = {"month": 1, "quarter": 3, "year": 12}

# Supported timestamp formats, as (regex, replacement) pairs that rewrite a match in ISO order.
TIME_FORMATS = (
    (r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)", "$1"),
    (r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)", "$3-$1-$2 $4:00"),
)
_ISO_OFFSET_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]([01]\d|2[0-3]):[0-5]\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(time: Column | str) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch."""
    time = as_column(time)
    day = time.cast("date")
    micros_of_day = ((time - day.cast("timestamp_ntz")) * 1_000_000).cast("long")
    return F.unix_date(day).cast("long") * to_micros(timedelta(days=1)) + micros_of_day


def from_epoch(
    count: Column | str, unit: timedelta = timedelta(microseconds=1)
) -> Column:
    """Return the UTC timestamp ``count`` units after the Unix epoch."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * to_micros(
        unit
    ) * as_column(count)


def floor_time(
    time: Column | str, step: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Round a timestamp down to a multiple of ``step``, with boundaries shifted by ``offset``."""
    micros_past_boundary = F.pmod(
        epoch_micros(time) - to_micros(offset), F.lit(to_micros(step))
    )
    return as_column(time) - F.expr("INTERVAL '0.000001' SECOND") * micros_past_boundary


def ceil_time(
    time: Column | str, step: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Round a timestamp up to a multiple of ``step``, with boundaries shifted by ``offset``."""
    micros_to_boundary = F.pmod(
        to_micros(offset) - epoch_micros(time), F.lit(to_micros(step))
    )
    return as_column(time) + F.expr("INTERVAL '0.000001' SECOND") * micros_to_boundary


def round_time(time: Column | str, step: timedelta) -> Column:
    """Round a timestamp to the nearest multiple of ``step``, rounding half to even."""
    step_micros = to_micros(step)
    twice_phase = F.pmod(epoch_micros(time), F.lit(2 * step_micros)) * 2
    rounds_up = ((twice_phase > step_micros) & (twice_phase < 2 * step_micros)) | (
        twice_phase >= 3 * step_micros
    )
    return F.when(rounds_up, ceil_time(time, step)).otherwise(floor_time(time, step))


def to_zone(time: Column | str, zone: str, source_zone: str = "UTC") -> Column:
    """Convert a timestamp from ``source_zone`` to ``zone``, accounting for daylight saving time."""
    return F.convert_timezone(F.lit(source_zone), F.lit(zone), time)


def time_of_day(time: Column | str) -> Column:
    """Return the interval since midnight, which can be compared with a ``timedelta``."""
    time = as_column(time)
    return time - time.cast("date").cast("timestamp_ntz")


def between_times(time: Column | str, start: timedelta, end: timedelta) -> Column:
    """Check whether the time of day is in an inclusive range, wrapping around midnight if ``start > end``."""
    since_midnight = time_of_day(time)
    return (
        since_midnight.between(start, end)
        if start <= end
        else (since_midnight >= start) | (since_midnight <= end)
    )


def parse_named_month_date(text: Column | str) -> Column:
    """Parse a date formatted exactly like ``2019-Jun-01``. Other formats and invalid dates return null."""
    text = as_column(text)
    month = F.array_position(F.lit(list(MONTH_NAMES)), F.substring(text, 6, 3)).cast(
        "string"
    )
    iso_text = F.concat(F.substring(text, 1, 5), month, F.substring(text, 9, 3))
    return F.when(
        text.rlike(r"\A(?!0000)\d{4}-[A-Za-z]{3}-\d\d\z"), iso_text.try_cast("date")
    )


def parse_time(
    text: Column | str, formats: Sequence[tuple[str, str]] = TIME_FORMATS
) -> Column:
    """Parse a UTC timestamp from one of ``formats``, ISO 8601 with an offset, or Unix epoch seconds.

    Other formats and invalid dates or times return null.
    """
    text = as_column(text)
    candidates = []
    for pattern, replacement in formats:
        anchored = rf"\A{pattern}\z"
        candidates.append(
            F.when(
                text.rlike(anchored),
                F.regexp_replace(text, anchored, replacement).try_cast("timestamp_ntz"),
            )
        )
    local_time = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    offset = F.substring(text, 20, 6).try_cast("interval hour to minute")
    candidates.append(F.when(text.rlike(_ISO_OFFSET_PATTERN), local_time - offset))
    candidates.append(
        F.when(
            text.rlike(r"\A\d{1,10}\z"),
            from_epoch(text.try_cast("long"), timedelta(seconds=1)),
        )
    )
    return F.when(~text.rlike(r"\A0000-|/0000 "), F.coalesce(*candidates))


def parse_duration(text: Column | str) -> Column:
    """A duration written like ``2 days 03:04:05.5`` or ``03:04:05``, else null."""
    text = as_column(text)
    pattern = (
        r"\A(-?)(?:(\d{1,6}) days? )?(\d{1,6}):([0-5]\d):([0-5]\d(?:\.\d{1,6})?)\z"
    )
    sign, days, hours, minutes, seconds = (
        F.regexp_extract(text, pattern, group) for group in range(1, 6)
    )
    duration = F.make_dt_interval(
        F.coalesce(days.try_cast("int"), F.lit(0)),
        hours.try_cast("int"),
        minutes.try_cast("int"),
        seconds.try_cast("decimal(8,6)"),
    )
    return F.when(sign == "-", -duration).otherwise(duration)


def total_seconds(duration: Column | str) -> Column:
    """Convert a day-to-second interval to seconds, including the fractional part."""
    return as_column(duration).cast("decimal(24,6)").cast("double")


def duration_parts(duration: Column | str) -> Column:
    """Split an interval into a struct of days, hours, minutes and seconds."""
    units = ("days", "hours", "minutes", "seconds")
    return F.struct(
        *[F.date_part(F.lit(unit), as_column(duration)).alias(unit) for unit in units]
    )


def calendar_fields(time: Column | str) -> dict[str, Column]:
    """Return columns for the English weekday name and the ISO 8601 year and week."""
    day = as_column(time).cast("date")
    return {
        "day_name": F.date_format(day, "EEEE"),
        "iso_year": F.date_part(F.lit("yearofweek"), day),
        "iso_week": F.weekofyear(day),
    }


def week_end(day: Column | str, last_weekday: int = FRIDAY) -> Column:
    """Return the first ``last_weekday`` on or after ``day``."""
    return F.date_add(day, F.pmod(last_weekday - F.weekday(day), F.lit(7)))


def period_start(day: Column | str, period: str, shift: int = 0) -> Column:
    """Return the first day of the month, quarter or year ``shift`` periods after the one containing ``day``."""
    return F.add_months(F.trunc(day, period), shift * MONTHS_IN_PERIOD[period])


def period_end(day: Column | str, period: str, shift: int = 0) -> Column:
    """Return the last day of the month, quarter or year ``shift`` periods after the one containing ``day``."""
    return F.date_sub(period_start(day, period, shift + 1), 1)
