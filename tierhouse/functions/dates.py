"""Strict date and time parsing, independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.clock import Moment, utc

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"


def timestamp_literal(moment: Moment) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{utc(moment).isoformat()}'")


def date_literal(moment: Moment) -> Column:
    return F.expr(f"DATE '{utc(moment).date().isoformat()}'")


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` followed by ``Z`` or ``[+-]HH:MM`` to UTC, returning null if invalid."""
    sign = F.substring(text, -6, 1)
    hours, minutes = (
        F.concat(sign, F.substring(text, start, 2)).try_cast("int")
        for start in (-5, -2)
    )
    local_ts = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    utc_ts = F.when(text.endswith("Z"), text.try_cast("timestamp_ntz")).otherwise(
        F.timestamp_add("MINUTE", hours * -60 - minutes, local_ts)
    )
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), utc_ts
    )


def years_since(start_date: Column, as_of_date: Column) -> Column:
    """Return fractional years between the dates, using calendar months; negative if ``start_date`` is later.

    Equivalent to ``months_between`` divided by 12, but faster because it avoids time zone conversions.
    """
    months = (
        12 * (F.year(as_of_date) - F.year(start_date))
        + F.month(as_of_date)
        - F.month(start_date)
    )
    both_month_end = (as_of_date == F.last_day(as_of_date)) & (
        start_date == F.last_day(start_date)
    )
    days = F.when(both_month_end, 0).otherwise(F.day(as_of_date) - F.day(start_date))
    return (months + days / 31) / 12


def start_of_hour(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. Avoids ``date_trunc``, which applies the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(moment), moment.cast("date").cast("timestamp_ntz")
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_literal("1970-01-01")
    )
