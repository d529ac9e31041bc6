"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_date(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd` date in years 0001 to 9999, returning null for other input."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def year_label(day: Column) -> Column:
    """Format a date as a four-digit year."""
    return F.substring(day.cast("string"), 1, 4)


def month_label(day: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.substring(day.cast("string"), 1, 7)


def quarter_label(day: Column) -> Column:
    """Format a date as `Q1` to `Q4`. Sales with a null date are booked to `Q4`."""
    return F.concat(F.lit("Q"), F.coalesce(F.quarter(day), F.lit(4)).cast("string"))


def month_index(day: Column) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(day) * 12 + F.month(day)


def utc_day_number(instant: Column) -> Column:
    """Return the number of days from 1970-01-01 to a timestamp's UTC date."""
    micros = F.unix_micros(instant)
    micros_per_day = F.lit(MICROS_PER_DAY)
    return F.call_function(
        "div", micros - F.pmod(micros, micros_per_day), micros_per_day
    )


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(instant).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def add_hours(instant: Column, hours: int) -> Column:
    """Add elapsed hours to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + hours * MICROS_PER_HOUR)
