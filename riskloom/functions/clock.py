"""Date and time expressions for timestamps and ``step``, the transactions' hour counter."""

from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
SECONDS_PER_HOUR = 3600
MICROS_PER_SECOND = 1_000_000


def day() -> Column:
    """Return the zero-based day of ``step``, rounded down, as used by models and dashboards."""
    return F.floor(F.col("step") / HOURS_PER_DAY).cast("int")


def truncated_day() -> Column:
    """Return the day used in the clean table. Unlike ``day``, this truncates toward zero."""
    return (F.col("step") / HOURS_PER_DAY).cast("int")


def hour() -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.pmod("step", F.lit(HOURS_PER_DAY))


def week() -> Column:
    """Return the one-based week of ``step``."""
    return (F.floor(F.col("step") / HOURS_PER_WEEK) + 1).cast("int")


def part_of_day() -> Column:
    """Return the label of the six-hour period that contains ``step``."""
    return (
        F.when(hour() < 6, "night")
        .when(hour() < 12, "morning")
        .when(hour() < 18, "afternoon")
        .when(hour() < 24, "evening")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / (HOURS_PER_DAY * SECONDS_PER_HOUR))
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_midnight(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    epoch_days = F.unix_date(utc_date(timestamp)).cast("long")
    return F.timestamp_seconds(epoch_days * (HOURS_PER_DAY * SECONDS_PER_HOUR))


def is_on_utc_date(timestamp: Column, *dates: date) -> Column:
    """Check whether a timestamp is on any of the UTC dates, using ranges to allow file skipping."""
    midnights = {datetime.combine(day, time(), UTC) for day in dates}
    bounds = sorted(
        midnights ^ {midnight + timedelta(days=1) for midnight in midnights}
    )
    ranges = zip(bounds[::2], bounds[1::2])
    return reduce(
        or_, [(timestamp >= start) & (timestamp < stop) for start, stop in ranges]
    )


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add elapsed hours to a timestamp, unaffected by daylight saving time."""
    offset_micros = hours.cast("long") * (SECONDS_PER_HOUR * MICROS_PER_SECOND)
    return F.timestamp_micros(F.unix_micros(timestamp) + offset_micros)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to the later timestamp ``end``."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(MICROS_PER_SECOND)
    )
