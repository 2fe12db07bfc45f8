"""Date and time helpers for wall-clock timestamps.

Meter timestamps have no time zone. These expressions use only ``timestamp_ntz`` and ``date``, so every day has 24
hours and results are independent of the session time zone. ``date_trunc`` and ``date_format`` would convert through
that zone and shift timestamps that fall in the daylight saving time gap.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    get,
    greatest,
    lit,
    lpad,
    make_date,
    minute,
    month,
    sequence,
    timestamp_add,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

DateTimeLike = str | date | datetime

EPOCH = datetime(1970, 1, 1)
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = HOURS_PER_DAY * DAYS_PER_WEEK
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SATURDAY = WEEKDAYS.index("Saturday")


def as_datetime(value: DateTimeLike) -> datetime:
    """Convert an ISO string, date or datetime to a naive datetime. Dates map to midnight."""
    dt = datetime.fromisoformat(value if isinstance(value, str) else value.isoformat())
    if dt.tzinfo is not None:
        raise ValueError(f"meter times have no zone, but {value!r} names one")
    return dt


def as_epoch_hour(value: DateTimeLike) -> int:
    """Return the ``epoch_hour`` of a Python value."""
    return (as_datetime(value) - EPOCH) // timedelta(hours=1)


def add_hours(value: DateTimeLike, hours: int) -> datetime:
    """Shift ``value`` by ``hours``, which may be negative."""
    return as_datetime(value) + timedelta(hours=hours)


def one_year_before(value: DateTimeLike) -> datetime:
    """Return the same date and time a year earlier. A leap day maps to 28 February."""
    dt = as_datetime(value)
    return dt.replace(
        year=dt.year - 1, day=28 if (dt.month, dt.day) == (2, 29) else dt.day
    )


def timestamp_ntz_lit(value: DateTimeLike) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(time: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return (col(time) if isinstance(time, str) else time).cast("date")


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(day_of(time), "week")


def month_start(time: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(time), "month")


def week_part_start(time: Column | str) -> Column:
    """Return the later of the week start and month start, splitting a week that spans two months into two parts."""
    return greatest(week_start(time), month_start(time))


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of the dates from ``start`` to ``end`` inclusive, or null if the range is empty."""
    return when(start <= end, sequence(start, end))


def month_key(time: Column | str) -> Column:
    """Convert a date or timestamp to a ``yyyyMM`` integer key."""
    return year(time) * 100 + month(time)


def date_key(time: Column | str) -> Column:
    """Convert a date or timestamp to a ``yyyyMMdd`` integer key."""
    return month_key(time) * 100 + F.day(time)


def format_compact_date(time: Column | str) -> Column:
    """Format a date or timestamp as a ``yyyyMMdd`` string."""
    return lpad(date_key(time).cast("string"), 8, "0")


def parse_compact_date(col_name: str) -> Column:
    """Parse a column produced by ``format_compact_date``. Much cheaper than parsing arbitrary text."""
    key = col(col_name).cast("int")
    return make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def weekday_name(time: Column | str) -> Column:
    """Return the English weekday name, regardless of locale."""
    return get(lit(list(WEEKDAYS)), weekday(day_of(time)))


def is_weekend(time: Column | str) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return weekday(day_of(time)) >= SATURDAY


def epoch_hour(time: Column | str) -> Column:
    """Return whole hours since the epoch, a cheap key for grouping, joins and arithmetic."""
    return date_to_epoch_hour(time) + F.hour(time)


def date_to_epoch_hour(day: Column | str) -> Column:
    """Return the ``epoch_hour`` at the start of a day."""
    return unix_date(day_of(day)) * HOURS_PER_DAY


def epoch_minute(time: Column | str) -> Column:
    """Return whole minutes since the epoch."""
    return epoch_hour(time).cast("long") * 60 + minute(time)


def epoch_hour_to_timestamp(hour: Column | str) -> Column:
    """Return the timestamp at the start of an ``epoch_hour``."""
    return timestamp_add("HOUR", hour, timestamp_ntz_lit(EPOCH))


def epoch_hour_to_date(hour: Column) -> Column:
    """Return the date of an ``epoch_hour``."""
    return date_from_unix_date(floor(hour / HOURS_PER_DAY).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)")


def epoch_millis(time: Column) -> Column:
    """Return milliseconds since the epoch, treating the wall-clock time as UTC."""
    return floor(seconds_between(timestamp_ntz_lit(EPOCH), time) * 1000).cast("long")
