"""Wall-clock arithmetic and calendar labels.

Poll and log timestamps have no time zone. ``date_format``, ``date_trunc`` and ``unix_timestamp``
convert through the session time zone and shift timestamps that fall in a daylight-saving gap, so
these helpers avoid them and return the same result in every session.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# English calendar labels used in the reports.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
HOUR_LABELS = tuple(
    f"{hour} {am_pm}" for am_pm in ("AM", "PM") for hour in (12, *range(1, 12))
)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal for timestamp arithmetic and duration comparisons."""
    return F.lit(timedelta(seconds=seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (_to_column(end) - _to_column(start)).cast("long")


def slot(timestamp: Column | str, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket for ``timestamp``, counted from the epoch."""
    return F.floor(seconds_between(_epoch(), timestamp) / width_seconds)


def slot_start(slot_index: Column | str, width_seconds: int) -> Column:
    """Return the start timestamp for a bucket index computed by :func:`slot`."""
    return _epoch() + interval_seconds(width_seconds) * _to_column(slot_index)


def day(timestamp: Column | str) -> Column:
    """Return the calendar date."""
    return _to_column(timestamp).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week."""
    return F.trunc(day(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day(timestamp), "month")


def weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day(timestamp)) + 1


def weekday_name(weekday_number: Column | str) -> Column:
    """Return the name for a weekday number (1-7)."""
    return F.get(F.lit(list(WEEKDAYS)), _to_column(weekday_number) - 1)


def month_name(month_number: Column | str) -> Column:
    """Return the name for a month number (1-12)."""
    return F.get(F.lit(list(MONTHS)), _to_column(month_number) - 1)


def hour_label(hour: Column | str) -> Column:
    """Return the 12-hour label for an hour (0-23), from ``12 AM`` to ``11 PM``."""
    return F.get(F.lit(list(HOUR_LABELS)), _to_column(hour))


def time_text(timestamp: Column | str) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(_to_column(timestamp).cast("string"), 1, 19)
