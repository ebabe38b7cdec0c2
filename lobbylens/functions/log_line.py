"""Parse and format log lines of the form ``yyyy-MM-dd HH:mm:ss - LEVEL - message``.

There are two parsing modes. *Report* parsing is lenient: it validates only the date and hour and
treats any trailing number as a player count. *Record* parsing is strict and is used by audits and
trends.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbylens.functions import clock

# Date and time-of-day formats. Calendar validity is checked separately by a cast.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Server name pattern used by the reports, and the fallback name for lines that do not match.
_SERVER_PATTERN = "- INFO - ([^:]+) :"
UNNAMED_SERVER = "0"

_FIELD_SEPARATOR = " - "
COUNT_SEPARATOR = " : "
_TIME_WIDTH = len("yyyy-MM-dd HH:mm:ss")


def format_line(timestamp: Column, level: str, text: Column) -> Column:
    """Format a log line."""
    return F.concat_ws(_FIELD_SEPARATOR, clock.time_text(timestamp), F.lit(level), text)


def count_message(name: Column, players: Column) -> Column:
    """Build the ``<name> : <players>`` message that records a poll's busiest server."""
    return F.concat(name, F.lit(COUNT_SEPARATOR), players.cast("string"))


def date(line: Column) -> Column:
    """Extract the date from a line whose :func:`rejection_reason` is null."""
    return F.substring(line, 1, 10).try_cast("date")


def hour(line: Column) -> Column:
    """Extract the hour (0-23) from a line whose :func:`rejection_reason` is null."""
    return F.substring(line, 12, 2).try_cast("int")


def rejection_reason(line: Column) -> Column:
    """Return ``bad_date`` or ``bad_hour`` if the reports cannot parse that field, else null."""
    valid_hours = [f"{number:02d}" for number in range(24)]
    has_date = line.rlike(f"^{DATE_PATTERN}") & date(line).isNotNull()
    return F.when(~has_date, "bad_date").when(
        ~F.substring(line, 12, 2).isin(valid_hours), "bad_hour"
    )


def reported_players(line: Column) -> Column:
    """Extract the number after the line's last colon, or 0 if it is missing or overflows."""
    suffix = F.substring_index(line, ":", -1)
    return F.coalesce(
        F.when(suffix.rlike(r"^\s*\d+\z"), suffix.try_cast("long")), F.lit(0)
    )


def reported_server(line: Column) -> Column:
    """Extract the server name for reports. Names with a colon are truncated or fail to match."""
    name = F.regexp_extract(line, _SERVER_PATTERN, 1)
    return F.when(name == "", UNNAMED_SERVER).otherwise(name)


def logged_server(line: Column) -> Column:
    """Extract the full name, including colons, from an INFO line ending in a count, else null."""
    pattern = rf"(?s)^.{{{_TIME_WIDTH}}} - INFO - (.*) : \d+\z"
    return F.when(line.rlike(pattern), F.regexp_extract(line, pattern, 1))


def time(line: Column) -> Column:
    """Extract the timestamp from a line that passes :func:`has_timestamp`."""
    return F.substring(line, 1, _TIME_WIDTH).try_cast("timestamp_ntz")


def has_timestamp(line: Column, suffix_pattern: str = "") -> Column:
    """Check whether the line starts with a valid timestamp followed by ``suffix_pattern``."""
    return (
        line.rlike(f"^{DATE_PATTERN} {_TIME_PATTERN}{suffix_pattern}")
        & time(line).isNotNull()
    )


def is_record(line: Column) -> Column:
    """Check whether the line has a valid timestamp and the level INFO or ERROR."""
    return has_timestamp(line, " - (?:INFO|ERROR) - ")


def message(line: Column, level: str) -> Column:
    """Extract the message from a record with the given level, or null for other levels."""
    marker = f"{_FIELD_SEPARATOR}{level}{_FIELD_SEPARATOR}"
    has_level = F.substring(line, _TIME_WIDTH + 1, len(marker)) == marker
    return F.when(has_level, F.substr(line, F.lit(_TIME_WIDTH + len(marker) + 1)))


def message_players(text: Column) -> Column:
    """Extract the player count from a ``<name> : <one to nine digits>`` message, else null."""
    suffix = F.substring_index(text, COUNT_SEPARATOR, -1)
    has_count = text.contains(COUNT_SEPARATOR) & suffix.rlike(r"^\d{1,9}\z")
    return F.when(has_count, suffix.try_cast("long"))


def message_server(text: Column) -> Column:
    """Extract the server name from a message in which :func:`message_players` finds a count."""
    suffix_length = F.length(F.substring_index(text, COUNT_SEPARATOR, -1)) + len(
        COUNT_SEPARATOR
    )
    return F.left(text, F.length(text) - suffix_length)
