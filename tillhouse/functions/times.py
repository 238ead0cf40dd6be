"""Column expressions for timestamps without a time zone (TIMESTAMP_NTZ).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall into a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import DATE, LONG, TIMESTAMP_NTZ

# Full English weekday names, as stored in the date dimension.
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def time_literal(text: str) -> Column:
    return F.lit(text).cast(TIMESTAMP_NTZ)


def parse_time(text: Column, pattern: str) -> Column:
    """Parse ``text`` to second precision with a Spark datetime pattern. Return null if parsing fails."""
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    return time_literal("1970-01-01") + F.make_dt_interval(
        secs=F.unix_seconds(utc_timestamp)
    )


def day_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast(DATE)


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(day_of(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(day_of(timestamp), "month")


def hour_start(timestamp: Column | str) -> Column:
    return day_of(timestamp).cast(TIMESTAMP_NTZ) + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def weekday_name(weekday: Column | str) -> Column:
    """Return the name for a weekday number, where 0 is Monday."""
    return F.get(F.lit(WEEKDAYS), _to_column(weekday))


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Return year, month, day-of-month and weekday name columns for ``withColumns``."""
    date = day_of(timestamp)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_week": weekday_name(F.weekday(date)),
    }


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast(LONG)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since the Unix epoch, without time zone conversion."""
    return seconds_between(time_literal("1970-01-01"), timestamp)


def within_interval(
    first: Column | str, second: Column | str, tolerance: timedelta
) -> Column:
    """Return true if two timestamps are at most ``tolerance`` apart, in either order."""
    return F.abs(_to_column(first) - _to_column(second)) <= F.lit(tolerance)
