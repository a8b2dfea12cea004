"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval would be affected by DST in the session time zone."""
    return timestamp_micros(
        unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def minute_label(timestamp: Column | str) -> Column:
    """A timestamp cut to the minute, like ``2025-05-01 03:07 UTC``."""
    second_of_day = pmod(unix_seconds(timestamp), SECONDS_PER_DAY)
    hour = floor(second_of_day / 3600)
    minute = pmod(floor(second_of_day / 60), 60)
    return format_string(
        "%s %02d:%02d UTC", utc_day(timestamp).cast("string"), hour, minute
    )
