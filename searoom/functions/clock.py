"""UTC time arithmetic in whole seconds, based on epoch seconds to be independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    sequence,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
)

from searoom.functions.columns import ColumnOrName

MINUTE = 60
HOUR = 3600
DAY = 86_400


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, negative if `end` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def add_seconds(ts: ColumnOrName, seconds: Column | int) -> Column:
    """Add `seconds` to a timestamp."""
    return timestamp_seconds(unix_seconds(ts) + seconds)


def time_slot(ts: ColumnOrName, length: int) -> Column:
    """Return the index of the `length`-second time slot containing `ts`, counted from the epoch."""
    return floor(unix_seconds(ts) / length)


def overlapping_slots(ts: ColumnOrName, before: int, after: int, length: int) -> Column:
    """Return the indices of all slots overlapping `[ts - before, ts + after]`, with offsets in seconds."""
    epoch_seconds = unix_seconds(ts)
    return sequence(
        floor((epoch_seconds - before) / length),
        floor((epoch_seconds + after) / length),
    )


def slot_start(ts: ColumnOrName, length: int) -> Column:
    """Truncate `ts` to the start of its `length`-second time slot."""
    return timestamp_seconds(time_slot(ts, length) * length)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(ts, DAY).cast("int"))


def midnight(day: date) -> Column:
    """Return a timestamp literal for the start of a UTC day."""
    return lit(datetime.combine(day, time(), UTC))


def format_utc_timestamp(ts: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")


def format_utc_time(ts: ColumnOrName) -> Column:
    """Format a timestamp as `HH:mm:ss` in UTC."""
    return substring_index(format_utc_timestamp(ts), " ", -1)
