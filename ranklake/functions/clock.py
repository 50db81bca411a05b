"""Arithmetic on local wall-clock timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these through the session time
zone, which shifts values that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ranklake.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating any fraction."""
    return (as_column(end) - as_column(start)).cast("long")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the microseconds since 1970-01-01 in wall-clock time."""
    return (
        (as_column(timestamp) - timestamp_ntz_literal(EPOCH)).cast("decimal(18,6)")
        * 1_000_000
    ).cast("long")


def to_instant(timestamp: ColumnOrName) -> Column:
    """Interpret a wall-clock timestamp as UTC, for streaming operators that require the ``timestamp`` type."""
    return F.timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert an instant back to ``timestamp_ntz``; the inverse of :func:`to_instant`."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_literal(EPOCH)
    )


def time_bucket(timestamp: ColumnOrName, bucket_span: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of length ``bucket_span`` that contains ``timestamp``."""
    return F.floor(
        seconds_between(timestamp_ntz_literal(EPOCH), timestamp)
        / bucket_span.total_seconds()
    )


def minute_parts(timestamp: ColumnOrName) -> list[Column]:
    """Extract the year, month, day, hour and minute."""
    return [
        extract(timestamp)
        for extract in (F.year, F.month, F.dayofmonth, F.hour, F.minute)
    ]


def truncate_to_minute(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the minute."""
    return F.make_timestamp_ntz(*minute_parts(timestamp), F.lit(0))


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return F.trunc(as_column(timestamp).cast("date"), "week")


def run_stamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp for the load log, e.g. ``2025.01.13 - 03:04:59``."""
    return F.format_string(
        "%04d.%02d.%02d - %02d:%02d:%02d", *minute_parts(timestamp), F.second(timestamp)
    )
