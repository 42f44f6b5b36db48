"""Transaction times written as ISO-8601 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a written transaction time: date, 'T' or a blank, time, optional
# fraction, optional zone ('Z' or an offset such as +01:00).
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def wall_clock(text: Column) -> Column:
    """The date and time as written, zone suffix ignored and not shifted.

    ``timestamp_ntz`` keeps the written wall-clock time, so a session time zone
    never moves a transaction to another day. Impossible dates give NULL.
    """
    return text.try_cast("timestamp_ntz")


def is_calendar_timestamp(text: Column) -> Column:
    """Never NULL: the text has the ISO shape and names a real calendar instant."""
    return F.coalesce(text.rlike(TIMESTAMP_TEXT) & wall_clock(text).isNotNull(), F.lit(False))


def written_date(text: Column) -> Column:
    """Calendar date written in the text, before any zone."""
    return wall_clock(text).cast("date")


def day_of_week(ts: Column) -> Column:
    """0 = Sunday .. 6 = Saturday."""
    return (F.dayofweek(ts) - 1).cast("bigint")
