"""Date conversions of the two feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_date(c, tz: str = "UTC") -> Column:
    """Calendar date in zone ``tz`` of an instant given as epoch seconds.

    The instant is built with ``timestamp_seconds`` and shifted from the
    session zone to ``tz`` as a wall-clock time, so the session's own time
    zone setting never changes the result.  Null seconds give null.
    """
    instant = F.timestamp_seconds(_col(c))
    wall_clock = F.convert_timezone(None, F.lit(tz), instant)
    return wall_clock.cast("date")


def timestamp_to_date(c) -> Column:
    """Truncate a timestamp to its calendar day."""
    return _col(c).cast("date")


def date_to_timestamp(c) -> Column:
    """A date as the timestamp of its midnight, without a zone."""
    return _col(c).cast("timestamp_ntz")
