"""Column functions for event times and calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times are read from their first 19 characters in this layout; a zone
# suffix or fraction after them is ignored, not applied.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EVENT_TIME_WIDTH = 19


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """Raw event time text to a timestamp, NULL when unreadable.

    Keeps the first 19 characters and parses them as ``yyyy-MM-dd HH:mm:ss``
    in the session time zone (UTC).  ISO ``T`` forms, impossible dates, short
    or junk text and NULL give NULL; no row fails the job.
    """
    return F.try_to_timestamp(
        F.substring(_col(c), 1, EVENT_TIME_WIDTH), F.lit(EVENT_TIME_FORMAT)
    )


def day_key(c: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def month_key(c: str | Column) -> Column:
    """Calendar month of a date or timestamp as zero-padded ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def period_key(c: str | Column, grain: str) -> Column:
    """The period of a timestamp for ``grain`` ``day`` or ``month``."""
    if grain == "day":
        return day_key(c)
    if grain == "month":
        return month_key(c)
    raise ValueError(f"no period column for grain {grain!r}")


def month_start(c: str | Column) -> Column:
    """First day of a ``yyyy-MM`` month text; NULL for NULL or unreadable text."""
    return F.try_to_date(_col(c), "yyyy-MM")
