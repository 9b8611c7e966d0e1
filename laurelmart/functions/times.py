"""Date and duration helpers. All timestamps are timezone-naive, so the session time zone has no effect."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from laurelmart.schemas import SECONDS, TIMESTAMP

# Source date formats: 2011-02-27 (optionally with a time after "T" or a space) and 2/27/2011.
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
MONTH_FIRST_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return ``value`` as a timestamp literal without a time zone."""
    return F.lit(value.isoformat()).cast(TIMESTAMP)


def date_or_null(text: Column) -> Column:
    """Parse ``text`` in either source date format as a timestamp, returning null if it is invalid."""
    reformatted_date = F.regexp_replace(text, MONTH_FIRST_DATE, "$3-$1-$2")
    return (
        F.when(text.rlike(ISO_DATE), text)
        .when(text.rlike(MONTH_FIRST_DATE), reformatted_date)
        .try_cast(TIMESTAMP)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded half to even to two decimal places."""
    return F.bround(seconds_between(start, end), 2).cast(SECONDS)


def periods_between(start: Column, end: Column, period: timedelta) -> Column:
    """Return ``floor((end - start) / period)``. ``period`` must be a whole number of seconds."""
    return F.floor(F.floor(seconds_between(start, end)) / period.total_seconds())


def time_bucket(time: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of size ``width`` that contains ``time``."""
    return periods_between(timestamp_ntz_literal(EPOCH), time, width)


def hour_start(time: Column) -> Column:
    """Truncate ``time`` to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return time.cast("date").cast(TIMESTAMP) + F.make_dt_interval(
        F.lit(0), F.hour(time)
    )
