"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

Spark's ``timestampdiff``, ``date_trunc`` and ``lit(datetime)`` apply a time zone
conversion, which shifts wall-clock times around daylight-saving transitions. These
helpers avoid that conversion, so results do not depend on the session time zone.
"""

from datetime import date, datetime, time

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TimestampLike = datetime | date | str

EPOCH = datetime(1970, 1, 1)

_DAYS_IN_2000_YEARS = 730_485


def to_moment(value: TimestampLike) -> datetime:
    """Convert a date (at midnight), datetime or ISO string to a naive ``datetime``."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    if value.tzinfo is not None:
        raise ValueError(f"timestamps are zoneless, but {value} names a time zone")
    return value


def to_midnight(value: TimestampLike) -> datetime:
    """Convert like ``to_moment``, but raise ``ValueError`` unless the time is midnight."""
    parsed = to_moment(value)
    if parsed.time() != time.min:
        raise ValueError(f"expected a date, but {parsed} has a time of day")
    return parsed


def get_current_time(
    spark: SparkSession, override: TimestampLike | None = None
) -> datetime:
    """Return ``override`` if given, otherwise read the session's local time once."""
    if override is not None:
        return to_moment(override)
    return spark.sql("SELECT localtimestamp()").first()[0]


def timestamp_sql(value: TimestampLike) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal as an SQL string."""
    return f"TIMESTAMP_NTZ '{to_moment(value)}'"


def timestamp(value: TimestampLike) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal column."""
    return F.expr(timestamp_sql(value))


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return F.expr(f"INTERVAL {count:d} DAYS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_hour(ts: Column) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def watermark_time(ts: Column) -> Column:
    """Convert a timestamp to watermark event time: interpret it as UTC and add 2,000 years.

    Watermarks do not support ``TIMESTAMP_NTZ``, and they start at 1970, so Spark would
    drop older rows as late data. Progress reports show the year 2025 as 4025.
    """
    return F.timestamp_seconds(
        seconds_between(timestamp(EPOCH) - days(_DAYS_IN_2000_YEARS), ts)
    )
