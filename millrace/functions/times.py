"""Date and timestamp helpers. Dates and naive timestamps are treated as UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# A date with an optional time, up to six fractional digits and a UTC offset. Spark's cast is much more lenient (it
# accepts a bare year), so the format is validated first and the cast only checks that the date and time exist.
_ISO_8601 = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"

# Minimum and maximum epoch seconds for years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return ``dt`` as a timestamp literal, or the query start time if ``dt`` is None."""
    return F.current_timestamp() if dt is None else F.lit(as_utc(dt))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp. Return null for other formats and for invalid dates or times."""
    has_timezone = text.endswith("Z") | F.substring(text, -len("+hh:mm"), 1).isin(
        "+", "-"
    )
    with_timezone = (
        F.when(F.length(text) == len("YYYY-MM-DD"), F.concat(text, F.lit("T00:00:00Z")))
        .when(has_timezone, text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text.rlike(_ISO_8601), with_timezone.try_cast("timestamp"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Return null outside years 1 to 9999, e.g. for epoch milliseconds."""
    return F.when(seconds.between(*_EPOCH_SECONDS_RANGE), F.timestamp_seconds(seconds))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def day_start(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def is_weekend(day: Column) -> Column:
    """Return true if ``day`` is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)
