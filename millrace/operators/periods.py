"""Build and filter by date ranges and time intervals."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import total
from millrace.functions.times import timestamp_or_now, utc_day


def days_between(first: date, last: date) -> list[date]:
    """Return every date from ``first`` to ``last``, inclusive."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def data_interval(run_date: date) -> tuple[datetime, datetime]:
    """Return the interval a daily run covers: midnight UTC (inclusive) to the next midnight (exclusive)."""
    start = datetime.combine(run_date, time.min, UTC)
    return start, start + timedelta(days=1)


def build_date_spine(
    spark: SparkSession, days: Iterable[date], date_col: str
) -> DataFrame:
    """Return one row per day, for reports that must include days with no data."""
    date_strings = F.split(F.lit(",".join(map(str, days)) or None).cast("string"), ",")
    return spark.range(1, numPartitions=1).select(
        F.explode(date_strings.cast("array<date>")).alias(date_col)
    )


def distinct_days(df: DataFrame, date_col: str) -> list[date]:
    """Collect a column's distinct dates in ascending order. The result grows with the date range, not the row count."""
    return sorted(
        row[date_col] for row in df.select(date_col).dropna().distinct().collect()
    )


def filter_days(
    df: DataFrame, date_col: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Filter to dates from ``first`` to ``last``, both inclusive and optional. Prunes partitions on ``date_col``."""
    if first is not None:
        df = df.filter(F.col(date_col) >= first)
    if last is not None:
        df = df.filter(F.col(date_col) <= last)
    return df


def days_to_reprocess(
    df: DataFrame, date_col: str, first: date | None, last: date | None
) -> list[date]:
    """Return all dates of a bounded range, so gaps get reported. For an open-ended range, only those in ``df``."""
    return (
        days_between(first, last)
        if first and last
        else distinct_days(filter_days(df, date_col, first, last), date_col)
    )


def filter_interval(
    df: DataFrame, timestamp_col: str, start: datetime, end: datetime
) -> DataFrame:
    """Filter to the half-open interval ``[start, end)``, so that consecutive intervals do not overlap."""
    return df.filter(
        (F.col(timestamp_col) >= timestamp_or_now(start))
        & (F.col(timestamp_col) < timestamp_or_now(end))
    )


def find_days_with_late_data(
    df: DataFrame, event_time_col: str, batch_date_col: str
) -> DataFrame:
    """Return the event dates that received rows in a later day's batch, and whose partitions need a refresh."""
    batch_counts_df = df.groupBy(
        utc_day(F.col(event_time_col)).alias("event_date"), batch_date_col
    ).count()
    is_late = F.col(batch_date_col) > F.col("event_date")
    return (
        batch_counts_df.groupBy("event_date")
        .agg(
            total("count").alias("total_rows"),
            total("count", is_late).alias("late_rows"),
            F.count_if(is_late).alias("late_batches"),
            F.max(batch_date_col).alias("last_batch"),
        )
        .filter(F.col("late_rows") > 0)
        .withColumn("max_days_late", F.datediff("last_batch", "event_date"))
    )
