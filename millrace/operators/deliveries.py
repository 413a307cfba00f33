"""Pre-load audits of feed deliveries against the landing zone file listing.

A listing has one row per ``feed``, ``batch_date`` and ``file_name``, with a ``landed_at`` timestamp. Marker files may
also declare a file count in ``expected_files``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.feeds import MARKER_FILE, Feed
from millrace.functions.columns import first_match
from millrace.functions.times import MICROS_PER_SECOND, day_start, micros_between
from millrace.operators.parsing import RAW_LINE_COL
from millrace.operators.periods import build_date_spine, distinct_days


def filter_completion_markers(listing: DataFrame, feed: Feed) -> DataFrame:
    """Filter the listing to the files that mark the feed's daily batches as complete."""
    return listing.filter(
        (F.col("feed") == feed.name) & (F.col("file_name") == feed.awaited_file)
    )


def complete_days(listing: DataFrame, feed: Feed) -> list[date]:
    """Return the batch dates for which the feed's completion marker has landed."""
    return distinct_days(filter_completion_markers(listing, feed), "batch_date")


def audit_files(
    lines: DataFrame, listing: DataFrame, feed: Feed, name_pattern: str
) -> DataFrame:
    """Report whether each data file is listed, matches ``name_pattern`` and is non-empty, for dates in ``lines``."""
    file_stats = lines.groupBy("batch_date", "file_name").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length(RAW_LINE_COL) + len("\n")).alias("size_bytes"),
    )
    listed_files = (
        listing.filter(F.col("feed") == feed.name)
        .join(lines.select("batch_date").distinct(), "batch_date", "left_semi")
        .select("batch_date", "file_name", F.lit(True).alias("listed"))
    )
    return (
        listed_files.join(file_stats, ["batch_date", "file_name"], "full")
        .filter(F.col("file_name") != MARKER_FILE)
        .fillna({"listed": False, "line_count": 0, "size_bytes": 0})
        .withColumn("name_ok", F.col("file_name").rlike(rf"\A(?:{name_pattern})\z"))
        .withColumn(
            "passed", F.col("listed") & F.col("name_ok") & (F.col("line_count") > 0)
        )
    )


def delivery_status(
    records: DataFrame, listing: DataFrame, feed: Feed, batch_dates: Sequence[date]
) -> DataFrame:
    """Return the feed's ``data_files`` and ``records`` counts and its readiness ``status`` for each batch date."""
    is_completion_marker = F.col("file_name") == feed.awaited_file
    delivery_stats = (
        listing.filter(F.col("feed") == feed.name)
        .groupBy("batch_date")
        .agg(
            F.count_if(F.col("file_name") != MARKER_FILE).alias("data_files"),
            F.max(F.when(is_completion_marker, F.col("landed_at"))).alias(
                "completed_at"
            ),
            F.max(F.when(is_completion_marker, F.col("expected_files"))).alias(
                "announced"
            ),
        )
    )
    latency_micros = micros_between(
        day_start(F.col("batch_date")), F.col("completed_at")
    )
    status = first_match(
        {
            "missing": F.col("data_files").isNull(),
            "incomplete": F.col("completed_at").isNull(),
            "wrong_file_count": F.col("announced") != F.col("data_files"),
            "late": latency_micros
            > int(feed.due_after.total_seconds()) * MICROS_PER_SECOND,
        },
        default="ready",
    )
    return (
        build_date_spine(records.sparkSession, batch_dates, "batch_date")
        .join(delivery_stats, "batch_date", "left")
        .join(
            records.groupBy("batch_date").agg(F.count("*").alias("records")),
            "batch_date",
            "left",
        )
        .select("batch_date", "data_files", "records", status.alias("status"))
        .fillna(0)
    )
