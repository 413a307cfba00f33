"""Access to a feed's landing zone, laid out as ``<root>/<YYYY-MM-DD>/<file name>``.

A delivered file may also be a directory of part files, and both levels may use Hive-style partition names:
``batch_date=<day>/file_name=<escaped name>``.
"""

import re
from collections.abc import Iterable
from contextlib import suppress
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import InputNotReadyError
from millrace.feeds import MARKER_FILE, Feed
from millrace.operators.parsing import RAW_LINE_COL
from millrace.sources.parquet import NULL_PARTITION
from millrace.sources.storage import Location, file_metadata

_DAY_PREFIX = "batch_date="
_FILE_PREFIX = "file_name="
_DAY_FOLDER = re.compile(rf"(?:{_DAY_PREFIX})?(\d{{4}}-\d\d-\d\d)")


class LandingZone:
    """The date-partitioned landing directory of a single feed."""

    def __init__(self, spark: SparkSession, root: str, feed: Feed):
        self.spark = spark
        self.feed = feed
        self.root = Location(spark, root)

    def days(self) -> list[date]:
        """Return the dates that have a directory, in ascending order."""
        return sorted(self._folders())

    def complete_days(self) -> list[date]:
        """Return the dates whose directory contains the feed's ``awaited_file``."""
        return sorted(
            day
            for day, date_dir in self._folders().items()
            if self._awaited_in(date_dir)
        )

    def delivery(self, day: date) -> str:
        """Return a date's input path: its directory if the feed uses a success marker, otherwise the awaited file."""
        date_dir = _find_entry(self.root, _DAY_PREFIX, day.isoformat())
        awaited_file = date_dir and self._awaited_in(date_dir)
        if not awaited_file:
            raise InputNotReadyError(
                f"{self.feed.awaited_file} has not arrived for {day}"
            )
        return (
            date_dir.path
            if self.feed.awaited_file == MARKER_FILE
            else awaited_file.path
        )

    def lines(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read ``batch_date, file_name, raw_line`` for ``days`` (default: all) without scanning other directories."""
        date_dirs = self._folders()
        paths = [
            date_dirs[day].path
            for day in (date_dirs if days is None else days)
            if day in date_dirs
        ]
        return self._located(self.spark.read.text(paths, recursiveFileLookup=True))

    def stream_lines(self, **options: str | int) -> DataFrame:
        """Stream arriving files with the same columns as ``lines``. ``options`` are passed to Spark's file source."""
        reader = self.spark.readStream.options(**options)
        return self._located(
            reader.text((self.root / "*????-??-??").path, recursiveFileLookup=True)
        )

    def listing(self) -> DataFrame:
        """Return one row per delivered file or marker, with its arrival time.

        Spark lists the files into a DataFrame, which is not collected. Its listing skips markers and empty files, so
        those few are looked up by name.
        """
        date_dirs = self._folders()
        metadata_df = file_metadata(
            self.spark, [date_dir.path for date_dir in date_dirs.values()]
        )
        listed_df = self._located(
            metadata_df, F.col("modificationTime").alias("landed_at")
        )
        file_counts = dict(
            listed_df.groupBy("batch_date").agg(F.count_distinct("file_name")).collect()
        )
        unlisted_files = [
            (day, _original_file_name(name), landed_at)
            for day, date_dir in date_dirs.items()
            for name, landed_at in date_dir.files_without_data(
                besides=file_counts.get(day, 0)
            ).items()
        ]
        entries_df = listed_df.unionByName(
            self.spark.createDataFrame(unlisted_files, listed_df.schema)
        )
        delivered_df = entries_df.groupBy("batch_date", "file_name").agg(
            F.max("landed_at").alias("landed_at")
        )
        null_expected_files = F.lit(None).cast("int").alias("expected_files")
        return delivered_df.select(
            F.lit(self.feed.name).alias("feed"), "*", null_expected_files
        )

    def restore(
        self, lines_df: DataFrame, marked_days: Iterable[date] = ()
    ) -> "LandingZone":
        """Recreate the source files from archived lines so that past deliveries can be replayed.

        The root must not exist yet. Each file becomes a directory of part files so that large files can be written
        in parallel. A marker is created for each date in ``marked_days`` that has data.
        """
        lines_df.select("batch_date", "file_name", RAW_LINE_COL).write.partitionBy(
            "batch_date", "file_name"
        ).text(self.root.path)
        date_dirs = self._folders()
        for day in date_dirs.keys() & set(marked_days):
            (date_dirs[day] / self.feed.awaited_file).create()
        return self

    def _folders(self) -> dict[date, Location]:
        return list_date_folders(self.spark, self.root.path)

    def _awaited_in(self, date_dir: Location) -> Location | None:
        return _find_entry(date_dir, _FILE_PREFIX, self.feed.awaited_file)

    def _located(self, df: DataFrame, value_col: Column | None = None) -> DataFrame:
        """Select ``batch_date``, ``file_name`` and ``value_col`` (default: the raw line).

        The date and file name are parsed from the first two path segments below the root.
        """
        root_depth = len(self.root.absolute().rstrip("/").split("/"))
        date_segment, file_segment = (
            _percent_decode(
                F.split_part(
                    F.col("_metadata.file_path"), F.lit("/"), F.lit(root_depth + offset)
                )
            )
            for offset in (1, 2)
        )
        value_col = (
            F.col("value").alias(RAW_LINE_COL) if value_col is None else value_col
        )
        segments_df = df.select(
            date_segment.alias("day"), file_segment.alias("file"), value_col
        )
        file_segment = F.col("file")
        file_name = (
            F.when(file_segment == _FILE_PREFIX + NULL_PARTITION, "")
            .when(
                file_segment.startswith(_FILE_PREFIX),
                _percent_decode(F.substr(file_segment, F.lit(len(_FILE_PREFIX) + 1))),
            )
            .otherwise(file_segment)
        )
        batch_date = F.right("day", F.lit(len("YYYY-MM-DD"))).try_cast("date")
        return segments_df.select(
            batch_date.alias("batch_date"),
            file_name.alias("file_name"),
            segments_df.columns[-1],
        )


def list_date_folders(spark: SparkSession, root: str) -> dict[date, Location]:
    """Return the entries under ``root`` that are named after a valid date, keyed by that date."""
    parent, date_dirs = Location(spark, root), {}
    for date_match in filter(None, map(_DAY_FOLDER.fullmatch, parent.names())):
        with suppress(ValueError):
            date_dirs[date.fromisoformat(date_match[1])] = parent / date_match[0]
    return date_dirs


def _find_entry(parent: Location, prefix: str, name: str) -> Location | None:
    """Look up an entry by its plain or Hive-style partition name, returning None if neither exists."""
    return next(
        filter(Location.exists, (parent / name, parent / f"{prefix}{name}")), None
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text. Plus signs are literal in paths, so they are not decoded as spaces."""
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)


def _original_file_name(entry: str) -> str:
    if entry == _FILE_PREFIX + NULL_PARTITION:
        return ""
    return (
        unquote(entry.removeprefix(_FILE_PREFIX))
        if entry.startswith(_FILE_PREFIX)
        else entry
    )
