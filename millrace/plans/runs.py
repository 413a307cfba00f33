"""Shared framework for daily loads: storage paths, refine and publish steps, and single-day or multi-day execution."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from millrace.errors import InputNotReadyError, LoadError
from millrace.feeds import Feed
from millrace.plans.run_log import NO_MARKER, PUBLISHED, REFUSED, Run, record_run
from millrace.session import file_settings
from millrace.sources.landing import LandingZone
from millrace.sources.versioned import Version, VersionedTable

logger = logging.getLogger(__name__)

# Enough to keep the executors busy while another batch commits its files or waits for straggler tasks.
_MAX_CONCURRENT_DAYS = 3


@dataclass(frozen=True)
class LoadPaths:
    """Paths to a feed's storage layers. ``landing`` and ``refined`` hold a directory per day; the others are tables.

    Runs are recorded only if ``log`` is set.
    """

    landing: str
    refined: str
    staging: str
    curated: str
    log: str | None = None

    @classmethod
    def under(cls, root: str) -> "LoadPaths":
        """Build paths for all four layers as subdirectories of ``root``."""
        return cls(
            f"{root}/landing", f"{root}/refined", f"{root}/staging", f"{root}/curated"
        )


@dataclass(frozen=True)
class LoadReport:
    """The batch dates a job published, and the failure reasons for those it did not."""

    published: list[date]
    held_back: dict[date, list[str]]


def build_load_report(errors_by_day: Mapping[date, Sequence[str]]) -> LoadReport:
    """Split batch dates into published and failed, logging a warning for each failed date."""
    failures = {
        day: list(reasons) for day, reasons in sorted(errors_by_day.items()) if reasons
    }
    for day, reasons in failures.items():
        logger.warning("%s is not published: %s", day, ", ".join(reasons))
    return LoadReport(sorted(errors_by_day.keys() - failures.keys()), failures)


class DailyLoad(ABC):
    """Base class for loading a feed from the landing zone into its curated table, one daily batch at a time.

    The curated table changes only in a batch's final step, so a failed or interrupted run is safe to retry.
    ``now`` is the reference time for audit columns and checks, and defaults to the time the load is created.
    """

    feed: Feed

    # The name under which the load's published batch dates and runs are recorded.
    kind: str

    def __init__(
        self, spark: SparkSession, paths: LoadPaths, now: datetime | None = None
    ):
        self.spark = spark
        self.paths = paths
        self.now = now or datetime.now(UTC)

    @abstractmethod
    def refine(self, input_path: str, output_path: str, run: Run) -> DataFrame:
        """Overwrite ``output_path`` with a batch's refined records and return them. Must not affect other batches."""

    @abstractmethod
    def publish(self, refined: DataFrame, run: Run) -> Version:
        """Stage a batch's refined records and publish them to the curated table."""

    def run(self, run_date: date) -> Version:
        """Load one daily batch. Raises a ``LoadError`` if it is incomplete or rejected."""
        run = Run(run_date)
        return self._finish(run, lambda: self._refine_day(run))

    def run_days(self, days: Iterable[date]) -> LoadReport:
        """Load several days as if calling ``run`` on each, oldest first. A rejected batch does not block the others.

        Only publishing must happen in order, so later batches are refined concurrently.
        """
        refine_day = inheritable_thread_target(self.spark)(self._refine_day)
        errors_by_day: dict[date, list[str]] = {day: [] for day in sorted(days)}
        # Apply the settings for the pool's whole lifetime, so no thread resets them while another needs them.
        with file_settings(self.spark), ThreadPoolExecutor(
            _MAX_CONCURRENT_DAYS
        ) as pool:
            runs = {day: Run(day) for day in errors_by_day}
            futures = {day: pool.submit(refine_day, run) for day, run in runs.items()}
            for day in errors_by_day:
                try:
                    self._finish(runs[day], futures.pop(day).result)
                except LoadError as error:
                    errors_by_day[day].append(str(error))
                except BaseException:
                    pool.shutdown(cancel_futures=True)
                    raise
        return build_load_report(errors_by_day)

    def _refine_day(self, run: Run) -> DataFrame:
        input_path = LandingZone(self.spark, self.paths.landing, self.feed).delivery(
            run.day
        )
        return self.refine(input_path, f"{self.paths.refined}/{run.day}", run)

    def _finish(self, run: Run, get_refined: Callable[[], DataFrame]) -> Version:
        """Publish the batch once it is refined, and record the run whether or not its data is accepted."""
        try:
            version = self.publish(get_refined(), run)
        except LoadError as error:
            self._record(
                run,
                NO_MARKER if isinstance(error, InputNotReadyError) else REFUSED,
                str(error),
            )
            raise
        self._record(run, PUBLISHED)
        return version

    def _record(self, run: Run, status: str, reason: str | None = None) -> None:
        if self.paths.log and status != NO_MARKER:
            curated = VersionedTable(self.spark, self.paths.curated)
            run.counts["curated_rows"] = (
                curated.read().count() if curated.exists() else 0
            )
        if self.paths.log:
            record_run(self.spark, self.paths.log, self.kind, run, status, reason)
        logger.info(
            "The %s load of %s ended as %s: %s", self.kind, run.day, status, run.counts
        )
