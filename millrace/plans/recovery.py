"""Loads that quarantine invalid lines, and replays that reprocess the quarantine and publish recovered records."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.feeds import CUSTOMERS, EVENTS
from millrace.operators.dedupe import latest_per_key
from millrace.operators.gate import check_not_null, check_unique, quality_gate
from millrace.plans.customers import PUBLISHED_COLUMNS
from millrace.plans.events import (
    DELIVERY_DEDUP_ORDER,
    MERGE_LATEST_DELIVERY,
    EventLoad,
    get_latest_events,
    deduplicate_events,
)
from millrace.plans.publish import SOURCE_DATE, Merge
from millrace.plans.quarantine import quarantine_customer_lines, quarantine_event_lines
from millrace.plans.run_log import Run
from millrace.plans.runs import LoadPaths
from millrace.sources.landing import LandingZone
from millrace.sources.parquet import write_partitioned
from millrace.sources.storage import require_source_outside_output
from millrace.sources.versioned import Version, VersionedTable
from millrace.sources.workspace import scratch

# Column recording which step wrote a curated customer row: "load" or "replay".
ORIGIN = "origin"

# Deduplication order for customer lines. These columns are persisted so later replays can be ranked against stored rows.
_LINE_DEDUP_ORDER = (SOURCE_DATE, "updated_at", "name", "email", "line_id")


class QuarantiningEventLoad(EventLoad):
    """Daily events load that quarantines invalid lines instead of dropping them or failing the batch.

    Each batch's lines are routed to its date directory under ``quarantine``, whether or not it is published. The batch
    is rejected if more than ``max_bad_percent`` of them are invalid. Every line is counted as kept, superseded or
    rejected.
    """

    # A redelivery updates the event's source_date, so replaying an earlier batch cannot overwrite it.
    merge = Merge(EVENTS.key, compared=DELIVERY_DEDUP_ORDER)

    def __init__(
        self,
        spark: SparkSession,
        paths: LoadPaths,
        quarantine: str,
        max_bad_percent: float = 10,
        now: datetime | None = None,
    ):
        super().__init__(spark, paths, now)
        self.quarantine = quarantine
        self.max_bad_percent = max_bad_percent

    def refine(self, input_path: str, output_path: str, run: Run) -> DataFrame:
        quarantine_path = f"{self.quarantine}/{run.day}"
        for target_path in (quarantine_path, output_path):
            require_source_outside_output(self.spark, input_path, target_path)
        lines = LandingZone(self.spark, self.paths.landing, self.feed).lines([run.day])
        routed = quarantine_event_lines(lines, quarantine_path, self.now)
        refined = write_partitioned(
            deduplicate_events(routed.valid.select(*EVENTS.fields), self.now),
            output_path,
            "event_date",
        )

        # These counts come from the footers of the Parquet files just written.
        valid_count, invalid_count, deduped_count = (
            df.count() for df in (*routed, refined)
        )
        run.counts |= {
            "input_lines": valid_count + invalid_count,
            "rejected_lines": invalid_count,
        }
        run.counts |= {
            "superseded_lines": valid_count - deduped_count,
            "kept_lines": deduped_count,
        }
        within_threshold = 100 * invalid_count <= self.max_bad_percent * (
            valid_count + invalid_count
        )
        message = f"More than {self.max_bad_percent:g}% of {valid_count + invalid_count} lines are bad"
        run.verdicts.append(
            Row(
                check_name="bad_lines",
                observed=invalid_count,
                passed=within_threshold,
                message=message,
            )
        )
        return refined


def replay_events(
    quarantined_df: DataFrame,
    curated: VersionedTable,
    output_path: str,
    aliases: Mapping[str, str] | None = None,
    now: datetime | None = None,
) -> Version:
    """Revalidate quarantined lines and merge the valid ones, unless superseded by the same or a later batch.

    Overwrites ``output_path`` with the recovered lines and those that are still invalid. The replay is idempotent.
    """
    recovered_df = quarantine_event_lines(
        quarantined_df, output_path, now, aliases
    ).valid
    return MERGE_LATEST_DELIVERY.apply(curated, get_latest_events(recovered_df))


def load_customer_lines(
    lines: DataFrame, curated: VersionedTable, quarantine: VersionedTable
) -> None:
    """Validate numbered customer lines, merge the valid ones and add the rest, unchanged, to the quarantine table.

    The quarantine is committed first, so an interruption loses no invalid lines. Reloading creates no duplicates.
    """
    with scratch(lines.sparkSession, "customer-lines") as temp_dir:
        valid_df, invalid_df = quarantine_customer_lines(lines, temp_dir.path)
        if quarantine.exists():
            invalid_df = latest_per_key(
                invalid_df.unionByName(quarantine.read()),
                ["line_id", "batch_date", "file_name"],
            )
        quarantine.overwrite(invalid_df)
        _merge_customer_lines(valid_df, curated, "load")


def replay_customers(
    quarantine: VersionedTable, curated: VersionedTable, aliases: Mapping[str, str]
) -> None:
    """Publish quarantined lines that are valid with ``aliases`` applied, unless superseded by a previously merged line.

    Reads only persisted state. Lines are removed from the quarantine after the merge is committed, so an interrupted
    or repeated replay neither loses nor duplicates records.
    """
    with scratch(curated.spark, "customer-replay") as temp_dir:
        recovered_df, invalid_df = quarantine_customer_lines(
            quarantine.read(), temp_dir.path, aliases
        )
        _merge_customer_lines(recovered_df, curated, "replay")
        quarantine.overwrite(invalid_df)


def _merge_customer_lines(
    valid_df: DataFrame, curated: VersionedTable, origin: str
) -> None:
    lines = valid_df.select(
        *PUBLISHED_COLUMNS, F.col("batch_date").alias(SOURCE_DATE), "line_id"
    )
    latest_df = latest_per_key(lines, [CUSTOMERS.key], _LINE_DEDUP_ORDER).withColumn(
        ORIGIN, F.lit(origin)
    )
    checked_df = quality_gate(
        latest_df, [check_not_null(CUSTOMERS.key), check_unique(CUSTOMERS.key)]
    )
    Merge(CUSTOMERS.key, newer_by=_LINE_DEDUP_ORDER).apply(curated, checked_df)
