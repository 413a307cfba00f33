"""Tests that streaming queries handle out-of-order data and recover from a failure between write and commit."""

import json
from collections import Counter
from dataclasses import dataclass
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.feeds import CUSTOMERS, EVENTS
from millrace.plans.events import event_table, parse_valid_events
from millrace.queries import bad_lines, streams
from millrace.queries.inputs import curated_events
from millrace.sources.dataset import TABLE_SCHEMAS, Dataset
from millrace.sources.versioned import VersionedTable
from millrace.streaming import ingest, monitors
from millrace.streaming.increments import StreamRun
from tests.support import (
    NOW,
    make_arrow_table,
    utc_timestamp,
    to_multiset,
    get_parquet_mtimes,
    day,
    connect_duckdb,
    event,
    make_df,
)

NUM_INCREMENTS = 3


@dataclass(frozen=True)
class FailBeforeCommitRun(StreamRun):
    """Fails after a micro-batch is written but before Spark commits it to the checkpoint, so a restart replays it."""

    def start(self, stream, process_batch, **options):
        def process_batch_and_fail(micro_batch):
            process_batch(micro_batch)
            raise InterruptedError("stopped on purpose")

        return super().start(stream, process_batch_and_fail, **options)


class IncrementalDataFeeder:
    """Copies source tables to a streaming input directory in chunks, with rows in random order."""

    def __init__(self, spark, source, folder):
        self.source = source
        self.data = Dataset(spark, str(folder / "arrived"))
        self.progress = str(folder / "progress")

    def deliver(self, table_name, chunk_index):
        table = pq.read_table(f"{self.source}/{table_name}.parquet")
        row_indices = Random(0).sample(range(len(table)), len(table))
        Path(self.data.path(table_name)).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(row_indices[chunk_index::NUM_INCREMENTS]),
            f"{self.data.path(table_name)}/{chunk_index}.parquet",
        )

    def feed(self, table_names, start_query):
        """Run ``start_query`` on each chunk in turn, failing the second before commit so that it is replayed."""
        for chunk_index in range(NUM_INCREMENTS):
            for table_name in table_names:
                self.deliver(table_name, chunk_index)
            sources = [self.data.stream(table_name) for table_name in table_names]
            if chunk_index == 1:
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    start_query(
                        *sources, FailBeforeCommitRun(self.progress)
                    ).awaitTermination()
            else:
                start_query(*sources, StreamRun(self.progress)).awaitTermination()

    def expected(self, sql, columns="*"):
        with connect_duckdb(self.source) as connection:
            return to_multiset(
                connection.sql(f"SELECT {columns} FROM ({sql})").fetchall()
            )


@pytest.fixture
def arrivals(spark, awkward, tmp_path):
    return IncrementalDataFeeder(spark, awkward, tmp_path)


def test_events_are_upserted_and_bad_lines_quarantined_once(
    spark, awkward, arrivals, tmp_path
):
    curated = curated_events(Dataset(spark, awkward), str(tmp_path / "curated"))
    routed_path = str(tmp_path / "routed")
    arrivals.feed(
        ["event_lines"],
        lambda lines_df, run: ingest.ingest_event_lines(
            lines_df, curated, routed_path, run, NOW
        ),
    )
    assert to_multiset(curated.read().select(*EVENTS.fields)) == arrivals.expected(
        streams.STREAM_EVENTS_INGEST_SQL
    )
    assert curated.version().number == 1 + NUM_INCREMENTS
    quarantined_df = (
        spark.read.parquet(routed_path)
        .filter("route = 'quarantine'")
        .select("line_id", "reason")
    )
    assert to_multiset(quarantined_df) == arrivals.expected(
        bad_lines.EVENTS_QUARANTINE_SQL, "line_id, reason"
    )


def test_stale_customer_version_does_not_overwrite_newer_version(
    spark, arrivals, tmp_path
):
    table = ingest.latest_customers_table(spark, str(tmp_path / "customers"))
    arrivals.feed(
        ["raw_customers"],
        lambda versions_df, run: ingest.track_latest_customers(versions_df, table, run),
    )
    assert to_multiset(
        table.read().select(*CUSTOMERS.fields, "seq")
    ) == arrivals.expected(streams.STREAM_CUSTOMERS_UPSERT_SQL)


def assert_one_source_row_per_event(appended_df, raw_df):
    source_rows = to_multiset(parse_valid_events(raw_df).select(*EVENTS.fields))
    rows = list(to_multiset(appended_df).elements())
    assert Counter(row[0] for row in rows) == Counter({row[0] for row in source_rows})
    assert all(
        row[:4] in source_rows and row[4] == (row[3] and row[3].date()) for row in rows
    )


def test_append_new_events_deduplicates_across_micro_batches(
    spark, awkward, arrivals, tmp_path
):
    output_path = str(tmp_path / "events")
    arrivals.feed(
        ["raw_events"],
        lambda raw_df, run: ingest.append_new_events(raw_df, output_path, run),
    )
    assert_one_source_row_per_event(
        ingest.read_appended_events(spark, output_path),
        Dataset(spark, awkward)["raw_events"],
    )
    first_batch_df = (
        spark.read.parquet(output_path)
        .filter(F.col("increment") == 0)
        .drop("increment")
    )
    assert_one_source_row_per_event(
        first_batch_df,
        spark.read.parquet(f"{arrivals.data.path('raw_events')}/0.parquet"),
    )
    assert all(
        len(list(partition_dir.glob("*.parquet"))) == 1
        for partition_dir in Path(output_path).glob("*/increment=*")
    )


@pytest.mark.parametrize("folder", ["awkward", "empty"])
def test_stream_deduplicates_entire_dataset(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_one_source_row_per_event(
        streams.stream_events_dedupe(spark, data_dir),
        Dataset(spark, data_dir)["raw_events"],
    )


def test_quality_metrics_count_every_row_once(spark, arrivals, tmp_path):
    metrics = VersionedTable(spark, str(tmp_path / "metrics"))
    arrivals.feed(
        ["raw_events"],
        lambda raw_df, run: monitors.track_quality_metrics(raw_df, metrics, run, NOW),
    )
    assert to_multiset(metrics.read()) == arrivals.expected(
        streams.STREAM_QUALITY_METRICS_SQL
    )


def test_daily_counts_reflect_event_corrections(spark, arrivals, tmp_path):
    events = event_table(spark, str(tmp_path / "events"))
    counts = VersionedTable(spark, str(tmp_path / "counts"))
    arrivals.feed(
        ["staging_events"],
        lambda staged_df, run: monitors.track_daily_counts(
            staged_df, events, counts, run
        ),
    )
    columns = "interval_start::DATE, event_type, event_count"
    assert to_multiset(counts.read()) == arrivals.expected(
        streams.STREAM_INTERVAL_COUNTS_SQL, columns
    )


def test_late_arriving_customers_resolve_orphan_events(
    spark, awkward, arrivals, tmp_path
):
    known_customers_df = Dataset(spark, awkward)["curated_customers"]
    state_table = monitors.orphan_state_table(spark, f"{tmp_path}/ledger")

    def start_query(events_df, customers_df, run):
        return monitors.track_orphan_events(
            events_df, customers_df, known_customers_df, state_table, run, grace_days=1
        )

    arrivals.feed(["staging_events", "staging_customers"], start_query)
    assert to_multiset(
        monitors.read_orphans(state_table, known_customers_df, 1)
    ) == arrivals.expected(streams.STREAM_ORPHAN_EVENTS_SQL)


def test_running_stream_discovers_new_partitions(spark, awkward, tmp_path):
    raw_df = Dataset(spark, awkward)["raw_events"]
    dataset = Dataset(spark, str(tmp_path))
    metrics = VersionedTable(spark, str(tmp_path / "metrics"))
    run = StreamRun(str(tmp_path / "progress"), "0 seconds")

    def write_partition(batch_date):
        arrow_table = (
            raw_df.filter(F.col("batch_date") == batch_date)
            .drop("batch_date")
            .toArrow()
        )
        partition_dir = Path(dataset.path("raw_events"), f"batch_date={batch_date}")
        partition_dir.mkdir(parents=True)
        pq.write_table(arrow_table, partition_dir / ".arriving")
        (partition_dir / ".arriving").rename(partition_dir / "part.parquet")

    write_partition(day(1))
    query = monitors.track_quality_metrics(
        dataset.stream("raw_events"), metrics, run, NOW
    )
    try:
        query.processAllAvailable()
        write_partition(day(2))
        # Wait twice: the first call may return based on a file listing taken just before the partition was written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(metrics.read()) == to_multiset(
        monitors.quality_metrics(raw_df.filter(F.col("batch_date") <= day(2)), NOW)
    )


def count_rows_written_per_increment(
    feeder, source_name, start_query, table_path, *micro_batches
):
    """Process each list of rows as a micro-batch and return, per batch, the row count of the table's new files."""
    row_counts = []
    input_dir = Path(feeder.data.path(source_name))
    input_dir.mkdir(parents=True)
    for batch_id, rows in enumerate(micro_batches):
        existing_files = get_parquet_mtimes(table_path)
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[source_name], rows),
            input_dir / f"{batch_id}.parquet",
        )
        start_query(
            feeder.data.stream(source_name), StreamRun(feeder.progress)
        ).awaitTermination()
        row_counts.append(
            sum(
                pq.read_metadata(table_path / file).num_rows
                for file in get_parquet_mtimes(table_path).keys() - existing_files
            )
        )
    return row_counts


# Three micro-batches: ten days of 100 events each, a correction to one event's date, then a stale record and a duplicate.
EVENT_INCREMENTS = [
    [(f"e{i}", utc_timestamp(1 + i % 10), day(20)) for i in range(1000)],
    [("e0", utc_timestamp(2), day(21))],
    [("e0", utc_timestamp(5), day(19)), ("e1", utc_timestamp(2), day(20))],
]


def test_ingest_rewrites_only_changed_partitions(spark, arrivals, tmp_path):
    curated = event_table(spark, f"{tmp_path}/table")
    micro_batches = [
        [
            (0, batch_date, "a", json.dumps(event(key, str(time))))
            for key, time, batch_date in rows
        ]
        for rows in EVENT_INCREMENTS
    ]

    def start_query(stream_df, run):
        return ingest.ingest_event_lines(
            stream_df, curated, f"{tmp_path}/routed", run, NOW
        )

    assert count_rows_written_per_increment(
        arrivals, "event_lines", start_query, tmp_path / "table", *micro_batches
    ) == [1000, 200, 0]


def test_daily_counts_rewrite_only_changed_partitions(spark, arrivals, tmp_path):
    events = event_table(spark, f"{tmp_path}/table")
    counts = VersionedTable(spark, f"{tmp_path}/counts")
    micro_batches = [
        [(key, "C1", "click", time, batch_date, NOW) for key, time, batch_date in rows]
        for rows in EVENT_INCREMENTS
    ]

    def start_query(stream_df, run):
        return monitors.track_daily_counts(stream_df, events, counts, run)

    assert count_rows_written_per_increment(
        arrivals, "staging_events", start_query, tmp_path / "table", *micro_batches
    ) == [1000, 200, 0]
    assert to_multiset(counts.read().select("event_count")) == Counter(
        {(99,): 1, (101,): 1, (100,): 8}
    )


def test_small_or_stale_customer_micro_batch_does_not_rewrite_table(
    spark, arrivals, tmp_path
):
    table = ingest.latest_customers_table(spark, f"{tmp_path}/table")

    def make_versions(count, name, updated_at):
        return [
            (i, f"C{i}", name, None, None, updated_at, day(20)) for i in range(count)
        ]

    def start_query(stream_df, run):
        return ingest.track_latest_customers(stream_df, table, run)

    micro_batches = (
        make_versions(1000, "first", utc_timestamp(5)),
        make_versions(30, "newer", utc_timestamp(6)),
        make_versions(10, "stale", utc_timestamp(4)),
    )
    assert count_rows_written_per_increment(
        arrivals, "raw_customers", start_query, tmp_path / "table", *micro_batches
    ) == [1000, 30, 10]
    assert to_multiset(table.read().select("name")) == Counter(
        {("first",): 970, ("newer",): 30}
    )


def test_state_table_bounds_directory_count_and_prunes_only_on_full_compaction(
    spark, tmp_path
):
    state_table = monitors.orphan_state_table(spark, str(tmp_path))
    pruned_versions = []
    schema = "customer_id string, batch_date date, orphan_rows long, first_staged date"

    def record_prune_call(state_df):
        pruned_versions.append(state_table.table.version().number)
        return state_df

    for num_customers in (200, 1, 1, 1, 1, 1, 150):
        updates_df = make_df(
            spark, schema, *[(f"C{i}", day(1), 1, None) for i in range(num_customers)]
        )
        assert (
            len(
                state_table.table.publish(
                    state_table.prepare(updates_df, record_prune_call)
                ).folders
            )
            <= 3
        )
    assert pruned_versions == [0, 6]
    assert to_multiset(state_table.read().select("orphan_rows")) == Counter(
        {(7,): 1, (2,): 149, (1,): 50}
    )
