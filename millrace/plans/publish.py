"""Atomically merge a batch into a versioned table."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.errors import ColumnTypeError
from millrace.functions.columns import first_match, total
from millrace.functions.times import utc_day
from millrace.operators.frames import union_all
from millrace.operators.merge import (
    ACTION_COL,
    BEFORE_COL,
    UNTOUCHED,
    is_change,
    merge_rows,
    replace_rows,
)
from millrace.session import cached
from millrace.sources.versioned import (
    WHOLE_TABLE,
    PartitionLayout,
    Version,
    VersionedTable,
    day_partition_label,
)

# Date of the batch that last wrote a curated row.
SOURCE_DATE = "source_date"

# Version metadata key where a merge with change detection stores ``PartitionMergeStats`` for each changed partition.
_MERGE_STATS_KEY = "tallies"

# Maximum number of keys to probe in the data files' Bloom filters. Many more would match most files anyway.
_MAX_PROBED_KEYS = 500


class PartitionMergeStats(NamedTuple):
    """Per-partition counts of rows that a merge inserted, updated in place, or moved between partitions."""

    label: str
    inserted: int
    altered: int
    moved_in: int
    moved_out: int


@dataclass(frozen=True)
class Merge:
    """Upsert a source into a versioned table; see ``operators.merge.merge_rows`` for the row-level rules.

    Source keys must be unique and non-null. An unpartitioned table is rewritten with a single join. In a partitioned
    table, only partitions that contain or receive a source key are rewritten. ``compared`` enables change detection:
    source rows that are stale or unchanged in those columns are dropped first, so a no-op merge writes no data.
    ``trace`` instead records the action taken on each key, for ``read_with_merge_actions``.
    """

    key: str
    newer_by: Sequence[str] = ()
    compared: Sequence[str] = ()
    trace: bool = False
    wins_ties: bool = False

    def apply(
        self,
        table: VersionedTable,
        source: DataFrame,
        load_kind: str = "",
        days: Iterable[date] = (),
    ) -> Version:
        """Merge and publish, recording the batch ``days`` as published for ``load_kind`` in the same commit."""
        draft = self.prepare(table, source)
        return table.publish(
            with_published_days(draft, load_kind, days) if load_kind else draft
        )

    def prepare(
        self,
        table: VersionedTable,
        source: DataFrame,
        within: Collection[str] | None = None,
    ) -> Version:
        """Write the merge result as an unpublished draft version. The table need not exist yet.

        To skip the partition lookup, pass every partition that contains or will receive a source key as ``within``.
        """
        base = table.version()
        _require_same_types(source, base)
        detect_changes = self.compared and not self.trace
        if not base.partitioned and not detect_changes:
            return table.write(
                self._merged(_read_partitions(table, base, None, source), source), base
            )
        with cached(source):
            if not base.partitioned:
                within = None
            elif within is None:
                within = self._partitions_reached(table.read(base), source, base.layout)
            target = _read_partitions(table, base, within, source)
            if detect_changes:
                return self._write_changes(table, base, target, source)
            return table.write(self._merged(target, source), base, replacing=within)

    def _write_changes(
        self, table: VersionedTable, base: Version, target: DataFrame, source: DataFrame
    ) -> Version:
        merged = merge_rows(
            target,
            source,
            self.key,
            self.newer_by,
            self.wins_ties,
            keep_untouched=False,
        )
        with cached(merged.filter(is_change(self.compared))) as changes:
            merge_stats = _compute_merge_stats(changes, base.layout)
            if base.number and not merge_stats:
                return base.successor().noting(**{_MERGE_STATS_KEY: merge_stats})
            changed_partitions = (
                [stats.label for stats in merge_stats] if base.partitioned else None
            )
            updated = replace_rows(
                _read_partitions(table, base, changed_partitions, source),
                changes.drop(ACTION_COL, BEFORE_COL),
                self.key,
            )
            return table.write(updated, base, replacing=changed_partitions).noting(
                **{_MERGE_STATS_KEY: merge_stats}
            )

    def _merged(self, target: DataFrame, source: DataFrame) -> DataFrame:
        if (
            not self.trace
            and not self.newer_by
            and set(target.columns) <= set(source.columns)
        ):
            return replace_rows(target, source, self.key)
        merged = merge_rows(
            target, source, self.key, self.newer_by, self.wins_ties
        ).drop(BEFORE_COL)
        return merged if self.trace else merged.drop(ACTION_COL)

    def _partitions_reached(
        self, target: DataFrame, source: DataFrame, layout: PartitionLayout
    ) -> list[str]:
        """Return the partitions that will receive source rows or currently contain their keys.

        An update can move a row from any partition. Small key sets are pushed down as a filter, so Bloom filters can
        skip most files. For large sets, the key column is scanned and joined on its hash; a hash collision only adds
        an extra partition to scan.
        """
        keys = [row[0] for row in source.select(self.key).take(_MAX_PROBED_KEYS + 1)]
        if len(keys) <= _MAX_PROBED_KEYS:
            matched_partitions = target.filter(F.col(self.key).isin(keys)).select(
                layout.column
            )
        else:
            key_hash = F.xxhash64(self.key).alias("_key_hash")
            matched_partitions = target.select(key_hash, layout.column).join(
                source.select(key_hash), "_key_hash", "left_semi"
            )
        aligned_source = union_all([source, target.limit(0)])
        return _collect_partition_labels(
            union_all([layout.add_to(aligned_source), matched_partitions]), layout
        )


def _read_partitions(
    table: VersionedTable,
    base: Version,
    labels: Collection[str] | None,
    template: DataFrame,
) -> DataFrame:
    """Read the given partitions, or all if ``labels`` is None. A new table is empty with the schema of ``template``."""
    if not base.number:
        return template.limit(0)
    excluded_partitions = () if labels is None else base.folders.keys() - set(labels)
    return table.read(base.successor(without=excluded_partitions)).select(
        *base.schema.names
    )


def _require_same_types(source: DataFrame, base: Version) -> None:
    """Raise ``ColumnTypeError`` if source column types differ from the table's.

    A join would cast the columns implicitly, and the retained files would no longer match the table's schema.
    """
    target_types = {field.name: field.dataType.simpleString() for field in base.schema}
    if mismatched := [
        name
        for name, data_type in source.dtypes
        if target_types.get(name, data_type) != data_type
    ]:
        raise ColumnTypeError(mismatched)


def _compute_merge_stats(
    changes: DataFrame, layout: PartitionLayout | None
) -> list[PartitionMergeStats]:
    """Count the changed rows from ``merge_rows`` by their partitions before and after the merge."""
    before = F.col(BEFORE_COL)
    origin = F.lit(WHOLE_TABLE)
    destination = F.lit(WHOLE_TABLE)
    if layout:
        origin, destination = (
            day_partition_label(utc_day(ts))
            for ts in (before[layout.source], F.col(layout.source))
        )
    change_type = first_match(
        {"inserted": before.isNull(), "altered": origin == destination},
        default="moved_in",
    )
    moved_from = F.when(change_type == "moved_in", origin)
    deltas = changes.select(
        F.stack(
            F.lit(2), destination, change_type, moved_from, F.lit("moved_out")
        ).alias("label", "kind")
    )
    counts = (
        deltas.dropna()
        .groupBy("label")
        .agg(
            *(
                F.count_if(F.col("kind") == kind)
                for kind in PartitionMergeStats._fields[1:]
            )
        )
    )
    return sorted(PartitionMergeStats(*row) for row in counts.collect())


def get_merge_stats(version: Version) -> list[PartitionMergeStats]:
    """Return a version's per-partition merge stats. It must have been written by a merge with change detection."""
    return [PartitionMergeStats(*stats) for stats in version.notes[_MERGE_STATS_KEY]]


def _collect_partition_labels(df: DataFrame, layout: PartitionLayout) -> list[str]:
    """Collect the distinct partition labels to the driver. The result is bounded by the number of days, not rows."""
    return [
        row[0]
        for row in df.select(layout.column).distinct().select(layout.label()).collect()
    ]


def read_with_source_date(table: VersionedTable) -> DataFrame:
    """Read the table with a ``source_date`` column, which is null for rows never written by a dated batch."""
    df = table.read()
    return (
        df
        if SOURCE_DATE in df.columns
        else df.withColumn(SOURCE_DATE, F.lit(None).cast("date"))
    )


def read_with_merge_actions(table: VersionedTable, version: Version) -> DataFrame:
    """Read a version written with ``trace`` enabled, including the ``action`` that the merge took on each row."""
    action = F.when(
        _in_rewritten_partition(table.version(version.number - 1), version),
        F.col(ACTION_COL),
    )
    return (
        table.read(version, [ACTION_COL])
        .withColumn("action", F.coalesce(action, F.lit(UNTOUCHED)))
        .drop(ACTION_COL)
    )


def get_published_days(version: Version, load_kind: str) -> set[date]:
    """Return the batch dates published by ``load_kind``. Loads that write different columns are tracked separately."""
    return set(map(date.fromisoformat, version.notes.get(f"{load_kind}_days", ())))


def with_published_days(
    draft: Version, load_kind: str, days: Iterable[date]
) -> Version:
    """Return the draft with ``days`` added to the published batch dates for ``load_kind``."""
    return draft.noting(
        **{
            f"{load_kind}_days": sorted(
                map(str, get_published_days(draft, load_kind).union(days))
            )
        }
    )


def partition_changes(table: VersionedTable, version: Version) -> DataFrame:
    """Summarize a merge per partition: rows before and after, keys added, removed and updated, and rewrite status.

    The merge must have used change detection, which records the stats. Row counts come from the Parquet footers.
    """
    date_column = version.layout.column
    merge_stats = [stats._asdict() for stats in get_merge_stats(version)]
    stats_schema = pa.schema(
        dict.fromkeys(PartitionMergeStats._fields, pa.int64()) | {"label": pa.string()}
    )
    changes = table.spark.createDataFrame(
        pa.Table.from_pylist(merge_stats, stats_schema)
    )
    counts = [
        table.read(version).groupBy(date_column).count(),
        changes.withColumn(date_column, F.col("label").try_cast("date")),
    ]
    row_count = total("count")
    added = total("inserted") + total("moved_in")
    removed = total("moved_out")
    report = (
        union_all(counts)
        .groupBy(date_column)
        .agg(row_count - added + removed, row_count, added, removed, total("altered"))
    )
    report = report.toDF(
        date_column, "rows_before", "rows_after", "added", "removed", "altered"
    )
    return report.withColumn(
        "rewritten", _in_rewritten_partition(table.version(version.number - 1), version)
    )


def _in_rewritten_partition(before: Version, after: Version) -> Column:
    """Return a predicate matching rows in partitions whose files differ between the two versions."""
    if before.partitioned and after.partitioned:
        return after.layout.label().isin(after.changed_since(before))
    return F.lit(before.folders != after.folders)
