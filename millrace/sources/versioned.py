"""Versioned Parquet tables with atomic commits.

Jobs never overwrite files that readers use. They write new directories under ``data/`` and then publish a manifest
under ``versions/`` that maps each partition to its directory. The table is unchanged until the manifest appears, even
if the job fails. Unchanged partitions keep their directories, so an update rewrites only the affected partitions.

A table supports one writer at a time. This module never deletes data; see ``unused_folders``.
"""

import json
import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from millrace.errors import PublishConflictError
from millrace.functions.times import utc_day
from millrace.operators.frames import union_all
from millrace.sources.parquet import (
    NULL_PARTITION,
    bloom_filter_options,
    read_parquet,
    read_text_partitioned,
    write_parquet,
)
from millrace.sources.storage import Location

logger = logging.getLogger(__name__)

# The partition label for the single directory of an unpartitioned table.
WHOLE_TABLE = "*"

_WRITE_ID = "write_id"


def day_partition_label(partition_date: Column) -> Column:
    """Format a date as it appears in its partition directory name."""
    return F.coalesce(partition_date.cast("string"), F.lit(NULL_PARTITION))


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by ``column``, the UTC date of ``source``. ``key`` is an optional sort and Bloom filter column."""

    column: str
    source: str
    key: str | None = None

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df``."""
        return df.withColumn(self.column, utc_day(F.col(self.source)))

    def label(self) -> Column:
        """Return each row's partition value as it appears in the directory name."""
        return day_partition_label(F.col(self.column))


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``notes`` holds job metadata that must be committed atomically with it."""

    number: int
    schema: StructType
    layout: PartitionLayout | None
    folders: Mapping[str, str]
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def partitioned(self) -> bool:
        """Whether the table exists and is partitioned by its layout. Adopted files may not be until the first write."""
        return (
            self.number > 0
            and self.layout is not None
            and WHOLE_TABLE not in self.folders
        )

    def successor(self, without: Collection[str] = ()) -> "Version":
        """Return the next version, with the same files except for the partitions listed in ``without``."""
        retained_folders = {
            label: folder
            for label, folder in self.folders.items()
            if label not in without
        }
        return replace(self, number=self.number + 1, folders=retained_folders)

    def noting(self, **notes: Any) -> "Version":
        """Return a copy of this version with the given metadata entries added or replaced."""
        return replace(self, notes={**self.notes, **notes})

    def changed_since(self, other: "Version") -> list[str]:
        """Return the labels of the partitions whose files differ between the two versions."""
        labels = self.folders.keys() | other.folders.keys()
        return sorted(
            label
            for label in labels
            if self.folders.get(label) != other.folders.get(label)
        )


class VersionedTable:
    """A versioned table stored under ``root``. ``layout`` applies only on creation; an existing table keeps its own."""

    def __init__(
        self, spark: SparkSession, root: str, layout: PartitionLayout | None = None
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._before_creation = Version(0, StructType(), layout, {})
        self._latest_seen = 0

    def exists(self) -> bool:
        """Return whether a version has been published. False for plain Parquet or a missing path."""
        return self.root.file_size() is None and self._latest_number() > 0

    def version_numbers(self) -> list[int]:
        """Return all published version numbers, oldest first."""
        names = (self.root / "versions").names()
        return [
            int(name.removesuffix(".json"))
            for name in names
            if not name.startswith(".")
        ]

    def version(self, number: int | None = None) -> Version:
        """Load a published version, by default the latest. Version 0 represents the table before its creation."""
        number = self._latest_number() if number is None else number
        if number == 0:
            return self._before_creation
        manifest = json.loads(self._version_file(number).read_text())
        layout = manifest["layout"] and PartitionLayout(
            *map(manifest["layout"].get, ("column", "source", "key"))
        )
        return Version(
            number,
            StructType.fromJson(manifest["schema"]),
            layout,
            manifest["folders"],
            manifest["notes"],
        )

    def read(
        self, version: Version | None = None, annotation_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Read a version, by default the latest, with the partition column last.

        The DataFrame is pinned to that version and unaffected by later commits. See ``write`` for annotation columns.
        """
        version = version or self.version()
        if version.number == 0:
            raise FileNotFoundError(f"No table has been published at {self.root.path}")
        fields = [
            *version.schema,
            *(StructField(name, StringType()) for name in annotation_cols),
        ]
        if version.partitioned:
            return union_all(
                scan.drop(_WRITE_ID) for scan in self._scans(version, fields)
            )
        df = read_parquet(self.spark, self.paths(version), StructType(fields))
        return version.layout.add_to(df) if version.layout else df

    def read_located(self, version: Version) -> DataFrame:
        """Read a partitioned version, adding each row's file path (``_file``) and index in that file (``_row``)."""
        location_cols = {
            "_file": F.col("_metadata.file_path"),
            "_row": F.col("_metadata.row_index"),
        }
        return union_all(
            df.withColumns(location_cols).drop(_WRITE_ID)
            for df in self._scans(version, version.schema)
        )

    def paths(self, version: Version) -> list[str]:
        """Return the data directories of a version."""
        return [self._path_of(folder) for folder in version.folders.values()]

    def write(
        self,
        rows: DataFrame,
        base: Version | None = None,
        replacing: Collection[str] | None = None,
        rows_per_file: int | None = None,
    ) -> Version:
        """Write a new version on top of ``base``, by default the latest, without publishing it.

        ``rows`` replaces the whole table, or only the partitions listed in ``replacing``; a replaced partition that
        gets no rows is dropped. String columns prefixed with an underscore are annotations: they are stored in the
        files but excluded from the table schema. Setting ``rows_per_file`` caps the records per file and skips the
        rebalance that otherwise produces reasonably sized files.
        """
        base = base or self.version()
        folder = f"data/{_WRITE_ID}={uuid4().hex}"
        if base.layout:
            rows = rows.drop(base.layout.column)
            new_folders = self._write_partitions(
                rows, folder, base.layout, rows_per_file
            )
        else:
            write_parquet(rows, (self.root / folder).path)
            new_folders = {
                WHOLE_TABLE if replacing is None else str(base.number + 1): folder
            }
        draft = base.successor(without=base.folders if replacing is None else replacing)
        if draft.folders.keys() & {WHOLE_TABLE, *new_folders}:
            raise ValueError(
                "Rows were written to a partition that is not being replaced"
            )
        schema = StructType(
            [column for column in rows.schema if not column.name.startswith("_")]
        )
        return replace(draft, schema=schema, folders={**draft.folders, **new_folders})

    def publish(self, draft: Version) -> Version:
        """Commit a draft version, making it visible to readers. Fails if its base version is no longer the latest."""
        manifest = {
            "schema": draft.schema.jsonValue(),
            "layout": draft.layout and asdict(draft.layout),
            "folders": dict(sorted(draft.folders.items())),
            "notes": draft.notes,
        }
        try:
            self._version_file(draft.number).create(json.dumps(manifest, indent=1))
        except FileExistsError as error:
            raise PublishConflictError(
                f"{self.root.path} already has a version {draft.number}"
            ) from error
        logger.info("Published version %d of %s", draft.number, self.root.path)
        return draft

    def overwrite(self, rows: DataFrame) -> Version:
        """Create the table or replace all its rows."""
        return self.publish(self.write(rows))

    def adopt(self, path: str, schema: StructType | None = None) -> Version:
        """Create the table from existing Parquet files without copying them. The files are never modified.

        If they are already partitioned by the layout's column, the table reuses those partitions.
        """
        source = Location(self.spark, Location(self.spark, path).absolute())
        layout = self._before_creation.layout
        df = read_parquet(self.spark, path, schema)
        partitions = source.names(f"{layout.column}=*") if layout else []
        folders = {name.partition("=")[2]: (source / name).path for name in partitions}
        if partitions != source.names("[!._]*"):
            folders = {WHOLE_TABLE: source.path}
        data_schema = (df.drop(layout.column) if layout else df).schema
        return self.publish(
            replace(
                self._before_creation.successor(), schema=data_schema, folders=folders
            )
        )

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List data directories unreferenced by the latest ``keep_versions`` versions, for lifecycle rules to remove.

        The result includes the directories of in-progress writes, so call this only while no job is running.
        """
        if keep_versions < 1:
            raise ValueError("The latest version must be kept")
        retained_versions = [
            self.version(number) for number in self.version_numbers()[-keep_versions:]
        ]
        referenced_folders = {
            folder
            for version in retained_versions
            for folder in version.folders.values()
        }
        layout = self.version().layout
        folders = [f"data/{name}" for name in (self.root / "data").names()]
        if layout:
            folders = [
                subdir
                for folder in folders
                for subdir in self._partition_folders(folder, layout).values()
            ]
        return [
            self._path_of(folder)
            for folder in folders
            if folder not in referenced_folders
        ]

    def _latest_number(self) -> int:
        """Return the latest version number. Manifests are listed only once, so long-running streams don't slow down."""
        self._latest_seen = self._latest_seen or max(self.version_numbers(), default=0)
        while self._version_file(self._latest_seen + 1).exists():
            self._latest_seen += 1
        return self._latest_seen

    def _scans(
        self, version: Version, fields: Iterable[StructField]
    ) -> list[DataFrame]:
        """Return separate scans for the partitions the table wrote and any external partitions it adopted."""
        managed_paths = [
            self._path_of(folder)
            for folder in version.folders.values()
            if folder.startswith("data/")
        ]
        external_paths = [
            folder
            for folder in version.folders.values()
            if not folder.startswith("data/")
        ]
        date_field = StructField(version.layout.column, DateType())
        data_path = (self.root / "data").path
        managed_schema = StructType(
            [*fields, StructField(_WRITE_ID, StringType()), date_field]
        )
        scans = (
            [
                read_parquet(
                    self.spark, managed_paths, managed_schema, basePath=data_path
                )
            ]
            if managed_paths
            else []
        )
        if external_paths:
            source = external_paths[0].rpartition("/")[0]
            scans.append(
                read_parquet(
                    self.spark,
                    external_paths,
                    StructType([*fields, date_field]),
                    basePath=source,
                )
            )
        return scans or [read_parquet(self.spark, [], managed_schema)]

    def _write_partitions(
        self,
        rows: DataFrame,
        folder: str,
        layout: PartitionLayout,
        rows_per_file: int | None,
    ) -> dict[str, str]:
        rows = (
            layout.add_to(rows)
            if rows_per_file
            else layout.add_to(rows).hint("rebalance", layout.column)
        )
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        if layout.key:
            rows = rows.sortWithinPartitions(layout.column, layout.key)
            options = options | bloom_filter_options(layout.key)
        write_parquet(rows, (self.root / folder).path, [layout.column], **options)
        return self._partition_folders(folder, layout)

    def _partition_folders(
        self, folder: str, layout: PartitionLayout
    ) -> dict[str, str]:
        prefix = f"{layout.column}="
        names = (self.root / folder).names()
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _path_of(self, folder: str) -> str:
        """Resolve a manifest entry to a path. Managed directories are relative to the root, so the table can move."""
        return (self.root / folder).path if folder.startswith("data/") else folder

    def _version_file(self, number: int) -> Location:
        return self.root / "versions" / f"{number:010d}.json"


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the latest version of the table at ``path``, falling back to plain Parquet. Apply ``schema`` if given."""
    table = VersionedTable(spark, path)
    if not table.exists():
        return read_text_partitioned(spark, path, schema)
    return table.read().to(schema) if schema else table.read()
