"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop file systems, so they support any path Spark can read, with the same credentials.
They handle only file metadata and small control files, never table data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from millrace.session import file_settings


@dataclass(frozen=True)
class Location:
    """A file or directory path, which need not exist yet. ``location / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory does not exist."""
        return sorted(status.getPath().getName() for status in self._statuses(pattern))

    def files_without_data(self, besides: int) -> dict[str, datetime]:
        """Return the modification times of this directory's hidden or empty files, which Spark's readers skip.

        Visible entries are checked for empty files only if they outnumber ``besides``, the count already known.
        """
        skipped, visible = list(self._statuses("[._]*")), self._statuses("[!._]*")
        if len(visible) > besides:
            skipped += [
                status for status in visible if status.isFile() and not status.getLen()
            ]
        return {
            status.getPath().getName(): datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            )
            for status in skipped
        }

    def file_size(self) -> int | None:
        """Return the file size in bytes, or None if the path is a directory or does not exist."""
        file_system, path = self.resolve()
        return (
            file_system.getFileStatus(path).getLen()
            if file_system.isFile(path)
            else None
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports input file paths."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toString()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        file_system, path = self.resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        file_system, path = self.resolve()
        _, temp_path = (
            Location(self.spark, path.getParent().toString())
            / f".pending-{uuid4().hex}"
        ).resolve()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.exists(path) and file_system.rename(temp_path, path):
            return
        file_system.delete(temp_path, False)
        raise (
            FileExistsError(self.path)
            if file_system.exists(path)
            else OSError(f"Could not create {self.path}")
        )

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(_hadoop_conf(self.spark)), path

    def _statuses(self, pattern: str) -> Sequence[JavaObject]:
        file_system, path = self.resolve()
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return (
            file_system.listStatus(path, glob_filter)
            if file_system.exists(path)
            else ()
        )


@lru_cache(maxsize=8)
def _hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration, cached per session. Hadoop caches file systems opened with it just as long."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def file_metadata(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list ``path, modificationTime, length`` for the files Spark would read, without opening them."""
    with file_settings(spark):
        return spark.read.load(
            list(paths), "binaryFile", recursiveFileLookup=True
        ).drop("content")


def require_source_outside_output(
    spark: SparkSession, source: str, output: str
) -> None:
    """Raise ``ValueError`` if ``output`` equals or contains ``source``, as overwriting it would destroy the input."""
    source_path, output_path = (
        Location(spark, path).absolute().rstrip("/") + "/" for path in (source, output)
    )
    if source_path.startswith(output_path):
        raise ValueError(f"The output {output} would replace the input {source}")
