"""Working directories on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.parquet import read_parquet, write_parquet
from millrace.sources.storage import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return context.getCheckpointDir()


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique workspace path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/millrace/{label}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and truncate its lineage."""
    context = df.sparkSession.sparkContext
    checkpoint_dir = shared_folder(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


@dataclass(frozen=True)
class ScratchSpace:
    """A directory for temporary tables that are needed only while a job runs."""

    path: str

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back, to truncate its lineage and give the optimizer accurate size statistics."""
        path = f"{self.path}/{uuid4().hex}"
        write_parquet(df, path)
        return read_parquet(df.sparkSession, path, df.schema)


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[ScratchSpace]:
    """Yield a new scratch directory and delete it on exit."""
    scratch_dir = new_workspace(spark, label)
    try:
        yield ScratchSpace(scratch_dir)
    finally:
        file_system, path = Location(spark, scratch_dir).resolve()
        file_system.delete(path, True)
