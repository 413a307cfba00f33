"""Run a stream in micro-batches and apply each one to a table exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.session import session_settings, shuffle_partitions
from millrace.sources.versioned import Version, VersionedTable

# RocksDB keeps state on local disk instead of the heap, and only its changelog is written to the checkpoint.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark disables adaptive query execution (AQE) for stateful queries. The micro-batch handler is a regular batch job,
# which needs AQE to handle join skew and to write a few large files instead of one per task and partition.
_MICRO_BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}

_MICRO_BATCH_BYTES_PER_TASK = 256 * 2**20


def micro_batch_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return file source options that split a backlog into micro-batches sized for the shuffle partition count."""
    return {
        "maxBytesPerTrigger": _MICRO_BATCH_BYTES_PER_TASK * shuffle_partitions(spark)
    }


@dataclass(frozen=True)
class Increment:
    """A micro-batch. Spark replays it with the same ``number`` and rows if the query stops before it completes."""

    rows: DataFrame
    number: int
    query_id: str

    def apply_once(
        self, table: VersionedTable, prepare: Callable[["Increment"], Version]
    ) -> Version:
        """Publish the version written by ``prepare``, unless the table metadata shows this batch is already applied."""
        last_batch_key = f"last_increment_of_{self.query_id}"
        current_version = table.version()
        if current_version.notes.get(last_batch_key, -1) >= self.number:
            return current_version
        return table.publish(prepare(self).noting(**{last_batch_key: self.number}))


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger for a streaming query.

    By default it processes the available data and stops. With ``every``, such as ``"5 minutes"``, it keeps running.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[Increment], object],
        mode: str = "append",
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``batch_handler``.

        State uses ``state_partitions`` partitions, by default the session's shuffle partition count on the first run.
        """
        spark = stream_df.sparkSession

        def on_batch(df: DataFrame, batch_id: int) -> None:
            with session_settings(df.sparkSession, _MICRO_BATCH_SETTINGS):
                batch_handler(
                    Increment(
                        df,
                        batch_id,
                        spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    )
                )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        settings = {
            name: value
            for name, value in _STATE_STORE_DEFAULTS.items()
            if spark.conf.get(name, None) is None
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with session_settings(spark, settings):
            return writer.foreachBatch(on_batch).trigger(**trigger).start()
