"""Spark session creation, and context managers for temporary configuration and caching."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results, so the library also works with an externally created session.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide a skewed date from the planner.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Loads repeat the same plans for every day and micro-batch; these two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs about a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A Python worker holds several copies of each Arrow batch, which uses much of its memory at the 64 MB default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

_FILE_SETTINGS = {
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Opening a file costs more than writing a few rows, so write even small results with several parallel tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to ``spark-submit`` and ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings to the actions inside the block and restore the previous values on exit.

    A nested block with the same settings is a no-op, so threads can safely share an outer block's settings.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if previous[key] != settings[key]]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])


def file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the library's file I/O settings, which Spark only accepts at the session level."""
    # List directories with one task per core instead of one task per directory.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    return session_settings(spark, _FILE_SETTINGS | listing_conf)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the actions inside the block. Lineage is preserved, so lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    # Let AQE coalesce partitions; otherwise a small result would be cached with the full shuffle partition count.
    with session_settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
