"""Detect skewed (heavy) keys that have too many rows for a single task.

Sampling only affects partitioning. Every row is still processed, and results never depend on the sample.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import shuffle_partitions

# A key is heavy if it would fill over a quarter of a shuffle partition, within these bounds.
_HEAVY_KEYS_PER_PARTITION = 4
_MAX_HEAVY_KEYS = 40_000
_MIN_HEAVY_ROWS = 5_000

# Expected number of sampled rows for a key at the skew threshold. This caps the sample at two million rows.
_SAMPLED_PER_HEAVY_KEY = 50

# A slice is a bucket of a heavy key's rows that goes to one task. Buckets are hash-partitioned, so they must be much
# smaller than a partition to balance the load.
_SAMPLED_PER_SLICE = 10


def compute_salt_buckets(
    df: DataFrame, key: str, rows: int | None = None
) -> DataFrame | None:
    """Return each heavy ``key`` with its number of salt buckets (``slices``), or None if no key is heavy.

    Null is treated as a regular key. Pass ``rows`` if the row count is known, to skip counting. The result is held in
    memory and is safe to broadcast, because it comes from a sample of bounded size.
    """
    sample_df = _sample_for_skew(df.select(key), rows)
    if sample_df is None:
        return None
    heavy_keys_df = (
        sample_df.groupBy(key).count().filter(F.col("count") > _SAMPLED_PER_HEAVY_KEY)
    )
    return _materialize(
        heavy_keys_df.select(
            key, F.ceil(F.col("count") / _SAMPLED_PER_SLICE).cast("int").alias("slices")
        )
    )


def compute_range_boundaries(
    df: DataFrame, key: str, order_col: str
) -> DataFrame | None:
    """Return each heavy ``key`` with ascending ``order_col`` boundaries (``cuts``) that split it into even buckets.

    Returns None if no key is heavy. The size is bounded as in ``compute_salt_buckets``, with one boundary per bucket.
    """
    sample_df = _sample_for_skew(df.select(key, order_col))
    if sample_df is None:
        return None
    key_window = Window.partitionBy(key)
    ranked_df = sample_df.withColumns(
        {
            "_rank": F.row_number().over(key_window.orderBy(order_col)),
            "_sampled": F.count("*").over(key_window),
        }
    )
    boundaries_df = ranked_df.filter(
        (F.col("_sampled") > _SAMPLED_PER_HEAVY_KEY)
        & (F.col("_rank") % _SAMPLED_PER_SLICE == 0)
    )
    return _materialize(
        boundaries_df.groupBy(key).agg(
            F.sort_array(F.collect_set(order_col)).alias("cuts")
        )
    )


def _sample_for_skew(df: DataFrame, rows: int | None = None) -> DataFrame | None:
    """Return a sample large enough to detect heavy keys, or None if there are too few rows for skew to matter."""
    rows = df.count() if rows is None else rows
    num_partitions = shuffle_partitions(df.sparkSession)
    max_heavy_keys = min(
        _HEAVY_KEYS_PER_PARTITION * num_partitions,
        _MAX_HEAVY_KEYS,
        rows // _MIN_HEAVY_ROWS,
    )
    if max_heavy_keys <= 1:
        return None
    # PySpark ignores the seed unless the fraction is also passed as a keyword argument.
    return df.sample(fraction=max_heavy_keys * _SAMPLED_PER_HEAVY_KEY / rows, seed=0)


def _materialize(df: DataFrame) -> DataFrame | None:
    """Materialize a small DataFrame so every plan branch and retry sees the same rows. Return None if it is empty."""
    arrow_table = df.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, df.schema)
        if arrow_table.num_rows
        else None
    )
