"""Single-key equi-joins that handle data skew on the large side.

All return exactly the same rows as a regular inner or left join.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import columns_to_struct, total
from millrace.functions.hashing import row_salt
from millrace.operators.skew import compute_salt_buckets

JoinType = Literal["inner", "left"]

MAX_BROADCAST_BYTES = 64 * 2**20


def broadcast_join(
    large_df: DataFrame,
    small_df: DataFrame,
    key: str,
    how: JoinType = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast ``small_df`` to avoid shuffling ``large_df``, or use a salted join if it exceeds ``max_bytes``."""
    estimated_bytes = small_df.agg(
        total(F.octet_length(F.to_json(columns_to_struct(small_df.columns))))
    ).first()[0]
    if estimated_bytes > max_bytes:
        return salted_join(large_df, small_df, key, how)
    return large_df.join(F.broadcast(small_df), key, how)


def salted_join(
    large_df: DataFrame, other_df: DataFrame, key: str, how: JoinType = "inner"
) -> DataFrame:
    """Join two large tables, salting each hot key of ``large_df`` across as many tasks as it needs.

    Detecting hot keys requires a count and a sample of the key column. If ``large_df`` is expensive to compute, detect
    them on its input and call ``join_in_slices`` directly.
    """
    return join_in_slices(
        large_df, other_df, key, compute_salt_buckets(large_df, key), how
    )


def join_in_slices(
    large_df: DataFrame,
    other_df: DataFrame,
    key: str,
    salt_buckets: DataFrame | None,
    how: JoinType = "inner",
) -> DataFrame:
    """Run a salted join using the per-key bucket counts from ``compute_salt_buckets``.

    For each hot key, rows of ``large_df`` are distributed across its salt buckets and rows of ``other_df`` are
    replicated to every bucket. All other keys use a single bucket and are not replicated.
    """
    if salt_buckets is None:
        return large_df.join(other_df, key, how)
    bucket_lookup = F.broadcast(salt_buckets.toDF("_heavy_key", "_slices"))
    num_buckets = F.coalesce(F.col("_slices"), F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            bucket_lookup, F.col(key).eqNullSafe(F.col("_heavy_key")), "left"
        )
        return joined_df.withColumn("_slice", salt).drop("_heavy_key", "_slices")

    assigned_salt = (
        F.when(
            num_buckets > 1, row_salt(columns_to_struct(large_df.columns)) % num_buckets
        )
        .otherwise(0)
        .cast("int")
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return (
        add_salt(large_df, assigned_salt)
        .join(add_salt(other_df, exploded_salts), [key, "_slice"], how)
        .drop("_slice")
    )


def preaggregate_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    aggregates: Sequence[Column],
    how: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the fact table by ``key`` and ``by`` before joining the dimension, to reduce the join input."""
    return fact_df.groupBy(key, *by).agg(*aggregates).join(dim_df, key, how)
