"""Sketch-based estimates with known error bounds, for monitoring where shuffling every key is too expensive."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.cleaning import drop_null_rows
from millrace.operators.frames import union_all

# 2**14 registers: 8 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14

# The frequent-items sketch's count error is at most this factor * row count / number of tracked items.
_FREQUENT_ITEMS_ERROR = 3.5

# Sketches are merged in this many groups first, so that no task has to merge one from every input split.
_MERGE_GROUPS = 64

# Each key sets six bits of its 64-bit Bloom filter block. Four keys per block gives about 0.4% false positives.
_BITS_PER_KEY = 6
_KEYS_PER_BLOCK = 4


def approx_cumulative_distinct(
    df: DataFrame, columns: Mapping[str, str], date_col: str
) -> DataFrame:
    """Return each day's exact ``row_count`` and approximate daily and cumulative counts of distinct non-null values.

    ``columns`` maps each output name to its source column. The cumulative estimate, ``<name>_to_date``, merges the
    daily HyperLogLog sketches, so the input is scanned once.
    """
    # Hash values first, because the sketch would skip empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(source).isNotNull(), F.xxhash64(source)), _HLL_PRECISION
        ).alias(name)
        for name, source in columns.items()
    ]
    running_window = Window.orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    daily_df = df.groupBy(date_col).agg(F.count("*").alias("row_count"), *sketches)
    return daily_df.select(
        date_col,
        "row_count",
        *[F.hll_sketch_estimate(name).alias(name) for name in columns],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(running_window)).alias(
                f"{name}_to_date"
            )
            for name in columns
        ],
    )


def approx_frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return every key with at least ``min_share`` of the rows, and none with less than half that. Ignores null keys.

    The error in ``estimated_rows`` is less than ``min_share * total_rows / 4``, regardless of row order.
    """
    error = min_share / 8
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    non_null_df = drop_null_rows(df, [key])
    top_k_df = (
        non_null_df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.call_function(
                "approx_top_k",
                F.col(key),
                F.lit(max_items_tracked),
                F.lit(max_items_tracked),
            ).alias("top")
        )
    )
    return (
        top_k_df.select(F.inline("top"))
        .groupBy(F.col("item").alias(key))
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", non_null_df.select(F.count("*")).scalar())
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def approx_quantiles_by_group(
    df: DataFrame, value_col: str, by: str, percents: tuple[int, ...], rank_error: float
) -> DataFrame:
    """Return the exact ``count`` and ``max_<value_col>`` and each approximate ``p<percent>_<value_col>`` per group.

    Nulls are ignored. Each estimate is an input value whose rank is off by at most ``rank_error`` times the row count.
    """
    fractions = [percent / 100 for percent in percents]
    estimates = F.percentile_approx(
        value_col, fractions, accuracy=math.ceil(1 / rank_error)
    )
    return (
        drop_null_rows(df, [value_col])
        .groupBy(by)
        .agg(
            F.count("*").alias("count"),
            *[
                estimates[index].alias(f"p{percent}_{value_col}")
                for index, percent in enumerate(percents)
            ],
            F.max(value_col).alias(f"max_{value_col}"),
        )
    )


def check_key_membership(
    probe_df: DataFrame, reference_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Return each non-null key of ``probe_df`` with its ``first_day`` and a ``maybe_known`` flag.

    If the flag is false, the key is definitely absent from ``reference_df``. The reference keys form a blocked Bloom
    filter (Putze, Sanders and Singler, 2007) that stays distributed. One aggregation by block merges their bit masks
    and collects the few probe keys in that block, so there is one shuffle, no join, and no reference key is shuffled.
    """
    num_blocks = max(reference_df.count(), probe_df.count()) // _KEYS_PER_BLOCK + 1
    block_id = F.pmod(F.xxhash64(F.xxhash64(key)), F.lit(num_blocks)).alias("_block")
    entry_dfs = [
        reference_df.select(block_id, _bloom_bit_mask(F.col(key)).alias("_bits")),
        drop_null_rows(probe_df, [key]).select(
            block_id, F.struct(key, date_col).alias("_sent")
        ),
    ]
    by_block = union_all(entry_dfs).groupBy("_block")
    blocks_df = by_block.agg(
        F.bit_or("_bits").alias("_set"), F.collect_set("_sent").alias("_sent")
    )
    keys_df = (
        blocks_df.select("_block", "_set", F.inline("_sent"))
        .groupBy("_block", "_set", key)
        .agg(F.min(date_col).alias(date_col))
    )
    mask = _bloom_bit_mask(F.col(key))
    return keys_df.select(
        key, date_col, F.col("_set").bitwiseAND(mask).eqNullSafe(mask)
    ).toDF(key, "first_day", "maybe_known")


def _bloom_bit_mask(key: Column) -> Column:
    """Return a key's bit mask within its Bloom filter block. Each bit position comes from six bits of its hash."""
    positions = (
        F.shiftrightunsigned(F.xxhash64(key), 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
