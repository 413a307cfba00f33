"""Exact profiling metrics for volume, completeness and skew."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from millrace.functions.columns import total

# Compare dates and timestamps as numbers: formatting is slow, and two instants can format identically when DST ends.
_NUMERIC_CONVERTERS = {"timestamp": F.unix_micros, "date": F.unix_date}


class RowCounter:
    """Counts rows at a point in a query plan by observing an existing action, avoiding an extra scan.

    Intended for logging: a stage that is recomputed after executor loss may double-count rows.
    """

    def __init__(self) -> None:
        self._observation = Observation()
        self._watched: DataFrame | None = None

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a row count observation attached."""
        self._watched = df
        return df.observe(self._observation, F.count("*").alias("rows"))

    @cached_property
    def rows(self) -> int:
        """The row count, available once an action has run on the observed DataFrame.

        Spark discards the metrics of a stage that outputs no rows. Only then does this fall back to ``count()``.
        """
        metrics = self._observation._jo.getRow()
        return metrics.getLong(0) if metrics.length() else self._watched.count()


def counts_with_total(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``count`` with the overall ``total``.

    The total is summed from the counts, so Spark reuses their shuffle and ``df`` is computed once without a cache.
    """
    counts_df = df.groupBy(*keys).count()
    return counts_df.withColumn("total", counts_df.select(F.sum("count")).scalar())


def key_skew(df: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent keys with their share and cumulative share of rows. Null counts as a key."""
    sort_order = [F.desc("count"), F.asc_nulls_first(key)]
    rank_window = Window.orderBy(*sort_order)
    top_keys_df = df.groupBy(key).count().orderBy(*sort_order).limit(top_n)
    return top_keys_df.withColumn("total", df.select(F.count("*")).scalar()).select(
        F.row_number().over(rank_window).alias("key_rank"),
        key,
        "count",
        (F.col("count") / F.col("total")).alias("share"),
        (F.sum("count").over(rank_window) / F.col("total")).alias("cumulative_share"),
    )


def estimate_shuffle_skew(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Compute each task's load for a shuffle on ``key``, without shuffling the rows themselves.

    ``load_ratio`` is a task's row count divided by the mean. If its ``top_key`` accounts for most of its rows, more
    partitions will not help and the key has to be salted. Empty tasks are omitted.
    """
    top_entry = F.max(F.struct("count", key))
    return (
        counts_with_total(df, [key])
        .groupBy(F.pmod(F.hash(key), F.lit(num_partitions)).alias("task"))
        .agg(
            F.count("*").alias("key_count"),
            F.sum("count").alias("row_count"),
            (num_partitions * F.sum("count") / F.max("total")).alias("load_ratio"),
            top_entry[key].alias("top_key"),
            top_entry["count"].alias("top_key_rows"),
        )
    )


def profile_table(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows, nulls, blanks, distinct values and duplicates of ``columns``, per ``by`` group, in one scan."""
    row_count = F.col("row_count")
    null_count = F.col("null_count")
    distinct_count = F.col("distinct_count")
    return (
        _value_counts(df, {name: F.col(name) for name in columns}, "column_name", by)
        .groupBy(*by, "column_name")
        .agg(
            total("count").alias("row_count"),
            total("count", F.col("value").isNull()).alias("null_count"),
            total("count", F.trim("value") == "").alias("blank_count"),
            F.count("value").alias("distinct_count"),
        )
        .select(
            *by,
            "column_name",
            row_count,
            null_count,
            (100 * null_count / row_count).alias("null_percent"),
            "blank_count",
            distinct_count,
            (row_count - null_count - distinct_count).alias("duplicate_count"),
        )
    )


def key_balance(df: DataFrame, candidates: Mapping[str, Column]) -> DataFrame:
    """Return the group count, the min, median and max group size, and the skew ratio for each candidate key.

    The exact (lower) median is computed from a histogram of group sizes. For n rows, the distinct sizes sum to at most
    n, so the histogram has fewer than sqrt(2n) entries regardless of the number of groups.
    """
    by_size = _value_counts(df, candidates, "candidate").groupBy(
        "candidate", F.col("count").alias("size")
    )
    window = Window.partitionBy("candidate")
    at_or_above_median = 2 * F.sum("groups").over(window.orderBy("size")) >= F.sum(
        "groups"
    ).over(window)
    return (
        by_size.agg(F.count("*").alias("groups"))
        .withColumn("reaches_middle", at_or_above_median)
        .groupBy("candidate")
        .agg(
            F.sum("groups").alias("group_count"),
            F.min("size").alias("smallest_rows"),
            F.min(F.when(F.col("reaches_middle"), F.col("size"))).alias("median_rows"),
            F.max("size").alias("largest_rows"),
            (
                F.max("size")
                / (F.sum(F.col("size") * F.col("groups")) / F.sum("groups"))
            ).alias("skew_ratio"),
        )
    )


def volume_trend(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Compare each day's row count and the share of its most frequent non-null key with the previous calendar day."""
    top_entry = F.min(
        F.when(F.col(key).isNotNull(), F.struct((-F.col("count")).alias("fewer"), key))
    )
    daily_df = (
        df.groupBy(date_col, key)
        .count()
        .groupBy(date_col)
        .agg(
            F.sum("count").alias("row_count"),
            top_entry[key].alias("top_key"),
            F.coalesce(-top_entry["fewer"] / F.sum("count"), F.lit(0.0)).alias(
                "top_share"
            ),
        )
    )
    previous_day_window = Window.orderBy(F.unix_date(date_col)).rangeBetween(-1, -1)
    previous_rows = F.max("row_count").over(previous_day_window)
    return daily_df.select(
        date_col,
        "row_count",
        F.coalesce(previous_rows, F.lit(0)).alias("previous_rows"),
        (F.col("row_count") / previous_rows).alias("volume_ratio"),
        "top_key",
        "top_share",
        F.max("top_share").over(previous_day_window).alias("previous_top_share"),
    )


def _value_counts(
    df: DataFrame, exprs: Mapping[str, Column], label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each ``value`` of several expressions in one scan and shuffle. ``label_col`` names the expression."""
    dtypes = df.select(*exprs.values()).dtypes
    pairs = []
    for (name, expr), (_, data_type) in zip(exprs.items(), dtypes):
        text = (
            _NUMERIC_CONVERTERS[data_type](expr)
            if data_type in _NUMERIC_CONVERTERS
            else expr
        ).cast("string")
        pairs.append(F.struct(F.lit(name).alias(label_col), text.alias("value")))
    return (
        df.select(*by, F.inline(F.array(*pairs)))
        .groupBy(*by, label_col, "value")
        .count()
    )
