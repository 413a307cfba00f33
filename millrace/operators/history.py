"""Point-in-time snapshots and change logs reconstructed from a keyed table's batches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import columns_to_struct
from millrace.operators.dedupe import latest_per_key
from millrace.operators.frames import union_all
from millrace.operators.periods import filter_days


def snapshots_as_of(
    versions: DataFrame,
    key: str,
    order_by: Sequence[str],
    batch_col: str,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Return each key's latest version by ``order_by`` among those delivered on or before each as-of date.

    All snapshots come from a single aggregation with one conditional max per date, so the versions are shuffled once.
    """
    value_cols = [name for name in versions.columns if name not in (key, batch_col)]
    version = columns_to_struct(dict.fromkeys([*order_by, *value_cols]))
    latest_versions = [
        F.struct(
            F.lit(as_of).alias("as_of_date"),
            F.max(F.when(F.col(batch_col) <= as_of, version)).alias("version"),
        )
        for as_of in sorted(set(as_of_dates))
    ]
    return (
        filter_days(versions, batch_col, last=max(as_of_dates))
        .groupBy(key)
        .agg(F.array(*latest_versions).alias("winners"))
        .select(key, F.inline("winners"))
        .filter(F.col("version").isNotNull())
        .select("as_of_date", key, *[f"version.{name}" for name in value_cols])
    )


def build_change_log(
    baseline: DataFrame,
    batches: DataFrame,
    key: str,
    batch_col: str,
    order_by: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Return one row per key and batch that inserted it or updated a ``tracked`` column, with old and new values.

    ``baseline`` is the table state before the first batch. Each batch is deduplicated by key before the window is
    applied, so even a hot key contributes at most one row per batch to its window partition.
    """
    state = columns_to_struct(tracked).alias("new")
    states = union_all(
        [
            baseline.select(key, state),
            latest_per_key(batches, [key, batch_col], order_by).select(
                key, batch_col, state
            ),
        ]
    )
    transitions = states.withColumn(
        "old",
        F.lag("new").over(
            Window.partitionBy(key).orderBy(F.asc_nulls_first(batch_col))
        ),
    )
    old, new = F.col("old"), F.col("new")
    return transitions.filter(
        F.col(batch_col).isNotNull() & ~new.eqNullSafe(old)
    ).select(
        key,
        batch_col,
        F.when(old.isNull(), "insert").otherwise("update").alias("change_type"),
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for name in tracked
            for side in ("old", "new")
        ],
    )
