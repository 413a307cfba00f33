"""Merge (upsert) logic implemented as DataFrame joins. ``millrace.plans.publish`` applies it to stored tables."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import any_of, first_match, columns_to_struct, total
from millrace.operators.frames import union_all

ACTION_COL = "_action"
BEFORE_COL = "_before"

INSERTED = "inserted"
UPDATED = "updated"
STALE = "stale"
UNTOUCHED = "untouched"


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    key: str,
    version_cols: Sequence[str] = (),
    update_on_tie: bool = False,
    keep_untouched: bool = True,
) -> DataFrame:
    """Upsert ``source`` into ``target``, adding each row's action (``ACTION_COL``) and prior values (``BEFORE_COL``).

    A matched source row overwrites the columns present in the source, even with null; other columns are preserved.
    With ``version_cols``, the update applies only if the source version is greater (nulls sort lowest), or equal when
    ``update_on_tie`` is set; otherwise the source row is stale. Unmatched source rows are inserted, with null for
    missing columns. Null keys never match. Source-only columns are added to the result.

    The source must have one row per key, which also prevents join skew.
    """
    target = target.unionByName(source.limit(0), allowMissingColumns=True)
    value_cols = [name for name in target.columns if name != key]
    source_cols = [name for name in source.columns if name != key]
    joined_df = target.select(
        key, columns_to_struct(value_cols).alias(BEFORE_COL)
    ).join(
        source.select(key, columns_to_struct(source_cols).alias("_incoming")),
        key,
        "full" if keep_untouched else "right",
    )
    before = F.col(BEFORE_COL)
    incoming = F.col("_incoming")
    compare = operator.ge if update_on_tie else operator.gt
    should_update = (
        compare(
            _select_fields(incoming, version_cols), _select_fields(before, version_cols)
        )
        if version_cols
        else F.lit(True)
    )
    action = first_match(
        {
            UNTOUCHED: incoming.isNull(),
            INSERTED: before.isNull(),
            UPDATED: should_update,
        },
        default=STALE,
    )
    is_upserted = F.col(ACTION_COL).isin(INSERTED, UPDATED)
    merged_values = {name: before[name] for name in value_cols}
    merged_values |= {
        name: F.when(is_upserted, incoming[name]).otherwise(before[name])
        for name in source_cols
    }
    return (
        joined_df.withColumn(ACTION_COL, action)
        .withColumns(merged_values)
        .select(*target.columns, ACTION_COL, BEFORE_COL)
    )


def replace_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert by unconditionally replacing matched target rows. The source must have all of the target's columns.

    Only the source keys are joined. If they are small enough, Spark broadcasts them and the target is not shuffled.
    """
    return union_all(
        [
            target.join(source.select(key), key, "left_anti").select(*target.columns),
            source,
        ]
    )


def is_change(compare_cols: Sequence[str]) -> Column:
    """Return a predicate matching ``merge_rows`` output rows that are new or changed in any of ``compare_cols``."""
    before = F.col(BEFORE_COL)
    return before.isNull() | any_of(
        ~F.col(name).eqNullSafe(before[name]) for name in compare_cols
    )


def preview_merges(
    target: DataFrame, batches: DataFrame, key: str, batch_col: str, time_col: str
) -> DataFrame:
    """Dry-run each batch's merge into the target independently and return the outcome counts per batch.

    Rows with a null key and keys duplicated within a batch cannot be merged, so they are counted separately.
    ``rollbacks`` are updates that move ``time_col`` backwards; ``erasures`` are updates that set a value to null.
    """
    value_cols = [name for name in batches.columns if name not in (key, batch_col)]
    staged_df = batches.groupBy(key, batch_col).agg(
        F.count("*").alias("rows"), F.max(columns_to_struct(value_cols)).alias("new")
    )
    joined_df = staged_df.join(
        target.select(key, columns_to_struct(value_cols).alias("old")), key, "left"
    )
    old = F.col("old")
    new = F.col("new")
    has_key = F.col(key).isNotNull()
    is_unique = has_key & (F.col("rows") == 1)
    is_update = is_unique & (old != new)
    return joined_df.groupBy(batch_col).agg(
        total("rows", ~has_key).alias("null_key_rows"),
        F.count_if(has_key & ~is_unique).alias("ambiguous_ids"),
        F.count_if(is_unique & old.isNull()).alias("inserts"),
        F.count_if(is_unique & (old == new)).alias("unchanged"),
        F.count_if(is_update).alias("updates"),
        F.count_if(is_update & (new[time_col] < old[time_col])).alias("rollbacks"),
        F.count_if(
            is_update
            & any_of(old[name].isNotNull() & new[name].isNull() for name in value_cols)
        ).alias("erasures"),
    )


def _select_fields(struct: Column, field_names: Sequence[str]) -> Column:
    return F.struct(*[struct[name].alias(name) for name in field_names])
