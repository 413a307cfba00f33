"""Attaching to each fact the version of its key that was in force at the time.

Facts and versions are sorted together and the newest version so far is carried forward, so no fact is ever paired with
more than one version. A heavy key's timeline is cut into slices that different tasks sort; each slice starts with the
newest version of the slices before it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.columns import columns_to_struct
from millrace.functions.hashing import row_salt
from millrace.operators.cleaning import drop_null_rows
from millrace.operators.dedupe import latest_per_key
from millrace.operators.frames import union_all
from millrace.operators.skew import compute_range_boundaries


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Every fact once, with the columns of the latest version of its key at or before ``fact_time``.

    Among versions of the same time the greatest ``tie_break`` wins. The version's columns are null if there is none,
    or if the fact has no key or time. Apart from the key, the two frames must not share column names.
    """
    version_columns = [name for name in versions.columns if name != key]
    version = columns_to_struct(
        dict.fromkeys([version_time, *tie_break, *version_columns])
    )
    fact = columns_to_struct(facts.columns)

    # A salt orders rows of the same time, so that a cut can fall among them. It is negative for versions, which
    # therefore precede the facts of their time.
    fact_rows = facts.select(
        key, _timeline_position(fact_time, row_salt(fact)), fact.alias("_fact")
    )
    version_rows = drop_null_rows(versions, [key, version_time]).select(
        key,
        _timeline_position(version_time, -1 - row_salt(version)),
        version.alias("_version"),
    )
    is_fact = F.col("_fact").isNotNull()
    # The leading hash speeds up the sort, which first compares only eight bytes; ids often share those.
    along_slice = Window.partitionBy(F.xxhash64(key, "_slice"), key, "_slice").orderBy(
        "_position.time", is_fact
    )
    return (
        _build_sliced_timeline(fact_rows, version_rows, key)
        .select("_fact", _running_latest_version(along_slice).alias("_version"))
        .filter(is_fact)
        .select(
            "_fact.*",
            *[F.col("_version")[name].alias(name) for name in version_columns]
        )
    )


def _timeline_position(time: str, salt: Column) -> Column:
    return F.struct(F.col(time).alias("time"), salt.alias("salt")).alias("_position")


def _running_latest_version(window: WindowSpec) -> Column:
    return F.max("_version").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _build_sliced_timeline(
    fact_rows: DataFrame, version_rows: DataFrame, key: str
) -> DataFrame:
    """Facts and versions with their ``_slice``, plus the version that each later slice starts with."""
    timeline = union_all([fact_rows, version_rows])
    cuts = compute_range_boundaries(timeline, key, "_position")
    if cuts is None:
        return timeline.withColumn("_slice", F.lit(0))

    most_cuts = max(row[0] for row in cuts.select(F.size("cuts")).collect())
    fact_rows, version_rows = (
        _with_slice(rows, key, cuts, most_cuts) for rows in (fact_rows, version_rows)
    )

    # What a slice ends with is copied to the following ones, up to the next that has versions of its own. The filter on
    # the slice must follow the window: before it, Catalyst would inline every step of the search, tripling each time.
    closing = latest_per_key(
        drop_null_rows(version_rows, ["_last_slice"]), [key, "_slice"], ["_version"]
    )
    across_slices = Window.partitionBy(key).orderBy("_slice")
    reach = F.coalesce(F.lead("_slice").over(across_slices), "_last_slice")
    carried = (
        closing.withColumns(
            {"_version": _running_latest_version(across_slices), "_last_slice": reach}
        )
        .filter(F.col("_slice") < F.col("_last_slice"))
        .withColumn("_slice", F.explode(F.sequence(F.col("_slice") + 1, "_last_slice")))
    )
    return union_all([fact_rows, version_rows, carried])


def _with_slice(
    rows: DataFrame, key: str, cuts: DataFrame, most_cuts: int
) -> DataFrame:
    """Add the number of cuts before each row's position, found by a binary search with one projection per step."""
    lookup = F.broadcast(cuts.toDF("_heavy_key", "_cuts"))
    rows = rows.join(
        lookup, F.col(key).eqNullSafe(F.col("_heavy_key")), "left"
    ).withColumn("_slice", F.lit(0))
    for power in reversed(range(most_cuts.bit_length())):
        further = F.col("_slice") + 2**power
        passed = F.try_element_at("_cuts", further) < F.col("_position")
        rows = rows.withColumn(
            "_slice", F.when(passed, further).otherwise(F.col("_slice"))
        )
    return rows.withColumn("_last_slice", F.array_size("_cuts")).drop(
        "_heavy_key", "_cuts"
    )
