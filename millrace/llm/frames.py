"""DataFrame helpers that the corpus operators share. They use built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from millrace.functions.hashing import hash_bucket
from millrace.session import shuffle_partitions
from millrace.sources.workspace import ScratchSpace, new_workspace

_REPEAT_CHUNK_ROWS = 2**16

# Salts land in tasks by hash, so a handful of them would load the tasks unevenly.
_MIN_SALTS = 200


def temp_column_name(df: DataFrame, stem: str) -> str:
    """A name for a temporary column that none of the frame's own columns has, in any case."""
    taken = {name.lower() for name in df.columns}
    while stem in taken:
        stem += "_"
    return stem


def row_key(identifier: str, *content: str) -> Column:
    """A join key that tells documents apart even if their ids are null or repeated. It sorts by id, nulls last."""
    fingerprint = F.xxhash64(
        *(part for name in content for part in (F.isnull(name), F.col(name)))
    )
    return F.struct(
        F.isnull(identifier).alias("unnamed"),
        F.col(identifier).alias("id"),
        fingerprint.alias("content"),
    )


def join_and_replace_columns(
    df: DataFrame, key: Column, findings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``findings`` by their column ``key``. Their other columns replace those of ``df`` with the same names."""
    names = [name for name in findings.columns if name != "key"]
    key_name = temp_column_name(df, "key")
    found = temp_column_name(df, "found")
    packed = findings.select(
        F.col("key").alias(key_name), F.struct(*names).alias(found)
    )
    joined = df.withColumn(key_name, key).join(packed, key_name, how)
    return joined.withColumns({name: F.col(found)[name] for name in names}).drop(
        key_name, found
    )


def with_group_aggregates(
    df: DataFrame,
    group: str,
    member: str,
    **values: tuple[Callable[[Column], Column], Column | str],
) -> DataFrame:
    """Give each row aggregates of its whole group, such as ``first=(F.min, "id")``. ``F.max`` and ``F.sum`` also work.

    Unlike a window, this never gathers a group in one task: groups are salted by ``member``, and only the aggregates
    of their salts meet.
    """
    salted = df.withColumn(
        "salt",
        hash_bucket(
            F.col(member), max(shuffle_partitions(df.sparkSession), _MIN_SALTS)
        ),
    )
    partial = salted.groupBy(group, "salt").agg(
        *(combine(of).alias(name) for name, (combine, of) in values.items())
    )
    whole = {
        name: combine(F.col(name)).over(Window.partitionBy(group))
        for name, (combine, _) in values.items()
    }
    return salted.join(partial.withColumns(whole), [group, "salt"]).drop("salt")


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as its positive count ``times`` says. It takes two steps, so that no array gets long."""
    count = F.col(times).cast("long")
    start = temp_column_name(df, "start")
    runs = df.withColumn(
        start, F.explode(F.sequence(F.lit(0), count - 1, F.lit(_REPEAT_CHUNK_ROWS)))
    )
    run = F.array_repeat(
        F.lit(0), F.least(count - F.col(start), F.lit(_REPEAT_CHUNK_ROWS)).cast("int")
    )
    return runs.withColumn(start, F.explode(run)).drop(start)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back, so that it is computed only once."""
    return ScratchSpace(new_workspace(df.sparkSession, label)).store(df)


def collect_at_most(df: DataFrame, limit: int, what: str) -> list[Row]:
    """All rows of a frame that is meant to be small. Raises ``ValueError`` rather than gather more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {what}")
    return rows


def make_struct(**fields: Column) -> Column:
    """A struct with the given field names and values."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))
