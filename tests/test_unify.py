"""Tests for merging daily batches with schema drift into one table without dropping rows or columns."""

from pyspark.sql.types import StructType

from millrace.plans.unify import unify_batches
from tests.support import to_multiset, day, make_df

TARGET_SCHEMA = (
    "amount double, consent boolean, campaign string, context struct<channel: string>"
)

BATCHES = {
    day(1): (
        "amount double, consent boolean, campaign long, context struct<channel: string, os: long>, tags array<string>",
        [(12.5, True, 91, {"channel": "web", "os": 7}, ["a"])] * 2,
    ),
    day(2): (
        "amount string, consent string, campaign struct<id: long>, context string, tags string",
        [
            ("12.50", "false", {"id": 1}, '{"channel": 5}', "b"),
            (" 1", "True", None, "web", None),
        ],
    ),
    day(3): ("Amount long, batch_date string, consent long", [(4, "sent", 1)]),
}


def test_casts_target_columns_via_string_and_preserves_extra_columns(spark, tmp_path):
    batch_paths = {batch_date: f"{tmp_path}/{batch_date}" for batch_date in BATCHES}
    for batch_date, (schema, rows) in BATCHES.items():
        make_df(spark, schema, *rows).write.parquet(batch_paths[batch_date])
    unified_df = unify_batches(
        spark, batch_paths, StructType.fromDDL(TARGET_SCHEMA), f"{tmp_path}/unified"
    )
    assert (
        unified_df.columns
        == "batch_date amount consent campaign context Amount_ batch_date_ tags".split()
    )
    assert to_multiset(unified_df) == to_multiset(
        [
            *[(day(1), 12.5, True, "91", ("web", 7), None, None, '["a"]')] * 2,
            (day(2), 12.5, False, '{"id":1}', ("5", None), None, None, "b"),
            (day(2), *[None] * 7),
            (day(3), None, None, None, None, 4, "sent", None),
        ]
    )
