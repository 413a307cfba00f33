"""Tests for behaviour shared by all operators that derive columns from text."""

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from millrace.llm.byte_bpe import Vocabulary, encode
from millrace.llm.frames import collect_at_most, repeat_rows, with_group_aggregates
from millrace.llm.html_text import extract_main_text
from millrace.llm.language_id import fit_language_model, identify_languages
from millrace.llm.quality_classifier import QualityModel, score_quality
from millrace.llm.quality_rules import apply_quality_rules
from millrace.llm.slabs import with_text_columns
from millrace.llm.token_counts import UnigramModel, count_tokens
from millrace.session import session_settings
from tests.llm.support import collect_records, create_texts_df
from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    make_df,
    get_max_partition_fraction,
    get_executed_plan,
)

# Each operator is keyed by the name of one of its output columns.
OPERATORS = {
    "token_ids": lambda df: encode(
        df, Vocabulary({bytes([value]): value for value in range(256)}), "body"
    ),
    "n_tokens": lambda df: count_tokens(df, UnigramModel({"a": -1.0}), "body"),
    "lang_pred": lambda df: identify_languages(
        df, fit_language_model(df, text="body"), "body"
    ),
    "quality_score": lambda df: score_quality(
        df, QualityModel((b"bad", b"good"), (0, 1, 0, 0)), "body"
    ),
    "kept": lambda df: apply_quality_rules(df, [], "body"),
    "text": lambda df: extract_main_text(df, "body"),
}


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_input_data_and_replaces_conflicting_column(spark, added):
    # The last text is deliberately invalid UTF-8.
    rows = [
        (1, b"one text", "aa"),
        (1, b"one text", "aa"),
        (None, None, None),
        (2, b"broken \xff", "aa"),
    ]
    extra_columns = {
        "body": F.col("body").cast("string"),
        "computed": F.create_map(F.lit(1), F.lit(2)),
        added: F.lit(b"old"),
    }
    docs_df = (
        make_df(spark, "doc_id long, body binary, lang string", *rows)
        .coalesce(1)
        .withColumns(extra_columns)
    )
    result_df = OPERATORS[added](docs_df)
    assert result_df.columns.count(added) == 1
    assert dict(result_df.dtypes)[added] != "binary"
    actual_df = result_df.select(
        "doc_id",
        F.col("body").cast("binary"),
        "lang",
        F.col("computed")[1],
        F.isnotnull(added),
    )
    assert to_multiset(actual_df) == to_multiset((*row, 2, True) for row in rows)
    assert collect_records(OPERATORS[added](docs_df.limit(0))) == []


def test_text_chunks_respect_byte_limit_regardless_of_arrow_batch_size(spark):
    texts = ["x" * (i % 50) for i in range(1000)] + ["y" * 5000, "z"]

    def measure_chunk(chunk):
        return [
            pc.binary_length(chunk),
            [len("".join(chunk.to_pylist()[:-1]))] * len(chunk),
            [len(chunk)] * len(chunk),
        ]

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        docs_df = create_texts_df(spark, texts).coalesce(1)
        rows = collect_records(
            with_text_columns(
                docs_df, "text", measure_chunk, "size int, before int, texts int", 2000
            ),
            "doc_id",
        )
    assert [row["size"] for row in rows] == list(map(len, texts))
    assert max(row["before"] for row in rows) <= 2000
    assert max(row["texts"] for row in rows) > 7


def test_filter_on_output_column_evaluates_udf_once(spark):
    assert (
        get_executed_plan(
            apply_quality_rules(create_texts_df(spark, ["a"]), []).filter("kept")
        ).count("ArrowEvalPython")
        == 1
    )


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn(
        "group", F.when(F.col("id") < 8000, -1).otherwise(F.col("id"))
    )
    with session_settings(spark, LARGE_DATA_CONF):
        result_df = with_group_aggregates(skewed_df, "group", "id", last=(F.max, "id"))
        assert get_max_partition_fraction(result_df) < 0.2
        assert to_multiset(result_df.select("id", "last")) == to_multiset(
            (row_id, max(row_id, 7999)) for row_id in range(9000)
        )


def test_repeat_rows_replicates_by_count_column(spark):
    counts_df = make_df(spark, "times long", (1,), (2**16,), (2**16 + 1,))
    assert to_multiset(
        repeat_rows(counts_df, "times").groupBy("times").count()
    ) == to_multiset(counts_df.select("times", "times"))


def test_collect_at_most_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")
