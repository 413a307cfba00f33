"""Tests for the output of each pipeline stage and the handling of edge-case and empty corpora."""

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq

import corpus_pipeline
from millrace.llm.frames import materialize
from tests.llm.support import (
    exact_components,
    load_tiktoken_encoding,
    collect_records,
    read_table_rows,
    split_words,
)
from tests.support import make_arrow_table, make_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
}


def test_each_stage_processes_previous_stage_output(spark, sample_data):
    rows = [tuple(doc.values()) for doc in read_table_rows(sample_data, "documents")]
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(sample_data, "labels")
    }
    high_quality_row = next(row for row in rows if labels.get(row[0]) and row[4] > 1000)
    reversed_text = " ".join(reversed(high_quality_row[1].split()))
    edge_case_rows = [
        high_quality_row,
        (-1, None, None, None, None),
        (-2, "", "en", "src1", 0),
        (-3, "12 34", "en", "src1", 5),
    ]
    schema = f"{TABLE_SCHEMAS['documents']}, row int, key int, shard int, lang_pred int, quality_score int"
    input_rows = [
        (*row, 1, 2, 3, 4, 5)
        for row in [*rows, *edge_case_rows, (None, reversed_text, None, None, None)]
    ]
    docs_df = make_df(spark, schema, *input_rows).coalesce(2)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_data), name)
        stage_outputs.append(collect_records(docs_df))
    *doc_outputs, token_rows = stage_outputs
    assert all(
        tuple(row.values()) in input_rows for output in doc_outputs for row in output
    )
    language_filtered, quality_filtered, deduplicated, mixed = (
        Counter(row["doc_id"] for row in output) for output in doc_outputs
    )

    assert language_filtered == Counter(
        [*(row[0] for row in rows), high_quality_row[0], None]
    )
    assert sum(
        (doc_id in quality_filtered) == label for doc_id, label in labels.items()
    ) >= 0.95 * len(labels)
    texts = {row[0]: row[1] for row in rows if row[0] in quality_filtered}
    assert deduplicated == Counter({*exact_components(texts).values(), None})
    assert mixed.keys() < deduplicated.keys()
    assert 1 < max(mixed.values()) <= 3
    words_before_mix, words_after_mix = (
        sum(len(split_words(row["text"])) for row in output)
        for output in doc_outputs[2:]
    )
    assert abs(words_after_mix - words_before_mix) < 0.02 * words_before_mix
    reference_encoder, texts[None] = load_tiktoken_encoding(), reversed_text
    assert Counter(row["doc_id"] for row in token_rows) == mixed
    assert all(
        row["token_ids"] == reference_encoder.encode_ordinary(texts[row["doc_id"]])
        for row in token_rows
    )
    assert all(
        row["decoded_sha256"] == sha256(texts[row["doc_id"]].encode()).hexdigest()
        for row in token_rows
    )


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], []), tmp_path / f"{name}.parquet"
        )
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []
