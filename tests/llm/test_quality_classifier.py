"""Tests for the compression-based quality classifier, covering held-out accuracy and training with few or no labels."""

import random
from zlib import crc32

import pytest

from millrace.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from millrace.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_records,
    read_table_rows,
    create_texts_df,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id long, quality int"


def corrupt_text(text):
    """Simulate low-quality text by uppercasing it and inserting exclamation marks."""
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(30, 400)) for _ in range(200)]
    docs_df = create_texts_df(
        spark,
        [
            text if doc_id % 2 else corrupt_text(text)
            for doc_id, text in enumerate(texts)
        ]
        + [None],
    )
    edge_case_labels = [(1, 1), (2, None), (None, 0), (3, 7), (200, 0), (999, 1)]
    return docs_df, make_df(
        spark,
        LABEL_SCHEMA,
        *[(doc_id, doc_id % 2) for doc_id in range(200)],
        *edge_case_labels,
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training, max_per_class=80)


def scores(spark, model, texts):
    return [
        row["quality_score"]
        for row in collect_records(
            score_quality(create_texts_df(spark, texts), model), "doc_id"
        )
    ]


def test_unseen_texts_are_scored_over_their_full_length(spark, model):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 100),
        generate_text(rng, 30_000),
        corrupt_text(generate_text(rng, 100)),
        generate_text(rng, 999) + corrupt_text(generate_text(rng, 9999)),
    ]
    assert [
        row["doc_id"]
        for row in collect_records(
            filter_by_quality_score(create_texts_df(spark, texts), model), "doc_id"
        )
    ] == [0, 1]


def test_edge_case_scores_are_probabilities_and_empty_texts_score_zero(spark, model):
    actual_scores = scores(spark, model, EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for score in actual_scores)
    assert actual_scores[:2] == [0, 0]


def test_model_does_not_depend_on_partitioning(training, model):
    docs_df, labels_df = training
    assert (
        fit_quality_model(
            docs_df.repartition(3), labels_df.repartition(5), max_per_class=80
        )
        == model
    )


def test_untrained_model_is_neutral_and_single_class_model_predicts_that_class(
    spark, training
):
    docs_df, labels_df = training
    untrained_model = fit_quality_model(docs_df, make_df(spark, LABEL_SCHEMA))
    assert scores(spark, untrained_model, ["any text"]) == [0.5]
    assert collect_records(
        filter_by_quality_score(
            create_texts_df(spark, ["any text", ""]), untrained_model
        )
    ) == [{"doc_id": 0, "text": "any text"}]
    assert (
        scores(
            spark,
            fit_quality_model(docs_df, labels_df.filter("quality = 1")),
            [generate_text(random.Random(3), 99)],
        )[0]
        > 0.9
    )


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, larger_data):
    rows = collect_records(quality_scores(spark, larger_data))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(larger_data, "labels")
    }
    held_out = [
        (row, labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    for class_label in (0, 1):
        correct = [
            row["predicted"] == label for row, label in held_out if label == class_label
        ]
        assert sum(correct) >= 0.95 * len(correct)
    assert sum((row["score"] - label) ** 2 for row, label in held_out) < 0.02 * len(
        held_out
    )
