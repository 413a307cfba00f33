"""Tests for language identification on held-out, mixed-language and edge-case texts."""

import random
from zlib import crc32

import pytest

from millrace.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from millrace.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_records,
    read_table_rows,
    create_texts_df,
)
from tests.support import make_df

ALPHABETS = {"aa": "etaoinshr", "bb": "ukamolire", "cc": "аеонитсрв"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 400, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(30)
    ]
    return fit_language_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            *rows,
            ("123", "digits"),
            (None, "aa"),
            ("qqq zzz", None),
        )
    )


def identify(spark, model, texts):
    return collect_records(
        identify_languages(create_texts_df(spark, texts), model), "doc_id"
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_language_shares_for_mixed_and_monolingual_texts(spark, model):
    rng = random.Random(2)
    mixed_text = f"{generate_text(rng, 90, ALPHABETS['aa'])} {generate_text(rng, 210, ALPHABETS['bb'])}"
    mixed_row, monolingual_row = identify(
        spark, model, [mixed_text, generate_text(rng, 300, ALPHABETS["cc"]).upper()]
    )
    assert mixed_row["lang_pred"] == "bb"
    assert {
        entry["lang"]: entry["share"] for entry in mixed_row["lang_shares"]
    } == pytest.approx({"bb": 0.7, "aa": 0.3}, 0.1)
    assert monolingual_row["lang_shares"] == [{"lang": "cc", "share": 1.0}]
    assert monolingual_row["lang_score"] > 0.95


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 20_000, ALPHABETS['aa'])} {generate_text(rng, 30_000, ALPHABETS['cc'])}"
    assert identify(spark, model, [text])[0]["lang_pred"] == "cc"


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 🙂", "7x"]
    for text, row in zip(texts, identify(spark, model, texts), strict=True):
        assert (row["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row["lang_score"] <= 1


def test_filter_drops_texts_in_unknown_languages(spark, model):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 50, ALPHABETS["aa"]),
        generate_text(rng, 50, "αεοιντσρκ"),
        "1234",
        None,
    ]
    assert collect_records(
        filter_by_language_score(create_texts_df(spark, texts), model)
    ) == [{"doc_id": 0, "text": texts[0]}]


def test_predicts_undetermined_without_training_data(spark):
    assert (
        identify(
            spark, fit_language_model(make_df(spark, LABELLED_SCHEMA)), ["some words"]
        )[0]["lang_pred"]
        == "und"
    )


def test_accuracy_on_held_out_documents(spark, sample_data):
    rows = collect_records(document_languages(spark, sample_data), "doc_id")
    docs = read_table_rows(sample_data, "documents")
    assert [row["held_out"] for row in rows] == [
        crc32(str(doc["doc_id"]).encode()) % 5 == 0 for doc in docs
    ]
    correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(rows, docs)
        if row["held_out"]
    ]
    assert sum(correct) >= 0.97 * len(correct)
