"""Tests that quality metrics match a reference implementation and that distances separate low-quality text from prose."""

import random
from collections import Counter

import numpy as np
import pytest

from millrace.llm.quality_rules import (
    apply_quality_rules,
    fit_language_profiles,
    jensen_shannon_distance,
)
from millrace.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_records,
    read_table_rows,
    create_texts_df,
    split_words,
)
from tests.support import make_df

LABELLED_SCHEMA = "text string, lang string"
CYRILLIC = "аеонитсрв"


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(1)
    rows = [
        row
        for _ in range(30)
        for row in (
            (generate_text(rng, 300), "aa"),
            (generate_text(rng, 300, CYRILLIC), "cc"),
        )
    ]
    return fit_language_profiles(
        make_df(
            spark,
            LABELLED_SCHEMA,
            *rows,
            ("spam " * 9000, "aa"),
            (generate_text(rng, 50), None),
            (None, "dd")
        )
    )


def test_language_profiles_use_only_labelled_texts_passing_base_rules(references):
    assert [profile.lang for profile in references] == ["aa", "cc"]
    assert set(references[0].common_words[:9]) == {
        first + second for first in "eta" for second in "oin"
    }


def test_metrics_match_reference_implementation(spark, references):
    rng = random.Random(2)
    fragments = ["a", "a", "A", "b*", "é🙂", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = EDGE_CASE_TEXTS + [
        " ".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)
    ]
    rows = collect_records(
        apply_quality_rules(create_texts_df(spark, texts), references), "doc_id"
    )
    for text, row in zip(texts, rows, strict=True):
        assert reference_metrics(text).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_keeps_prose_and_drops_low_quality_text_passing_base_rules(spark, references):
    rng = random.Random(3)
    clean_texts = [
        generate_text(rng, 300),
        generate_text(rng, 40),
        generate_text(rng, 300, CYRILLIC),
        generate_text(rng, 11) + " 0123-4567-8901-2345",
    ]
    # Deliberately corrupted: all caps, symbol-heavy, numbers only, and keywords without any common words.
    low_quality_texts = [
        generate_text(rng, 300).upper(),
        generate_text(rng, 300).replace(" ", " | "),
        " ".join(str(rng.random()) for _ in range(300)),
        " ".join(word for word in generate_text(rng, 500).split() if len(word) > 3),
    ]
    rows = collect_records(
        apply_quality_rules(
            create_texts_df(spark, clean_texts + low_quality_texts), references
        ),
        "doc_id",
    )
    assert not any(row["base_failed"] for row in rows)
    assert [row["kept"] for row in rows] == [True] * 4 + [False] * 4
    assert [row["nearest_lang"] for row in rows[:3]] == ["aa", "aa", "cc"]


def test_falls_back_to_base_rules_without_language_profiles(spark):
    docs_df = create_texts_df(
        spark, [generate_text(random.Random(4), 50).upper(), "short"]
    )
    rows = collect_records(
        apply_quality_rules(
            docs_df, fit_language_profiles(make_df(spark, LABELLED_SCHEMA))
        ),
        "doc_id",
    )
    assert [(row["kept"], row["char_distance"]) for row in rows] == [
        (True, None),
        (False, None),
    ]


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [2, 2], [0, 4]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 0.557923, 1], abs=1e-6)


def test_quality_verdicts_agree_with_corpus_labels(spark, sample_data):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_records(quality_verdicts(spark, sample_data))
    }
    for doc in read_table_rows(sample_data, "documents"):
        assert (
            reference_metrics(doc["text"]).items() <= rows_by_id[doc["doc_id"]].items()
        )
    for quality in (0, 1):
        doc_ids = [
            label["doc_id"]
            for label in read_table_rows(sample_data, "labels")
            if label["quality"] == quality
        ]
        assert sum(
            rows_by_id[doc_id]["kept"] == quality for doc_id in doc_ids
        ) >= 0.9 * len(doc_ids)
