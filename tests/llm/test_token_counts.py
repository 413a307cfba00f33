"""Tests that token counts match those of the ``tokenizers`` library's Unigram model."""

import random
from itertools import product

import pytest
from tokenizers.models import Unigram

from millrace.llm.corpus import PIECE_MODEL_FILE, tokenizer_path
from millrace.llm.queries import token_counts
from millrace.llm.token_counts import SPACE_MARKER, UnigramModel, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_records,
    read_table_rows,
    create_texts_df,
)


def count_tokens_with_library(model, texts):
    """Return reference token counts, tokenizing each text as a whole rather than word by word."""
    byte_pieces = [(f"<0x{value:02X}>", 0.0) for value in range(256)]
    reference_model = Unigram(
        [("<unk>", 0.0), *byte_pieces, *model.scores.items()], 0, model.byte_fallback
    )
    return [
        len(reference_model.tokenize(model.normalize(text or ""))) for text in texts
    ]


def counts(spark, model, texts):
    return [
        row["n_tokens"]
        for row in collect_records(
            count_tokens(create_texts_df(spark, texts).coalesce(2), model), "doc_id"
        )
    ]


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("across_words", [False, True])
def test_tie_breaking_and_unknown_character_handling_match_library(
    spark, byte_fallback, across_words
):
    rng = random.Random(3)
    pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product(f"abé{SPACE_MARKER}", repeat=size)
    ]
    pieces = rng.sample(
        [
            piece
            for piece in pieces
            if across_words or SPACE_MARKER not in piece.lstrip(SPACE_MARKER)
        ],
        80,
    )
    scores = {
        piece: -float(len(piece) + rng.choice([0, 0, 1]))
        for piece in ["a", "b", SPACE_MARKER, *pieces]
    }
    model = UnigramModel(scores, byte_fallback)
    texts = [
        "".join(rng.choices("aaabbé  中", k=rng.randrange(40))) for _ in range(1000)
    ]
    assert counts(spark, model, texts) == count_tokens_with_library(model, texts)


def test_tie_breaking_prefers_longest_last_piece_over_fewest_pieces(spark):
    scores = {
        SPACE_MARKER: -1.0,
        "a": -1.0,
        "bcd": -1.0,
        f"{SPACE_MARKER}abc": -2.0,
        "d": -1.0,
    }
    assert counts(spark, UnigramModel(scores), ["abcd"]) == [3]


def test_edge_case_counts_match_library_with_public_vocabulary(spark):
    model = UnigramModel.from_file(tokenizer_path(PIECE_MODEL_FILE))
    actual = counts(spark, model, EDGE_CASE_TEXTS)
    assert actual == count_tokens_with_library(model, EDGE_CASE_TEXTS)
    assert actual[:2] == [0, 0]


def test_corpus_token_counts_match_library(spark, sample_data):
    model = UnigramModel.from_file(tokenizer_path(PIECE_MODEL_FILE))
    expected = count_tokens_with_library(
        model, [doc["text"] for doc in read_table_rows(sample_data, "documents")]
    )
    assert [
        row["n_tokens"]
        for row in collect_records(token_counts(spark, sample_data), "doc_id")
    ] == expected
