"""Tests that byte-level BPE encoding matches tiktoken and that decoding restores the original bytes."""

import random
import struct
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from millrace.llm.byte_bpe import Vocabulary, decode, encode
from millrace.llm.corpus import BYTE_BPE_FILE, tokenizer_path
from millrace.llm.queries import bpe_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    load_tiktoken_encoding,
    collect_records,
    read_table_rows,
    create_texts_df,
)
from tests.support import make_df

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def random_texts(count):
    rng = random.Random(1)
    alphabets = [
        "ab ",
        "=-. \n",
        "etaoin shrdlu'",
        "0123456789 ,",
        "é中🙂\u0301\u2028 \t",
        [*map(chr, range(0x500))],
    ]
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(200)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("name", "slab_bytes"),
    [(BYTE_BPE_FILE, 2**22), ("byte_bpe_multi_50k.tiktoken", 2**13)],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, slab_bytes):
    texts = EDGE_CASE_TEXTS + random_texts(1500)
    vocabulary = Vocabulary.from_file(tokenizer_path(name))
    encoded_df = encode(
        create_texts_df(spark, texts).coalesce(2), vocabulary, slab_bytes=slab_bytes
    )
    rows = collect_records(
        encoded_df.withColumn("decoded", decode(F.col("token_ids"), vocabulary)),
        "doc_id",
    )
    reference_encoder = load_tiktoken_encoding(name)
    assert [row["token_ids"] for row in rows] == [
        reference_encoder.encode_ordinary(text or "") for text in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]


def test_overlapping_pairs_merge_left_to_right_and_whole_word_tokens_skip_merging(
    spark,
):
    vocabulary = Vocabulary(BYTE_RANKS | {b"aa": 256, b"aaaa": 257, b"xyz": 258})
    rows = collect_records(
        encode(create_texts_df(spark, ["aaaaaaa", "xyz", "xyzz"]), vocabulary), "doc_id"
    )
    assert [row["token_ids"] for row in rows] == [[257, 256, 97], [258], list(b"xyzz")]


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = make_df(
        spark,
        "n int, ids array<int>",
        *enumerate([[104, 105], [], None, [104, None], [256], [-1]]),
    )
    rows = collect_records(
        ids_df.withColumn("decoded", decode(F.col("ids"), Vocabulary(BYTE_RANKS))), "n"
    )
    assert [row["decoded"] for row in rows] == [b"hi", b"", None, None, None, None]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


def test_corpus_digests_match_tiktoken(spark, sample_data):
    reference_encoder = load_tiktoken_encoding()
    rows = collect_records(bpe_round_trip(spark, sample_data), "doc_id")
    for row, doc in zip(rows, read_table_rows(sample_data, "documents"), strict=True):
        token_ids = reference_encoder.encode_ordinary(doc["text"])
        assert row == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": sha256(
                struct.pack(f"<{len(token_ids)}I", *token_ids)
            ).hexdigest(),
            "decoded_sha256": sha256(doc["text"].encode()).hexdigest(),
        }
