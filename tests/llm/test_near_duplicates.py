"""Tests that near-duplicate groups match an all-pairs comparison and that MinHash similarity estimates are unbiased."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.minhash import OnePermutationHasher
from millrace.llm.near_duplicates import (
    SimilarityConfig,
    _prune_unlinkable_nodes,
    _split_into_tiles,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from millrace.llm.queries import near_duplicates
from millrace.sources.workspace import ScratchSpace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    exact_components,
    generate_text,
    collect_records,
    word_shingles,
    read_table_rows,
    create_texts_df,
)
from tests.support import to_multiset, make_df


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_texts():
    """Generate duplicates, an edit chain with dissimilar ends, near-threshold variants and short texts sharing a prefix."""
    rng = random.Random(1)
    original = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    shared_prefix = generate_text(rng, 13)
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, original, rng.randint(2, 7)) for _ in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two WORDS",
        "ÄB",
        "äb",
        *[original] * 150,
        original.upper(),
        *chain,
        *variants,
    ]
    texts += [apply_random_edits(rng, text, 2) for text in variants[:60]]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 4))}" for _ in range(80)
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    rng.shuffle(texts)
    return texts


def expected_rows(texts):
    components = exact_components(texts)
    return to_multiset(
        (
            doc_id,
            len(word_shingles(text)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_shingles=1500, max_broadcast_bytes=0)],
)
def test_groups_match_all_pairs_comparison(spark, similarity):
    texts = edge_case_texts()
    groups_df = find_near_duplicate_groups(
        create_texts_df(spark, texts), similarity=similarity
    )
    assert to_multiset(groups_df) == expected_rows(dict(enumerate(texts)))


def test_corpus_groups_match_all_pairs_comparison(spark, sample_data):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_data, "documents")
    }
    assert to_multiset(near_duplicates(spark, sample_data)) == expected_rows(texts)


def test_keeps_one_row_per_group_regardless_of_ids_and_extra_columns(spark):
    retained = [
        (1, "same text"),
        (1, "other text"),
        (None, "nameless"),
        (3, None),
        (4, None),
        (5, ""),
    ]
    duplicates = [(1, "same text"), (2, "Same  text"), (None, "same text"), (3, None)]
    rows = [(*row, "x", "y") for row in retained + duplicates]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string, KEY string, kept string", *rows)
    )
    assert to_multiset(deduplicated_df) == to_multiset(rows[: len(retained)])


@pytest.mark.parametrize("centres", [1, 40])
def test_large_pool_with_few_centres_splits_into_tiles_containing_every_centre(
    spark, centres
):
    nodes = [(0, node, 60, node, node < centres) for node in range(3000)]
    pool_df = make_df(
        spark,
        "pool long, node long, n_shingles long, label long, centre boolean",
        *nodes,
    )
    tiles = [
        set(row[1])
        for row in _split_into_tiles(pool_df, 2**18)
        .groupBy("tile")
        .agg(F.collect_list("node"))
        .collect()
    ]
    assert set.union(*tiles) == set(range(3000))
    assert set.intersection(*tiles) == set(range(centres))
    assert max(map(len, tiles)) < 300
    assert sum(map(len, tiles)) <= 2 * 3000


def test_pruning_keeps_only_nodes_that_can_reach_similarity_threshold(spark, tmp_path):
    # Variant n replaces n of the original's 70 shingles with unique ones. At n = 10, Jaccard similarity is exactly 0.75.
    variants = [(n, [*range(n, 70), *range(100 * n, 101 * n)]) for n in range(60)]
    nodes = [(0, n, 70, n, n > 0) for n, _ in variants]
    pool_df = make_df(
        spark,
        "pool long, node long, n_shingles long, label long, centre boolean",
        *nodes,
    )
    shingles_df = make_df(spark, "node long, shingles array<long>", *variants)
    assert to_multiset(
        _prune_unlinkable_nodes(
            pool_df, shingles_df, SimilarityConfig(), ScratchSpace(str(tmp_path))
        )
    ) == to_multiset(nodes[:11])


def test_empty_input_returns_no_groups(spark):
    assert collect_records(find_near_duplicate_groups(create_texts_df(spark, []))) == []


@pytest.mark.parametrize("size", [8, 100, 4000])
def test_bin_and_band_collision_rates_match_theory(size):
    rng = np.random.default_rng(1)
    hasher = OnePermutationHasher(48, 5)
    bin_match_rates = []
    band_match_rates = []
    for _ in range(300):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        shingle_sets = [np.sort(union), np.sort(union[: 3 * size // 4])]
        bin_match_rates.append(np.equal(*map(hasher.signature, shingle_sets)).mean())
        band_match_rates.append(np.equal(*hasher.buckets(shingle_sets)).mean())
    assert np.mean(bin_match_rates) == pytest.approx(0.75, abs=0.01)
    assert np.mean(band_match_rates) == pytest.approx(0.75**5, abs=0.02)
    assert min(band_match_rates) > 0
