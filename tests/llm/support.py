"""Synthetic corpora and reference implementations of the corpus operators."""

import base64
import random
import re
from collections import defaultdict
from collections.abc import Mapping
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from millrace.llm.byte_bpe import SPLIT_PATTERN
from millrace.llm.corpus import BYTE_BPE_FILE, tokenizer_path
from tests.support import make_df

# Deliberate edge cases, including null, blank, non-ASCII and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "word",
    "  Two   words ",
    "no\N{NO-BREAK SPACE}break\x1c\x85 and \x00 null",
    "ÄÖÜ äöü ẞ İstanbul 🙂🙂 日本語のテキスト。",
    "it's we'll 12345 3.14 <|endoftext|> \r\n\r\n  \n x",
    "a" * 1001,
    "ab " * 20_000,
]


def create_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", *enumerate(texts))


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dictionaries, optionally sorted by ``sort_columns``."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as dictionaries, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "etaoinshr"
) -> str:
    """Generate sentences in a synthetic language over ``alphabet``, with a few high-frequency short words."""
    common_words = [
        first + second for first in alphabet[:3] for second in alphabet[3:6]
    ]
    words = [
        (
            rng.choice(common_words)
            if rng.random() < 0.4
            else "".join(rng.choices(alphabet, k=rng.randint(4, 8)))
        )
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def word_shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def exact_components(texts: Mapping[int, str | None]) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: word_shingles(text) for doc_id, text in texts.items()}
    adjacency = defaultdict(set)
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 75 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            adjacency[a].add(b)
            adjacency[b].add(a)
    components = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack.extend(adjacency[doc_id])
    return components


def load_tiktoken_encoding(file_name: str = BYTE_BPE_FILE) -> tiktoken.Encoding:
    """Load a reference tiktoken encoding from a rank file."""
    lines = (
        line.partition(b" ")
        for line in Path(tokenizer_path(file_name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    return tiktoken.Encoding(
        file_name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
