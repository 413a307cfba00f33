"""Byte-level BPE encoding and decoding using a published rank file.

Encoding is vectorized across documents instead of running word by word. Each task deduplicates the words in a chunk
of the corpus and indexes every adjacent token pair by its merge rank. It then applies the merges in rank order,
updating all positions of a merge in one step and reindexing only the neighbours of the merged tokens. Each distinct
word is therefore encoded once per chunk, and no shuffle is needed.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import lengths_to_offsets, concat_ranges
from millrace.llm.slabs import CHUNK_BYTES, with_text_columns
from millrace.llm.words import to_strings

# Pre-tokenization pattern for the public 50k vocabularies. Merges never cross the resulting word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONE = -1


class Vocabulary:
    """A BPE vocabulary. Each token's rank, assigned during training, is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [value for value in range(256) if bytes([value]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs a token for every byte, but {len(missing)} have none"
            )
        self.ranks = dict(ranks)
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_at]] * self.size + ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self._pairs, self._merged = np.array(
            [*sorted(merges), (self.size**2, _NONE)]
        ).T.copy()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local file with one base64 token and its rank per line. The file is only needed on the driver."""
        lines = (
            line.partition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        pair_keys = left.astype(np.int64) * self.size + right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            (self._pairs[indices] == pair_keys) & (right != _NONE),
            self._merged[indices],
            _NONE,
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    slab_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add a ``token_ids`` column, empty for null or empty text. Special tokens are encoded as ordinary text.

    A larger ``slab_bytes`` reuses more work across documents, but a chunk needs about 20 times its size in memory.
    """
    return with_text_columns(
        docs,
        text,
        lambda texts: [_encode(texts, vocabulary)],
        "token_ids array<int>",
        slab_bytes,
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` as in ``encode``, plus their ``decoded`` bytes, using a single Python worker per task."""
    decode_table = _build_decode_table(vocabulary)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        token_ids = _encode(texts, vocabulary)
        return [token_ids, _decode(token_ids, decode_table)]

    return with_text_columns(
        docs, text, round_trip, "token_ids array<int>, decoded binary"
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. The result is null if the array is null or contains an invalid id."""
    decode_table = _build_decode_table(vocabulary)

    @F.arrow_udf("binary")
    def decode_batch(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _decode(rows[i : i + 256], decode_table)
                for i in range(0, len(rows) + 1, 256)
            ]
        )

    return decode_batch(token_ids)


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing null entry for out-of-range ids."""
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array([*map(tokens_by_id.get, range(vocabulary.size)), None], pa.binary())


def _decode(rows: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    ids = rows.flatten().fill_null(_NONE).to_numpy()
    unknown_id = len(decode_table) - 1
    tokens = decode_table.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    offsets = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=rows.is_null()), b""
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    split = regex.compile(vocabulary.pattern).findall
    word_to_id = defaultdict(count().__next__)
    word_ids_by_text = [
        np.fromiter(map(word_to_id.__getitem__, split(text)), np.int32)
        for text in to_strings(texts)
    ]
    tokens, word_offsets = _apply_merges(
        [word.encode() for word in word_to_id], vocabulary
    )

    word_ids = np.concatenate(word_ids_by_text)
    lengths = np.diff(word_offsets)[word_ids]
    text_offsets = lengths_to_offsets(lengths)[
        lengths_to_offsets(np.array([len(ids) for ids in word_ids_by_text]))
    ]
    return pa.ListArray.from_arrays(
        text_offsets, tokens[concat_ranges(word_offsets[word_ids], lengths)]
    )


def _apply_merges(
    words: Sequence[bytes], vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the BPE merges and return a flat array of token ids, along with each word's offsets into it.

    All words share one doubly linked list, with a separator on both sides of each word. Pairs are identified by the
    position of their left token.
    """
    separators = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
    tokens = vocabulary.byte_ids[np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)]
    tokens[separators] = _NONE
    _assign_whole_word_tokens(
        tokens,
        separators,
        np.array([vocabulary.ranks.get(word, _NONE) for word in words], np.int32),
    )
    positions = np.arange(len(tokens), dtype=np.int32)
    prev_pos, next_pos = positions - 1, positions + 1

    pair_index = _PairIndex(len(tokens))
    pair_index.put(positions[:-1], vocabulary.merged(tokens[:-1], tokens[1:]))
    for rank, candidates in pair_index:
        left = _drop_overlapping_pairs(candidates, next_pos)
        right = next_pos[left]
        tokens[left], tokens[right] = rank, _NONE
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        pair_index.remove(right)
        affected = np.concatenate([prev_pos[left], left])
        pair_index.put(
            affected, vocabulary.merged(tokens[affected], tokens[next_pos[affected]])
        )

    is_token = tokens != _NONE
    return tokens[is_token], np.cumsum(is_token)[separators]


def _assign_whole_word_tokens(
    tokens: np.ndarray, separators: np.ndarray, word_token_ids: np.ndarray
) -> None:
    """Replace each word that is already in the vocabulary with its token, in place, bypassing the merges."""
    in_vocabulary = word_token_ids != _NONE
    starts = separators[:-1][in_vocabulary] + 1
    tokens[concat_ranges(starts, separators[1:][in_vocabulary] - starts)] = _NONE
    tokens[starts] = word_token_ids[in_vocabulary]


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs in runs of equal tokens, such as ``aaaaa``, keeping every other pair from the left."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(np.concatenate([[False], overlaps]), 0, indices)
    )
    return positions[(indices - run_starts) % 2 == 0]


class _PairIndex:
    """An inverted index from merge rank to pending pair positions. Iteration pops entries, lowest rank first."""

    def __init__(self, size: int):
        self._due = np.full(size, _NONE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def put(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Set the merge rank of each position. Stale postings stay in the index and are skipped during iteration."""
        self._due[positions] = ranks
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE))
        for rank, (start, end) in zip(
            ranks[starts].tolist(),
            pairwise([*starts.tolist(), len(ranks)]),
            strict=True,
        ):
            if rank not in self._postings:
                heapq.heappush(self._ranks, rank)
            self._postings.setdefault(rank, []).append(positions[start:end])

    def remove(self, positions: np.ndarray) -> None:
        self._due[positions] = _NONE

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            postings = np.concatenate(self._postings.pop(rank))
            pending = np.sort(postings[self._due[postings] == rank])
            if len(pending):
                yield rank, pending[
                    np.concatenate([[True], pending[1:] != pending[:-1]])
                ]
