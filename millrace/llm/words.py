"""Array-based word tokenization and character utilities for chunks of texts."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from xxhash import xxh3_64_intdigest

from millrace.llm.arrays import lengths_to_offsets


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. ``ids[bounds[i]:bounds[i + 1]]`` holds the ``vocabulary`` indices for text ``i``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode the words, so each distinct word can be processed just once."""
    tokens = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_non_empty).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(is_non_empty)[tokens.offsets.to_numpy()],
    )


def word_hashes(words: TokenizedTexts) -> np.ndarray:
    """Return a 64-bit hash of each word in the chunk, in order."""
    return np.fromiter(
        map(xxh3_64_intdigest, to_utf8_bytes(words.vocabulary)), np.uint64
    )[words.ids]


def to_strings(texts: pa.Array) -> np.ndarray:
    """Convert the texts to a NumPy array of Python strings."""
    return texts.to_numpy(zero_copy_only=False)


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert the texts to a NumPy array of UTF-8 ``bytes`` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def to_code_points(text: str) -> np.ndarray:
    """Convert the text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def build_character_class_table(patterns: Sequence[str]) -> np.ndarray:
    """Map every code point to the index of its first matching pattern, or to ``len(patterns)`` if none matches."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    class_table = np.full(len(all_chars), len(patterns), np.uint8)
    for class_id, pattern in reversed(list(enumerate(patterns))):
        for match in regex.finditer(f"{pattern}+", all_chars):
            class_table[match.start() : match.end()] = class_id
    return class_table
