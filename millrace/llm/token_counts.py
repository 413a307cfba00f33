"""Compute token counts for a unigram tokenizer without materializing the tokens.

A unigram tokenizer picks the segmentation whose pieces have the highest total score. An Aho-Corasick automaton finds
all pieces in a word in one pass, and the Viterbi recursion tracks only the best score and its token count at each
position, so no backpointers or token lists are needed. No shuffle is required.
"""

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from millrace.llm.slabs import with_text_columns
from millrace.llm.words import to_strings

# SentencePiece's space marker, and its penalty for an unknown character relative to the lowest piece score.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_WORD = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+")
_WHOLE_TEXT = re.compile(".+", re.DOTALL)

# Per-task limit on the total length of cached words, which keeps the cache under 100 MB.
_MAX_CACHED_CHARS = 5_000_000


def mark_spaces(text: str) -> str:
    """Apply minimal normalization: prepend a space to non-empty text and replace every space with the space marker."""
    return SPACE_MARKER + text.replace(" ", SPACE_MARKER) if text else ""


@dataclass(frozen=True)
class UnigramModel:
    """The pieces and scores of a unigram tokenizer.

    Unknown characters count as one token per byte with ``byte_fallback``, otherwise as one token per consecutive run.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_spaces

    def __post_init__(self):
        if not self.scores:
            raise ValueError("A unigram model needs at least one piece")

    @classmethod
    def from_file(cls, path: str) -> "UnigramModel":
        """Load the pieces, scores and normalizer from a local SentencePiece file. Executors do not need the file.

        BPE models are loaded the same way. Their counts reflect unigram segmentation with the model's vocabulary and
        scores, not its BPE merges.
        """
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in ids
            if not any(check(i) for check in special_token_checks)
        }
        return cls(
            scores,
            any(map(processor.is_byte, ids)),
            lambda text: processor.normalize(text),
        )


def count_tokens(docs: DataFrame, model: UnigramModel, text: str = "text") -> DataFrame:
    """Add an ``n_tokens`` column, which is 0 for null or empty text. BOS and EOS tokens are not counted.

    As in unigram tokenizers, score ties at each position go to the segmentation with the longest final piece. Scores
    are summed in double precision.
    """
    cache = _TokenCountCache(model)
    has_multiword_pieces = any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in model.scores
    )
    word_pattern = _WHOLE_TEXT if has_multiword_pieces else _WORD

    def count_chunk_tokens(texts: pa.Array) -> list[list[int]]:
        return [
            [
                sum(map(cache.__getitem__, word_pattern.findall(model.normalize(doc))))
                for doc in to_strings(texts)
            ]
        ]

    return with_text_columns(docs, text, count_chunk_tokens, "n_tokens long")


class _TokenCountCache(dict):
    """Cache of per-word token counts, computed on first lookup."""

    def __init__(self, model: UnigramModel):
        super().__init__()
        self._characters = 0
        self._byte_fallback = model.byte_fallback
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._alphabet = {piece for piece in model.scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in model.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        if self._characters > _MAX_CACHED_CHARS:
            self.clear()
            self._characters = 0
        self._characters += len(word)
        self[word] = n_tokens = self._viterbi(word)
        return n_tokens

    def _viterbi(self, word: str) -> int:
        """Return the token count of the highest-scoring segmentation.

        Matches are ordered by end position and then by descending length, so ties go to the longest piece.
        """
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            unknown_matches = [
                (i, (1, self._unknown_score))
                for i, char in enumerate(word)
                if char not in self._alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        # The extra trailing entry, accessed as index -1, is the base case for the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        token_counts = [0] * (len(word) + 1)
        unknown_ends = set()
        for end, (length, score) in matches:
            prev_end = end - length
            if (total_score := best_scores[prev_end] + score) > best_scores[end]:
                best_scores[end], n_added = total_score, 1
                if score == self._unknown_score:
                    n_added = (
                        len(word[end].encode())
                        if self._byte_fallback
                        else prev_end not in unknown_ends
                    )
                    unknown_ends.add(end)
                token_counts[end] = token_counts[prev_end] + n_added
        return token_counts[len(word) - 1]
