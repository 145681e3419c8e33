"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces that end at each character. The Viterbi forward pass tracks
only the best score and its token count, so no lattice or backtracking is needed.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache
from operator import itemgetter
from pathlib import Path

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from fundtally.llm.texts import map_texts

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_WORD_RE = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+")
_WORD_CACHE_SIZE = 1 << 18


def mark_spaces(text: str) -> str:
    """Apply minimal normalisation: prepend a space to non-empty text and replace spaces with ``SPACE_MARKER``."""
    return SPACE_MARKER + text.replace(" ", SPACE_MARKER) if text else ""


@dataclass(frozen=True)
class UnigramTokenizer:
    """A tokenizer that selects the segmentation with the highest total piece score.

    Follows the rules of the public unigram tokenizers. Ties go to the path whose last piece starts earliest. A
    character that is not in the vocabulary is unknown. With ``byte_fallback`` it counts as one token per UTF-8 byte;
    otherwise consecutive unknown characters merge into one token. Scores are summed in double precision, as in the
    ``tokenizers`` library. SentencePiece itself can give different results due to single-precision rounding.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_spaces

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramTokenizer":
        """Load the pieces, scores and normaliser from a model file. Control pieces like ``<s>`` count as plain text."""
        model = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        return cls(
            scores,
            any(map(model.is_byte, piece_ids)),
            lambda text: model.normalize(text),
        )

    def word_counter(self) -> Callable[[str], int]:
        """Build a function that counts tokens in normalised text, using constant memory if no character is unknown."""
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        known_chars = {piece for piece in self.scores if len(piece) == 1}
        unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        buffer_size = max(map(len, self.scores)) + 1

        def make_unknown_match(character: str) -> tuple[int, float, int]:
            """Return (length, score, token count). A count of 0 means adjacent unknown characters share one token."""
            return (
                1,
                unknown_score,
                len(character.encode()) if self.byte_fallback else 0,
            )

        def count_word_tokens(word: str) -> int:
            # Matches are ordered by end position, longest first. Only a strictly higher score replaces an earlier one.
            matches = automaton.iter(word)
            if not known_chars.issuperset(word):
                unknown_matches = [
                    (pos, make_unknown_match(character))
                    for pos, character in enumerate(word)
                    if character not in known_chars
                ]
                matches = sorted([*matches, *unknown_matches], key=itemgetter(0))
            paths = [(0.0, 0, False)] * buffer_size
            last_end = -1
            best_score = 0.0
            for end, (length, score, n_tokens) in matches:
                prev_score, prev_count, prev_is_unknown = paths[
                    (end - length) % buffer_size
                ]
                if end > last_end or prev_score + score > best_score:
                    last_end, best_score = end, prev_score + score
                    paths[end % buffer_size] = (
                        best_score,
                        prev_count + (n_tokens or not prev_is_unknown),
                        not n_tokens,
                    )
            return paths[last_end % buffer_size][1]

        return count_word_tokens


class _TokenCounter:
    """Per-task token counter that builds its automaton on the executor and keeps an LRU cache of per-word counts."""

    def __init__(self, tokenizer: UnigramTokenizer):
        self._tokenizer = tokenizer
        self._pieces_stay_in_words = all(map(_WORD_RE.fullmatch, tokenizer.scores))

    @cached_property
    def _count(self) -> Callable[[str], int]:
        counter = self._tokenizer.word_counter()
        if not self._pieces_stay_in_words:
            return counter
        cached_counter = lru_cache(_WORD_CACHE_SIZE)(counter)
        return lambda text: sum(map(cached_counter, _WORD_RE.findall(text)))

    def __call__(self, texts: list[bytes]) -> list[int]:
        return [
            self._count(self._tokenizer.normalize(text.decode(errors="replace")))
            for text in texts
        ]


def count_tokens(docs: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Return ``doc_id`` and the full text's token count, ``n_tokens``, for each row without a shuffle.

    Null or empty text has 0 tokens. Null ids and duplicate rows are preserved, empty input returns no rows, and
    other columns are ignored.
    """
    return docs.select(
        "doc_id",
        map_texts("text", _TokenCounter(tokenizer), "bigint").alias("n_tokens"),
    )
