"""Detect licence names and notices in text, including edited notices.

Each text is streamed through a single suffix automaton built from all templates, which gives the longest match ending
at each word. A name is detected when that match contains it. For notices, long matches that appear in the same order
in the text and the template are chained, and chains with sufficient template coverage are reported.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline

from fundtally.llm.licence_texts import BASE_PHRASES, LICENCE_NAMES, LICENCE_NOTICES
from fundtally.llm.suffix_automaton import SuffixAutomaton
from fundtally.llm.texts import NOT_ALPHANUMERIC, map_texts, split_words

_SCAN_RESULT_SCHEMA = """
    n_words bigint,
    licences array<struct<start: bigint, end: bigint, label: string, template: string, coverage: double>>"""


@dataclass(frozen=True)
class LicenceTemplate:
    """Reference text that identifies a licence. A ``verbatim`` template requires a full, contiguous match."""

    name: str
    label: str
    text: str
    verbatim: bool = False


STANDARD_TEMPLATES = (
    *(
        LicenceTemplate(phrase, label, phrase, verbatim=True)
        for phrase, label in (BASE_PHRASES | LICENCE_NAMES).items()
    ),
    *(
        LicenceTemplate(f"{label} notice", label, text)
        for label, text in LICENCE_NOTICES.items()
    ),
)


class _MatchChain(NamedTuple):
    """A chain of matches spanning words ``start`` to ``end`` of a text.

    ``covered`` is the number of template words matched, and ``reached`` is the end position in the template.
    """

    covered: int
    start: int
    end: int
    reached: int


class _LicenceScanner:
    def __init__(
        self,
        templates: Sequence[LicenceTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        words = split_words(
            [template.text.encode() for template in templates], NOT_ALPHANUMERIC
        )
        sequences = [
            tokens.tolist() for tokens in np.split(words.codes, words.bounds[1:-1])
        ]
        if not all(sequences):
            raise ValueError("A scan needs templates, and each template needs a word")
        self._templates = templates
        self._sizes = [len(tokens) for tokens in sequences]
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._shortest = min(min_match, *self._sizes)
        self._vocabulary = words.vocabulary
        self._automaton = SuffixAutomaton(sequences)
        self._word_pairs = np.concatenate(
            [self._pairs(np.array(tokens)) for tokens in sequences]
        )

    def _pairs(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1].astype(np.int64) * (len(self._vocabulary) + 1) + tokens[1:]

    def __call__(self, texts: list[bytes]) -> list[tuple[int, list[tuple]]]:
        words = split_words(texts, NOT_ALPHANUMERIC)
        tokens = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        # A match cannot span a bigram that is absent from all templates, so only scan the runs between such bigrams.
        is_boundary = np.ones(len(tokens) + 1, bool)
        is_boundary[1:-1] = ~np.isin(self._pairs(tokens), self._word_pairs)
        is_boundary[words.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        runs = defaultdict(list)
        for run in np.flatnonzero(
            (np.diff(offsets) >= self._shortest) & (tokens[offsets[:-1]] >= 0)
        ):
            row = np.searchsorted(words.bounds, offsets[run], "right") - 1
            runs[row].append(
                (
                    int(offsets[run] - words.bounds[row]),
                    tokens[offsets[run] : offsets[run + 1]].tolist(),
                )
            )
        n_words = np.diff(words.bounds).tolist()
        return [
            (count, self._licences(runs[row]) if row in runs else [])
            for row, count in enumerate(n_words)
        ]

    def _matches(
        self, offset: int, tokens: list[int]
    ) -> Iterator[tuple[int, _MatchChain]]:
        """Yield (template index, match) pairs: full matches for verbatim templates, long maximal ones otherwise."""
        automaton, previous_matches = self._automaton, {}
        for end, (length, state) in enumerate(
            [*automaton.matching_statistics(tokens), (0, 0)], offset + 1
        ):
            current_matches = {}
            while length >= self._shortest:
                for position in automaton.ends[state]:
                    current_matches.setdefault(position, length)
                state = automaton.link[state]
                length = automaton.longest[state]
            for (idx, template_end), size in previous_matches.items():
                min_length = (
                    self._sizes[idx]
                    if self._templates[idx].verbatim
                    else self._min_match
                )
                if (
                    size >= min(min_length, self._sizes[idx])
                    and (idx, template_end + 1) not in current_matches
                ):
                    yield idx, _MatchChain(size, end - 1 - size, end - 1, template_end)
            previous_matches = current_matches

    def _chains(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Return the best chain ending at each match. Expects one template's matches, sorted by end position."""
        chains: list[_MatchChain] = []
        for match in matches:
            best = match
            for previous in reversed(chains):
                if match.start - previous.end > self._max_gap:
                    break
                n_added = min(
                    match.covered,
                    match.end - previous.end,
                    match.reached - previous.reached,
                )
                if n_added > 0:
                    best = max(
                        best,
                        match._replace(
                            covered=previous.covered + n_added, start=previous.start
                        ),
                    )
            chains.append(best)
        return chains

    def _licences(self, runs: list[tuple[int, list[int]]]) -> list[tuple]:
        matches = defaultdict(list)
        for idx, match in (item for run in runs for item in self._matches(*run)):
            matches[idx].append(match)
        detections, candidates = [], []
        for idx, template_matches in matches.items():
            if self._templates[idx].verbatim:
                detections += [(match, idx) for match in template_matches]
            else:
                min_covered = self._min_coverage * self._sizes[idx]
                candidates += [
                    (chain, idx)
                    for chain in self._chains(template_matches)
                    if chain.covered >= min_covered
                ]
        # Related notices share most of their words, so when chains overlap, report the one covering the most words.
        covered_positions: set[int] = set()
        for chain, idx in sorted(
            candidates, key=lambda item: (-item[0].covered, self._sizes[item[1]], item)
        ):
            if covered_positions.isdisjoint(span := range(chain.start, chain.end)):
                covered_positions.update(span)
                detections.append((chain, idx))
        return sorted(
            (
                chain.start,
                chain.end,
                self._templates[i].label,
                self._templates[i].name,
                chain.covered / self._sizes[i],
            )
            for chain, i in detections
        )


def find_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = STANDARD_TEMPLATES,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected ``licences`` for each row, without a shuffle.

    Each detection has zero-based word offsets ``start`` and ``end`` (exclusive), a ``label``, the ``template`` name,
    and ``coverage``, the fraction of template words matched. Matches of at least ``min_match`` words are chained
    across gaps of up to ``max_gap`` words, and a chain is reported if its coverage is at least ``min_coverage``.

    Null or empty texts have zero words. Rows with null ids and duplicate rows each produce an output row. Empty input
    produces empty output, and other columns are ignored.
    """
    scan = map_texts(
        "text",
        _LicenceScanner(templates, min_match, max_gap, min_coverage),
        _SCAN_RESULT_SCHEMA,
    )
    return docs.select("doc_id", inline(array(scan)))
