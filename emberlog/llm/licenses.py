"""Fuzzy matching of licence notices that tolerates substituted names and edited wording.

Each document's words are fed through a suffix automaton built from all templates, which gives the longest
template match ending at each word. Sufficiently long matches that are in order in both the document and
a template are chained, and a chain with enough template coverage is reported as a notice.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from emberlog.llm.batches import with_text_columns
from emberlog.llm.license_texts import PHRASES, TEMPLATES
from emberlog.llm.suffix_automaton import SuffixAutomaton
from emberlog.llm.words import Words, find_hashes

_SCHEMA = (
    "n_words bigint, mentions array<struct<word: bigint, label: string>>, "
    "notices array<struct<start: bigint, end: bigint, label: string, "
    "template_start: int, template_end: int, coverage: double>>, labels array<string>, score double"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    *,
    min_match_words: int = 4,
    max_gap_words: int = 12,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Scan every text for labelled templates and phrases, without a shuffle.

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. Word
    positions are zero-based. Adds `n_words` and:

    - `mentions`: all exact phrase matches, including overlapping ones;
    - `notices`: word spans where matches of at least `min_match_words`, with gaps of at most
      `max_gap_words`, cover at least `min_coverage` of a template. Overlaps are resolved by most
      matched words, then highest coverage, then template order;
    - `labels`: the distinct, sorted labels of all mentions and notices;
    - `score`: 1 if there is a mention, otherwise the highest coverage of any template.

    Null or empty text has no words, no matches and a score of 0. Duplicate rows are scanned separately.
    Input columns with these names are overwritten; others are preserved. Empty input gives empty output.
    """
    scanner = _Scanner(templates, phrases, min_match_words, max_gap_words, min_coverage)
    return with_text_columns(docs, scanner.scan, _SCHEMA)


class _Match(NamedTuple):
    """The longest automaton match ending at word position `end` (exclusive)."""

    end: int
    state: int
    length: int


class _Chain(NamedTuple):
    matched: int
    start: int
    end: int
    template: int
    template_start: int
    template_end: int


class _Scanner:
    def __init__(
        self, templates, phrases, min_match: int, max_gap: int, min_coverage: float
    ):
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.n_templates = len(templates)
        self.labels = [label for label, _ in (*templates, *phrases)]
        words = Words.normalised([text.encode() for _, text in (*templates, *phrases)])
        self.sizes = words.counts.tolist()
        self.seed_words = min([min_match, *self.sizes])
        if self.seed_words < 1:
            raise ValueError("matches, templates and phrases need at least one word")
        self.seeds = np.unique(words.shingles(self.seed_words)[1])
        self.automaton = SuffixAutomaton(
            [words.spell(*bounds) for bounds in pairwise(words.first_words)]
        )
        self.phrases_at = [
            list(self._phrases_ending(state))
            for state in range(len(self.automaton.places))
        ]

    def _phrases_ending(self, state: int) -> Iterator[int]:
        """Yield the IDs of phrases that are suffixes of the longest word sequence in `state`."""
        for suffix_state in self.automaton.suffix_states(state):
            for sequence_id in self.automaton.whole_sequences[suffix_state]:
                if sequence_id >= self.n_templates:
                    yield sequence_id

    def scan(self, texts: list[bytes]) -> dict:
        words = Words.normalised(texts)
        results = {
            name: [[]] * len(texts) for name in ("mentions", "notices", "labels")
        }
        scores = np.zeros(len(texts))
        for doc_idx, matches in self._matches(words).items():
            mentions = sorted(
                (match.end - self.sizes[phrase_id], self.labels[phrase_id])
                for match in matches
                for phrase_id in self.phrases_at[match.state]
                if self.sizes[phrase_id] <= match.length
            )
            chains = list(self._chains(matches))
            notices = sorted(self._notices(chains))
            results["mentions"][doc_idx], results["notices"][doc_idx] = (
                mentions,
                notices,
            )
            results["labels"][doc_idx] = sorted(
                {mention[1] for mention in mentions} | {span[2] for span in notices}
            )
            scores[doc_idx] = (
                1 if mentions else max(map(self._coverage, chains), default=0)
            )
        return {"n_words": words.counts, "score": scores, **results}

    def _matches(self, words: Words) -> dict[int, list[_Match]]:
        """Return each text's matching statistics for matches of at least `seed_words` words.

        These matches consist entirely of seed shingles, so regions without seeds are skipped.
        """
        shingle_starts, hashes = words.shingles(self.seed_words)
        seed_starts = shingle_starts[find_hashes(hashes, self.seeds)[0]]
        boundaries = (
            np.flatnonzero(
                (np.diff(seed_starts) > 1) | (np.diff(words.owners[seed_starts]) > 0)
            )
            + 1
        )
        matches = defaultdict(list)
        for segment in filter(len, np.split(seed_starts, boundaries)):
            start = int(segment[0])
            doc_idx = int(words.owners[segment[0]])
            statistics = self.automaton.matching_statistics(
                words.spell(start, segment[-1] + self.seed_words)
            )
            for end, (state, length) in enumerate(
                statistics, start - int(words.first_words[doc_idx]) + 1
            ):
                if length >= self.seed_words:
                    matches[doc_idx].append(_Match(end, state, length))
        return matches

    def _runs(self, matches: list[_Match]) -> Iterator[_Chain]:
        """Yield each maximal match against each template as a single-match chain.

        Templates share text, so a longer match in one template must not mask matches in the others.
        """
        runs_by_end = (
            (end, self.automaton.runs_by_place(state, length, self.seed_words))
            for end, state, length in [*matches, _Match(0, 0, 0)]
        )
        for (end, runs), (next_end, next_runs) in pairwise(runs_by_end):
            for (template_id, template_end), length in runs.items():
                if next_end == end + 1 and (template_id, template_end + 1) in next_runs:
                    continue
                if template_id < self.n_templates and length >= min(
                    self.min_match, self.sizes[template_id]
                ):
                    yield _Chain(
                        length,
                        end - length,
                        end,
                        template_id,
                        template_end - length,
                        template_end,
                    )

    def _chains(self, matches: list[_Match]) -> Iterator[_Chain]:
        """Yield the best chain ending at each occurrence of a maximal match in a template."""
        active_chains = defaultdict(list)
        for current in sorted(self._runs(matches), key=lambda run: run.start):
            previous = [
                chain
                for chain in active_chains[current.template]
                if current.start - chain.end <= self.max_gap
            ]
            best_chain = max(
                [current, *(self._joined(chain, current) for chain in previous)]
            )
            active_chains[current.template] = [*previous, best_chain]
            yield best_chain

    def _joined(self, first: _Chain, second: _Chain) -> _Chain:
        """Merge the chains if `second` extends `first` within the gap limit; otherwise return `second`."""
        n_added = min(
            second.matched,
            second.end - first.end,
            second.template_end - first.template_end,
        )
        if n_added <= 0 or second.template_start - first.template_end > self.max_gap:
            return second
        return first._replace(
            matched=first.matched + n_added,
            end=second.end,
            template_end=second.template_end,
        )

    def _coverage(self, chain: _Chain) -> float:
        return chain.matched / self.sizes[chain.template]

    def _notices(self, chains: list[_Chain]) -> Iterator[tuple]:
        covered_positions = set()
        for chain in sorted(
            chains,
            key=lambda chain: (-chain.matched, -self._coverage(chain), chain.template),
        ):
            coverage = self._coverage(chain)
            span = range(chain.start, chain.end)
            if coverage >= self.min_coverage and covered_positions.isdisjoint(span):
                covered_positions.update(span)
                label = self.labels[chain.template]
                yield chain.start, chain.end, label, chain.template_start, chain.template_end, coverage
