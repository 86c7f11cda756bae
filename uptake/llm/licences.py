"""Detect licences in text by exact name matching and fuzzy template matching.

Names and templates share one suffix automaton, so each text is scanned in a single pass. Names must
match in full. For templates, long matches are chained in template order, allowing gaps such as a
filled-in copyright holder or an omitted clause, to find the span with the highest coverage.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from uptake.llm.documents import iter_values, temp_column_names, text_bytes
from uptake.llm.suffix_automaton import SuffixAutomaton

FINDINGS_SCHEMA = (
    "n_words long, n_mentions long, first_mention long, last_mention long, "
    "mentioned array<string>, labels array<string>, score double, "
    "spans array<struct<label: string, start: long, end: long, coverage: double>>"
)

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_WORD_BYTES = bytes(
    (
        code
        if code > 127 or chr(code) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for code in range(256)
).lower()


class LicencePattern(NamedTuple):
    """A licence name or template, and the label assigned when it matches."""

    label: str
    text: str


LICENCE_NAMES = (
    LicencePattern("gpl", "GNU General Public License"),
    LicencePattern("apache", "Apache License"),
    LicencePattern("cc-by", "CC BY"),
    LicencePattern("mit", "MIT License"),
)


class _MatchChain(NamedTuple):
    """Chained matches spanning `start` to `end` in the text, with `covered` template words."""

    covered: int
    start: int
    end: int
    template_end: int


def load_bundled_templates() -> list[LicencePattern]:
    """Load the licence notices in `licence_texts/`, labelled by file name up to the first dot."""
    files = (resources.files(__package__) / "licence_texts").iterdir()
    return sorted(
        LicencePattern(file.name.split(".")[0], file.read_text("utf-8"))
        for file in files
    )


def split_words(text: bytes) -> list[bytes]:
    """Tokenize UTF-8 text into runs of alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_BYTES).split()


class LicenceScanner:
    """Scan text for licence names and templates, with configurable match thresholds.

    A match needs at least `min_match` words, unless it is a whole template. Chained matches are at
    most `max_gap` words apart in the text. A chain is labelled if it covers `min_coverage` of its
    template, or at least `enough_words` words, such as one paragraph of a longer notice.
    """

    def __init__(
        self,
        names: Sequence[LicencePattern] = LICENCE_NAMES,
        templates: Sequence[LicencePattern] | None = None,
        min_match: int = 4,
        max_gap: int = 40,
        min_coverage: float = 0.7,
        enough_words: int = 25,
    ):
        patterns = [
            *names,
            *(load_bundled_templates() if templates is None else templates),
        ]
        pattern_words = [split_words(pattern.text.encode()) for pattern in patterns]
        if min_match < 1 or not all(pattern_words):
            raise ValueError("names, templates and matches need at least one word")
        self._automaton = SuffixAutomaton(pattern_words)
        self._labels = [pattern.label for pattern in patterns]
        self._sizes = [len(words) for words in pattern_words]
        self._names = len(names)
        self._needed = [
            size if pattern_id < len(names) else min(size, min_match)
            for pattern_id, size in enumerate(self._sizes)
        ]
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._enough_words = enough_words

    def scan(self, text: bytes) -> tuple:
        """Scan one text and return a tuple matching `FINDINGS_SCHEMA`."""
        words = split_words(text)
        mention_starts, mentioned, chains = [], set(), []
        for pattern_id, matches in self._matches(words).items():
            if pattern_id < self._names:
                mention_starts += [start for start, _ in matches]
                mentioned.add(self._labels[pattern_id])
            else:
                chains += [(chain, pattern_id) for chain in self._chains(matches)]
        spans = self._spans(chains)
        return (
            len(words),
            len(mention_starts),
            min(mention_starts, default=None),
            max(mention_starts, default=None),
            sorted(mentioned),
            sorted(mentioned | {label for label, *_ in spans}),
            max(
                (
                    chain.covered / self._sizes[pattern_id]
                    for chain, pattern_id in chains
                ),
                default=0.0,
            ),
            spans,
        )

    def _matches(self, words: list[bytes]) -> dict[int, dict[tuple[int, int], int]]:
        """Return each pattern's maximal match lengths, keyed by (text start, pattern start)."""
        min_length = min(self._needed, default=1)
        matches = defaultdict(dict)
        for end, state, max_length in self._automaton.matching_statistics(
            words, min_length
        ):
            occurrences = self._automaton.places(state, max_length, min_length)
            for (pattern_id, pattern_end), length in occurrences.items():
                if length >= self._needed[pattern_id]:
                    matches[pattern_id][end - length, pattern_end - length] = length
        return matches

    def _chains(self, matches: dict[tuple[int, int], int]) -> Iterator[_MatchChain]:
        """Yield the highest-coverage chain ending at each match."""
        active_chains = []
        for (start, template_start), length in sorted(matches.items()):
            end = start + length
            template_end = template_start + length
            active_chains = [
                chain for chain in active_chains if chain.end + self._max_gap >= start
            ]
            best = _MatchChain(length, start, end, template_end)
            for chain in active_chains:
                gain = min(length, end - chain.end, template_end - chain.template_end)
                if gain > 0:
                    best = max(
                        best,
                        _MatchChain(
                            chain.covered + gain, chain.start, end, template_end
                        ),
                    )
            active_chains.append(best)
            yield best

    def _spans(
        self, chains: list[tuple[_MatchChain, int]]
    ) -> list[tuple[str, int, int, float]]:
        """Return labelled spans for qualifying chains, keeping the best match per passage."""
        candidates = []
        for chain, pattern_id in chains:
            size = self._sizes[pattern_id]
            is_excerpt = chain.covered < self._min_coverage * size
            if not is_excerpt or chain.covered >= self._enough_words:
                # Rank excerpts by matched words to avoid favouring the shortest similar template.
                expected = chain.covered / self._min_coverage if is_excerpt else size
                candidates.append(
                    (
                        expected - 2 * chain.covered,
                        -chain.covered,
                        size,
                        chain,
                        pattern_id,
                    )
                )
        spans, used_positions = [], set()
        for *_, chain, pattern_id in sorted(candidates):
            positions = range(chain.start, chain.end)
            if 2 * len(used_positions.intersection(positions)) < len(positions):
                used_positions.update(positions)
                coverage = chain.covered / self._sizes[pattern_id]
                spans.append(
                    (self._labels[pattern_id], chain.start, chain.end, coverage)
                )
        return sorted(spans, key=lambda span: span[1])


def scan_licences(docs: DataFrame, scanner: LicenceScanner | None = None) -> DataFrame:
    """Add the `FINDINGS_SCHEMA` columns without a shuffle. Positions are zero-based word offsets.

    Mentions are occurrences of licence names, `spans` are passages that match a template, and
    `labels` combines the labels of both. `score` is the highest template coverage of any single
    chain. Null or empty text has no words, no labels, null positions and a score of 0.
    """
    scanner = scanner or LicenceScanner()
    schema = StructType.fromDDL(FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def licence_findings(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.scan(text) for text in iter_values(texts)], arrow_type)

    [findings_col] = temp_column_names(docs, "found")
    scanned = docs.withColumn(findings_col, licence_findings(text_bytes()))
    return scanned.withColumns(
        {name: F.col(findings_col)[name] for name in schema.names}
    ).drop(findings_col)
