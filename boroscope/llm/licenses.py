"""Detect license texts and notices in documents, reporting each match's coverage and position.

Templates are reduced to winnowed fingerprints (Schleimer, Wilkerson and Aiken, 2003) of their word
trigrams and stored in an inverted index. Every document trigram is looked up, so any shared run of
``NGRAM_SIZE + WINNOW_WINDOW - 1`` words produces a hit, as does a shorter template that appears in
full. Hits for one template on nearby diagonals form a candidate, which is then verified word by
word with a banded alignment.

Words are runs of letters and digits; case, punctuation and line breaks are ignored. Rows are
scanned independently, so there is no shuffle and duplicate rows produce duplicate results.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from boroscope.llm.alignment import align
from boroscope.llm.batches import WorkerSingleton, map_texts
from boroscope.llm.license_notices import build_notice_templates, license_texts
from boroscope.llm.spans import Spans, Texts, byte_class, ngrams, offsets_to_segment_ids

NGRAM_SIZE = 3
WINNOW_WINDOW = 4
ALIGNMENT_BAND = 16
MAX_TEMPLATE_BYTES = 2**25

_PREFILTER_BITS = 22
_WORD_BYTES = byte_class(bytes(b for b in range(256) if b > 0x7F or chr(b).isalnum()))
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.int64(),
    }
)
_MATCHES_SCHEMA = (
    "licenses array<struct<license: string, coverage: double, start: bigint, end: bigint, "
    "score: bigint>>"
)


class _Template(NamedTuple):
    license: str
    words: np.ndarray
    required: frozenset[int]


class _Match(NamedTuple):
    license: str
    coverage: float
    first_word: int
    last_word: int
    score: int


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    min_coverage: float = 0.7,
    keep: Sequence[str] | None = None,
    passage_words: int = 30,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) and a ``licenses`` array of matches in text order.

    Each match has the ``license``, its ``coverage`` of the template's words, zero-based ``start``
    and ``end`` character offsets, and its alignment ``score``. When matches overlap, the best one
    is kept. Texts without a match, including null and empty texts, get an empty array.

    A match must cover ``min_coverage`` of its template or contain a passage from it, such as a
    grant without the warranty. A passage is ``passage_words`` matched words that make up at least
    ``min_coverage`` of their span in both the template and the text. The reported ``coverage`` is
    still relative to the whole template.

    ``templates`` are (license, text) pairs and default to the common notices and license texts.
    Template words in braces are required for a match.
    """
    templates = (
        build_notice_templates() + license_texts()
        if templates is None
        else list(templates)
    )
    if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"Templates go to every task, and may have {MAX_TEMPLATE_BYTES} bytes"
        )
    index = WorkerSingleton(
        docs.sparkSession, _TemplateIndex, templates, min_coverage, passage_words
    )
    return map_texts(
        docs, lambda texts: {"licenses": index.get().scan(texts)}, _MATCHES_SCHEMA, keep
    )


def winnow(ngram_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return fingerprint positions, selecting the rightmost minimum hash in each window."""
    reversed_windows = sliding_window_view(ngram_hashes, window)[:, ::-1]
    return np.unique(
        np.arange(len(reversed_windows)) + window - 1 - reversed_windows.argmin(axis=1)
    )


def _words(values: pa.Array) -> tuple[Texts, Spans]:
    texts = Texts(pc.ascii_lower(values))
    is_word_byte = texts.flags(_WORD_BYTES).copy()
    # Treat U+0080 to U+00BF and U+2000 to U+2FFF (spaces, quotes, dashes, symbols) as separators.
    data = np.frombuffer(texts.data, np.uint8)
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return texts, texts.runs(is_word_byte)


class _TemplateIndex:
    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_coverage: float,
        passage_words: int,
    ):
        self._min_coverage = min_coverage
        self._passage_words = passage_words
        self._templates = [self._parse(*template) for template in templates]
        self._postings = defaultdict(list)
        for template_id, (_, words, _) in enumerate(self._templates):
            ngram_hashes, is_complete = ngrams(words, np.zeros(len(words)), NGRAM_SIZE)
            # Index every trigram of a short notice; otherwise one changed word could cause a miss.
            for pos in winnow(
                ngram_hashes[is_complete],
                min(WINNOW_WINDOW, 1 + len(words) // (4 * WINNOW_WINDOW)),
            ):
                self._postings[int(ngram_hashes[pos])].append((template_id, int(pos)))
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[
            [ngram_hash >> 64 - _PREFILTER_BITS for ngram_hash in self._postings]
        ] = True

    @staticmethod
    def _parse(license_id: str, template: str) -> _Template:
        texts, words = _words(pa.array(re.split(r"\{([^{}]*)\}", template)))
        if len(words.starts) < NGRAM_SIZE:
            raise ValueError(
                f"A template of {license_id} has fewer than {NGRAM_SIZE} words"
            )
        required_positions = np.flatnonzero(offsets_to_segment_ids(words.bounds) % 2)
        return _Template(
            license_id, texts.hashes(words), frozenset(required_positions.tolist())
        )

    def scan(self, values: pa.Array) -> pa.Array:
        """Return the list of license matches for each text."""
        texts, words = _words(values)
        hashes = texts.hashes(words)
        text_ids = offsets_to_segment_ids(words.bounds)
        match_rows = []
        for text_id, diagonals in self._hits(hashes, text_ids, words.bounds).items():
            text_words = hashes[words.bounds[text_id] : words.bounds[text_id + 1]]
            match_rows += [
                (text_id, *match) for match in self._matches(text_words, diagonals)
            ]

        match_text_ids, license_ids, coverage, first_word, last_word, score = (
            np.array([match[field_index] for match in match_rows], dtype)
            for field_index, dtype in enumerate((int, object, float, int, int, int))
        )
        start = texts.character_offsets(
            words.starts[words.bounds[match_text_ids] + first_word], match_text_ids
        )
        end = texts.character_offsets(
            words.ends[words.bounds[match_text_ids] + last_word], match_text_ids
        )
        columns = [pa.array(license_ids, pa.string()), coverage, start, end, score]
        matches = pa.StructArray.from_arrays(columns, type=_MATCH_TYPE)
        return pa.ListArray.from_arrays(
            np.searchsorted(match_text_ids, range(len(texts) + 1)), matches
        )

    def _hits(
        self, hashes: np.ndarray, text_ids: np.ndarray, bounds: np.ndarray
    ) -> dict[int, dict[int, set[int]]]:
        """Return each hit's diagonal (the template's implied start word), by text and template."""
        ngram_hashes, is_complete = ngrams(hashes, text_ids, NGRAM_SIZE)
        hits = defaultdict(lambda: defaultdict(set))
        for pos in np.flatnonzero(
            is_complete & self._sieve[ngram_hashes >> np.uint64(64 - _PREFILTER_BITS)]
        ):
            text_id = int(text_ids[pos])
            for template_id, template_pos in self._postings.get(
                int(ngram_hashes[pos]), ()
            ):
                hits[text_id][template_id].add(
                    int(pos - bounds[text_id]) - template_pos
                )
        return hits

    def _matches(
        self, text_words: np.ndarray, diagonals: dict[int, set[int]]
    ) -> list[_Match]:
        """Select non-overlapping matches, realigning the remainder of any partly overlapped one."""
        candidates = list(self._aligned(text_words, diagonals))
        selected = _select_non_overlapping(candidates)
        is_unmatched = np.ones(len(text_words), bool)
        for match in selected:
            is_unmatched[match.first_word : match.last_word + 1] = False
        if all(
            is_unmatched[m.first_word : m.last_word + 1].sum() < self._passage_words
            for m in candidates
        ):
            return selected
        return _select_non_overlapping(
            [*selected, *self._aligned(text_words * is_unmatched, diagonals)]
        )

    def _aligned(
        self, text_words: np.ndarray, diagonals: dict[int, set[int]]
    ) -> Iterator[_Match]:
        for template_id, starts in diagonals.items():
            template = self._templates[template_id]
            for min_diagonal, max_diagonal in _find_alignment_bands(
                sorted(starts), len(template.words)
            ):
                yield from self._in_band(
                    template, text_words, min_diagonal, max_diagonal
                )

    def _in_band(
        self,
        template: _Template,
        text_words: np.ndarray,
        min_diagonal: int,
        max_diagonal: int,
    ) -> Iterator[_Match]:
        """Yield matches in a band, searching both sides of each alignment for further passages."""
        license_id, template_words, required_positions = template
        pending_spans = [(max(min_diagonal, 0), max_diagonal + len(template_words))]
        while pending_spans:
            start, end = pending_spans.pop()
            span_words = set(text_words[start:end].tolist())
            present_positions = [
                pos
                for pos, word in enumerate(template_words.tolist())
                if word in span_words
            ]
            if not (
                self._enough(len(present_positions), len(template_words))
                and required_positions.issubset(present_positions)
            ):
                continue
            score, pairs = align(
                template_words,
                text_words[start:end],
                min_diagonal - start,
                max_diagonal - start,
            )
            if not pairs or not self._enough(len(pairs), len(template_words)):
                continue
            first_word = start + pairs[0][1]
            last_word = start + pairs[-1][1]
            pending_spans += [(start, first_word), (last_word + 1, end)]
            coverage = len(pairs) / len(template_words)
            if required_positions.issubset(pos for pos, _ in pairs) and (
                coverage >= self._min_coverage
                or self._has_passage(pairs, required_positions)
            ):
                yield _Match(license_id, coverage, first_word, last_word, score)

    def _enough(self, num_matched: int, template_length: int) -> bool:
        return (
            num_matched / template_length >= self._min_coverage
            or num_matched >= self._passage_words
        )

    def _has_passage(
        self, pairs: list[tuple[int, int]], required_positions: frozenset[int]
    ) -> bool:
        """Check for a densely matched passage, with no gaps between adjacent required words.

        This rejects other licenses that share scattered legal phrases or insert a word in the name.
        """
        text_positions = dict(pairs)
        if any(
            text_positions[pos + 1] - text_positions[pos] > 1
            for pos in required_positions
            if pos + 1 in required_positions
        ):
            return False
        return any(
            self._passage_words / (max(last[0] - first[0], last[1] - first[1]) + 1)
            >= self._min_coverage
            for first, last in zip(pairs, pairs[self._passage_words - 1 :])
        )


def _find_alignment_bands(
    diagonals: list[int], template_length: int
) -> Iterator[tuple[int, int]]:
    """Yield one band per cluster of diagonals, each too narrow for two copies of the template."""
    margin = min(ALIGNMENT_BAND, template_length // 2)
    min_diagonal = max_diagonal = diagonals[0]
    for diagonal in diagonals[1:]:
        if diagonal - min_diagonal >= template_length - margin:
            yield min_diagonal - margin, max_diagonal + margin
            min_diagonal = diagonal
        max_diagonal = diagonal
    yield min_diagonal - margin, max_diagonal + margin


def _select_non_overlapping(matches: Iterable[_Match]) -> list[_Match]:
    """Greedily select the best non-overlapping matches and return them in text order."""
    covered_positions, selected = set(), []
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.license, m.first_word)
    ):
        span = range(match.first_word, match.last_word + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)
