"""Document-level text statistics for the quality rules and the quality classifier.

Words are delimited by ASCII whitespace. A null text is treated as empty, and all counts of an
empty text are 0.
"""

from collections.abc import Sequence
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boroscope.llm.batches import map_texts
from boroscope.llm.spans import (
    CONTINUATION_BYTES,
    WHITE_SPACE,
    Spans,
    Texts,
    byte_class,
    ngrams,
    offsets_to_segment_ids,
    find_duplicate_pairs,
)

REPEAT_WINDOW = 3

# Maps each character count column to the leading bytes of the characters it counts.
_CHARACTER_COUNTS = {
    "word_chars": byte_class(WHITE_SPACE + CONTINUATION_BYTES, invert=True),
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(ascii_uppercase.encode()),
    "n_digits": byte_class(digits.encode()),
    "n_stops": byte_class(b".?"),
    "n_pauses": byte_class(b",;:"),
    "n_exclamations": byte_class(b"!"),
}
_WORD_COUNTS = ("n_words", "n_distinct_words", "n_doubled_words", "n_repeat_words")
_LINE_COUNTS = ("n_lines", "n_dup_lines")
COUNT_COLUMNS = (*_WORD_COUNTS, *_LINE_COUNTS, *_CHARACTER_COUNTS)


def with_counts(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Return the ``keep`` columns (all by default) with ``COUNT_COLUMNS`` added.

    ``n_doubled_words`` counts words equal to the previous word. ``n_repeat_words`` counts words in
    a trigram that occurs more than once in the text. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line.
    """
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return map_texts(docs, _compute_counts, schema, keep)


def with_word_count(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add only ``n_words``, which is much cheaper than computing all counts."""
    return map_texts(docs, _count_words, "n_words bigint", keep)


def _count_words(values: pa.Array) -> dict[str, np.ndarray]:
    return {"n_words": np.diff(Texts(values).words().bounds)}


def _compute_counts(values: pa.Array) -> dict[str, np.ndarray]:
    texts = Texts(values)
    words = texts.words()
    char_counts = {
        name: texts.count(byte_table) for name, byte_table in _CHARACTER_COUNTS.items()
    }
    text_indices = {
        **_get_word_text_indices(texts, words),
        **_get_line_text_indices(texts, words),
    }
    return char_counts | {
        name: np.bincount(indices, minlength=len(texts))
        for name, indices in text_indices.items()
    }


def _get_word_text_indices(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    """Map each word count column to the text index of every word it counts."""
    hashes = texts.hashes(words)
    text_indices = offsets_to_segment_ids(words.bounds)
    ngram_hashes, is_complete = ngrams(hashes, text_indices, REPEAT_WINDOW)
    repeat_starts = np.flatnonzero(is_complete)[
        np.concatenate(
            find_duplicate_pairs(ngram_hashes[is_complete], text_indices[is_complete])
        )
    ]
    in_repeat = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WINDOW):
        in_repeat[repeat_starts + shift] = True
    return {
        "n_words": text_indices,
        "n_distinct_words": np.delete(
            text_indices, find_duplicate_pairs(hashes, text_indices)[1]
        ),
        "n_doubled_words": text_indices[1:][
            (np.diff(hashes) == 0) & (np.diff(text_indices) == 0)
        ],
        "n_repeat_words": text_indices[in_repeat],
    }


def _get_line_text_indices(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    """Map each line count column to the text index of every line it counts."""
    lines = texts.lines()
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    hashes = texts.hashes(lines)[has_words]
    text_indices = offsets_to_segment_ids(lines.bounds)[has_words]
    return {
        "n_lines": text_indices,
        "n_dup_lines": text_indices[find_duplicate_pairs(hashes, text_indices)[1]],
    }
