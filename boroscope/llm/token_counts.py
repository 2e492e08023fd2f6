"""Count tokens per section from a single encoding of the whole document.

Encoding sections separately produces different tokens than the model will see, and the counts do
not add up. Instead, each token keeps its source character span, and the spans are joined to the
sections. Both are sorted within a document, so this is a merge join inside the task with no
shuffle. A token that overlaps multiple sections is allocated by one of the ``ALLOCATION_RULES``:

- ``first``, ``last``: to the section containing its first or last character;
- ``largest``: to the section with the largest character overlap, or the earlier one on a tie;
- ``proportional``: fractionally, by its character overlap with each section.

Sections are given as an array of ``name`` and ``length`` in characters, and are contiguous from the
start of the text. Any remaining text forms a final unnamed section, and sections that extend past
the text are truncated, so a document's counts always sum to its ``doc_tokens``.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    inline,
    length,
    lit,
    split,
    transform,
    when,
)

from boroscope.llm.batches import WorkerSingleton, map_texts, sanitize_utf8_text
from boroscope.llm.bpe import broadcast_codec
from boroscope.llm.codec import Codec
from boroscope.llm.spans import sizes_to_offsets, offsets_to_segment_ids, to_byte_buffer
from boroscope.operators.columns import quoted_col, named_struct

ALLOCATION_RULES = ("first", "last", "largest", "proportional")

_SECTIONS_SCHEMA = "array<struct<name: string, length: int>>"
_MAX_TEXT_LENGTH = 2**31 - 1
_OUTPUT_COLUMN_TYPES = {
    "section": "bigint",
    "name": "string",
    "start": "bigint",
    "end": "bigint",
    "n_tokens": "double",
    "n_crossing": "bigint",
    "doc_tokens": "bigint",
}


def lead_and_paragraphs() -> Column:
    """Build one section per ``text`` line, newline included: ``lead`` first, then ``body``."""
    return transform(
        split("text", "\n"),
        lambda line, index: named_struct(
            name=when(index == 0, "lead").otherwise("body"), length=length(line) + 1
        ),
    )


def concat_fields(
    docs: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate ``fields`` into a ``text`` column and add the matching ``sections``.

    Each field becomes a section named after it, as does each ``separator``. Null fields are empty.
    """
    parts = []
    for name in fields:
        value = coalesce(quoted_col(name), lit(""))
        parts += [("separator", lit(separator)), (name, value)]
    sections = [
        named_struct(name=name, length=length(value)) for name, value in parts[1:]
    ]
    text = concat(*(value for _, value in parts[1:]))
    return docs.withColumns({"text": text, "sections": array(sections)})


def count_by_section(
    docs: DataFrame,
    sections: Column,
    tokenizer: str,
    rule: str = "largest",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row of token counts per document section, with the columns in ``keep``.

    Each row has the ``section`` index, ``name``, ``start``, ``end``, ``n_tokens``, ``n_crossing``
    (tokens shared with other sections) and ``doc_tokens``. A null text is treated as empty, and a
    null or negative length as 0. Without sections, the whole text is the remainder section.
    Duplicate rows are counted separately. The tokenizer must be lossless.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(
            f"Unknown rule {rule!r}; known rules: {', '.join(ALLOCATION_RULES)}"
        )
    remainder = array(named_struct(name=None, length=_MAX_TEXT_LENGTH)).cast(
        _SECTIONS_SCHEMA
    )
    all_sections = coalesce(
        concat(sections.cast(_SECTIONS_SCHEMA), remainder), remainder
    )
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _OUTPUT_COLUMN_TYPES.items()
    )
    passthrough_columns = [
        name for name in keep if name.lower() not in _OUTPUT_COLUMN_TYPES
    ]
    section_counts = map_texts(
        docs,
        partial(
            _count_batch, codec=broadcast_codec(docs.sparkSession, tokenizer), rule=rule
        ),
        f"section array<struct<{fields}>>",
        passthrough_columns,
        [sanitize_utf8_text(), all_sections],
    )
    return section_counts.select(
        *map(quoted_col, passthrough_columns), inline("section")
    )


def _count_batch(
    texts: pa.Array, sections: pa.Array, codec: WorkerSingleton[Codec], rule: str
) -> dict[str, pa.Array]:
    """Count tokens per section, using batch-wide offsets so that one join covers all texts."""
    token_starts, token_ends, text_offsets, doc_tokens = _compute_token_spans(
        texts, codec.get()
    )
    list_offsets = sizes_to_offsets(pc.list_value_length(sections).to_numpy())
    names, lengths = sections.flatten().flatten()
    text_indices = offsets_to_segment_ids(list_offsets)
    cumulative_lengths = sizes_to_offsets(lengths.fill_null(0).to_numpy().clip(0))
    text_starts = text_offsets[text_indices]
    starts = np.minimum(
        text_starts
        + cumulative_lengths[:-1]
        - cumulative_lengths[list_offsets[text_indices]],
        text_offsets[text_indices + 1],
    )
    section_offsets = np.append(starts, text_offsets[-1])
    n_tokens, n_crossing = allocate_tokens(
        token_starts, token_ends, section_offsets, rule
    )

    section_indices = np.arange(len(text_indices)) - list_offsets[text_indices]
    spans = starts - text_starts, section_offsets[1:] - text_starts
    columns = (
        section_indices,
        names,
        *spans,
        n_tokens,
        n_crossing,
        doc_tokens[text_indices],
    )
    is_remainder = section_indices == np.diff(list_offsets)[text_indices] - 1
    output_mask = (
        ~is_remainder | (section_indices == 0) | (starts < section_offsets[1:])
    )
    rows = pa.StructArray.from_arrays(columns, list(_OUTPUT_COLUMN_TYPES)).filter(
        output_mask
    )
    return {
        "section": pa.ListArray.from_arrays(
            sizes_to_offsets(output_mask)[list_offsets], rows
        )
    }


def _compute_token_spans(texts: pa.Array, codec: Codec) -> tuple[np.ndarray, ...]:
    """Return token starts, token ends and text offsets in characters, and token counts per text.

    A character whose bytes are split across tokens is included in each token's span.
    """
    if not codec.is_lossless:
        raise ValueError("Token spans need a tokenizer that keeps every byte of a text")
    token_ids, id_offsets = codec.encode(texts)
    data, text_byte_offsets = to_byte_buffer(texts)
    char_offsets = sizes_to_offsets((data & 0xC0) != 0x80)
    token_byte_offsets = sizes_to_offsets(codec.token_bytes[token_ids])
    return (
        char_offsets[token_byte_offsets[:-1] + 1] - 1,
        char_offsets[token_byte_offsets[1:]],
        char_offsets[text_byte_offsets],
        np.diff(id_offsets),
    )


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, section_offsets: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's allocated token count and its count of boundary-crossing tokens."""
    num_sections = len(section_offsets) - 1
    first_section = np.searchsorted(section_offsets, starts, side="right") - 1
    is_crossing = ends > section_offsets[first_section + 1]
    contained_counts = np.bincount(first_section[~is_crossing], minlength=num_sections)

    starts = starts[is_crossing]
    ends = ends[is_crossing]
    first_section = first_section[is_crossing]
    pair_offsets = sizes_to_offsets(
        np.searchsorted(section_offsets, ends) - first_section
    )
    token_indices = offsets_to_segment_ids(pair_offsets)
    section_indices = (
        first_section[token_indices]
        + np.arange(len(token_indices))
        - pair_offsets[token_indices]
    )
    overlap = np.minimum(ends[token_indices], section_offsets[section_indices + 1])
    overlap -= np.maximum(starts[token_indices], section_offsets[section_indices])
    if rule == "proportional":
        weights = overlap / (ends - starts)[token_indices]
    else:
        largest = np.lexsort((-overlap, token_indices))[pair_offsets[:-1]]
        weights = np.zeros(len(token_indices))
        weights[
            {
                "first": pair_offsets[:-1],
                "last": pair_offsets[1:] - 1,
                "largest": largest,
            }[rule]
        ] = 1
    allocated_counts = contained_counts + np.bincount(
        section_indices, weights, num_sections
    )
    return allocated_counts.astype(float), np.bincount(
        section_indices[overlap > 0], minlength=num_sections
    )
