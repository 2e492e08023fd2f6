"""Words, lines and n-grams of a batch of texts, as NumPy arrays over its UTF-8 bytes.

A corpus has far too many words to allocate a Python or JVM object for each. Instead, a word is
represented by two offsets and a 64-bit hash, and every operation is vectorized over the batch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes, invert: bool = False) -> bytes:
    """Build a byte lookup table with 1 for ``members`` and 0 elsewhere, flipped if ``invert``."""
    return bytes((value in members) != invert for value in range(256))


CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_CHARACTER_STARTS = byte_class(CONTINUATION_BYTES, invert=True)
_WORD_BYTES = byte_class(WHITE_SPACE, invert=True)
_LINE_BYTES = byte_class(b"\n", invert=True)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively, so that each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of ``items``, split at ``offsets``."""
    items = np.ascontiguousarray(items)
    byte_offsets = np.asarray(offsets, np.int64) * (items.nbytes // max(len(items), 1))
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(items.reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts:
    """A batch of texts in one buffer, each followed by a newline. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        data, self.bounds = to_byte_buffer(terminated)
        self.data = data.tobytes()

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def flags(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``byte_class`` table."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes per text that match a ``byte_class``, including the trailing newline."""
        return np.add.reduceat(self.flags(byte_table), self.bounds[:-1], dtype=np.int64)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts, ends = edges.reshape(-1, 2).T.copy()
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Return the spans of words, delimited by ASCII whitespace."""
        return self.runs(self.flags(_WORD_BYTES))

    def lines(self) -> Spans:
        """Return the spans of non-empty lines."""
        return self.runs(self.flags(_LINE_BYTES))

    def character_offsets(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the buffer to character offsets within the given texts."""
        continuations = np.flatnonzero(~self.flags(_CHARACTER_STARTS))
        text_starts = self.bounds - np.searchsorted(continuations, self.bounds)
        return (
            byte_offsets
            - np.searchsorted(continuations, byte_offsets)
            - text_starts[text_indices]
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        if not len(spans.starts):
            return np.zeros(0, np.uint64)
        block_offsets = sizes_to_offsets((spans.ends - spans.starts + 7) >> 3)
        span_indices = offsets_to_segment_ids(block_offsets)
        block_indices = np.arange(len(span_indices)) - block_offsets[span_indices]
        byte_offsets = spans.starts[span_indices] + (block_indices << 3)
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(7), strides=(1,)
        )
        blocks = (
            uint64_view[byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(spans.ends[span_indices] - byte_offsets, 8)]
        )
        block_hashes = mix64(
            blocks + (block_indices + 1).astype(np.uint64) * GOLDEN_GAMMA
        )
        lengths = (spans.ends - spans.starts).astype(np.uint64)
        return mix64(np.add.reduceat(block_hashes, block_offsets[:-1]) + lengths)


def ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``width``-gram starting at each word, and a mask of complete ones."""
    combined = hashes.copy()
    is_complete = np.ones(len(hashes), bool)
    for shift in range(1, width):
        is_complete[-shift:] = False
        is_complete[:-shift] = text_indices[shift:] == text_indices[:-shift]
        combined *= GOLDEN_GAMMA
        combined[:-shift] += hashes[shift:] * is_complete[:-shift]
    return mix64(combined), is_complete


def find_duplicate_pairs(
    hashes: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs chaining equal hashes within a segment: n occurrences give n - 1 pairs."""
    keys = hashes + segment_ids.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicates], order[duplicates + 1]
