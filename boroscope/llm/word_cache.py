"""Memoize an expensive per-word function, using arrays rather than Python objects."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boroscope.llm.spans import Spans, Texts

MAX_BYTES = 40 * 2**20


class WordCache:
    """A cache for the results of a single string-to-bytes function, cleared when full.

    Entries are looked up by hash and verified against the word, so a collision is just a miss.
    """

    def __init__(self, max_bytes: int = MAX_BYTES):
        self._max_bytes = max_bytes
        self._clear()

    def look_up(self, words: pa.Array, compute: Callable[[str], bytes]) -> pa.Array:
        """Return each word's value, computing cache misses. Words must be unique and non-empty."""
        arrays = self._hashes, self._entries, self._words, self._values
        if sum(array.nbytes for array in arrays) > self._max_bytes:
            self._clear()
        texts = Texts(words)
        hashes = texts.hashes(
            Spans(texts.bounds[:-1], texts.bounds[1:], np.arange(len(words) + 1))
        )
        order = np.argsort(hashes)
        hashes, words = hashes[order], words.take(order)

        positions = np.searchsorted(self._hashes, hashes)
        entries = self._entries[positions]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        entries[misses] = len(self._words) + np.arange(len(misses))
        values = pa.array(map(compute, words.take(misses).to_pylist()), pa.binary())
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._values = pa.concat_arrays([self._values, values])
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._entries = np.insert(self._entries, positions[misses], entries[misses])
        return self._values.take(entries[np.argsort(order)])

    def _clear(self) -> None:
        """Reset to a single sentinel entry with the maximum hash, so searches stay in bounds."""
        self._hashes, self._entries = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._words, self._values = pa.array([""]), pa.array([b""])
