"""Word shingle sets and their MinHash signatures.

Texts are lowercased and split on whitespace. A text with fewer words than the shingle width yields
one shingle of all its words. A null text or a text without words yields one empty shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boroscope.llm.spans import (
    GOLDEN_GAMMA,
    Texts,
    mix64,
    ngrams,
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_duplicate_pairs,
)

SIGNATURE_LENGTH = 128
SKETCH_BITS = 4

_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


@dataclass(frozen=True)
class ShingleSets:
    """Sets of distinct 64-bit shingle hashes. Set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build the shingle set of each text."""
        batch = Texts(pc.utf8_lower(texts))
        words = batch.words()
        text_indices = offsets_to_segment_ids(words.bounds)
        has_words = np.diff(words.bounds) > 0
        hashes, is_shingle = ngrams(batch.hashes(words), text_indices, width)
        is_shingle[words.bounds[:-1][has_words]] = True
        hashes = hashes[is_shingle]
        text_indices = text_indices[is_shingle]
        duplicates = find_duplicate_pairs(hashes, text_indices)[1]
        sizes = np.bincount(np.delete(text_indices, duplicates), minlength=len(batch))
        padded_hashes = np.insert(
            np.delete(hashes, duplicates),
            sizes_to_offsets(sizes)[:-1][~has_words],
            GOLDEN_GAMMA,
        )
        return cls(padded_hashes, sizes_to_offsets(np.maximum(sizes, 1)))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def part(self, start: int, end: int) -> "ShingleSets":
        """Return the sets from index ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.bounds[start : end + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per set. Equal sets have equal checksums."""
        terms = self.hashes, mix64(self.hashes)
        return np.column_stack(
            [np.add.reduceat(term, self.bounds[:-1]) for term in terms]
        )

    def signatures(self) -> np.ndarray:
        """Return one MinHash signature row per set.

        Two rows match at a given position with probability equal to the sets' Jaccard similarity.
        """
        hashes32 = self.hashes.astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(hashes32 * factor, self.bounds[:-1])
            for factor in _MULTIPLIERS
        ]
        return np.column_stack(min_hashes)

    def jaccard(self, other: "ShingleSets", block_size: int = 2_048) -> np.ndarray:
        """Return the Jaccard similarity matrix of these sets (rows) and ``other`` (columns)."""
        if other is self:
            distinct, counts = np.unique(self.hashes, return_counts=True)
            common = distinct[counts > 1]
        else:
            common = np.intersect1d(self.hashes, other.hashes)
        intersection_sizes = np.zeros((len(self.sizes), len(other.sizes)))
        for left, right in zip(
            self._incidence(common, block_size), other._incidence(common, block_size)
        ):
            intersection_sizes += left @ right.T
        if other is self:
            np.fill_diagonal(intersection_sizes, self.sizes)
        return intersection_sizes / (
            self.sizes[:, None] + other.sizes - intersection_sizes
        )

    def _incidence(self, shingles: np.ndarray, block_size: int) -> Iterator[np.ndarray]:
        """Yield the incidence matrix for sorted ``shingles``, ``block_size`` columns at a time."""
        order = np.argsort(self.hashes)
        hashes = self.hashes[order]
        set_indices = offsets_to_segment_ids(self.bounds)[order]
        for start in range(0, len(shingles), block_size):
            block = shingles[start : start + block_size]
            hash_range = slice(
                hashes.searchsorted(block[0]), hashes.searchsorted(block[-1], "right")
            )
            columns = block.searchsorted(hashes[hash_range])
            is_match = block[columns] == hashes[hash_range]
            matrix = np.zeros((len(self.sizes), len(block)), np.float32)
            matrix[set_indices[hash_range][is_match], columns[is_match]] = 1
            yield matrix


def build_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the lowest ``SKETCH_BITS`` bits of each MinHash value into byte rows, by bit plane."""
    planes = [np.packbits(signatures >> bit & 1, axis=1) for bit in range(SKETCH_BITS)]
    return np.hstack(planes)


def count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count matching values per sketch pair. Inputs are 64-bit words shaped (plane, word, pair)."""
    mismatches = np.bitwise_or.reduce(left ^ right, axis=0)
    return SIGNATURE_LENGTH - np.bitwise_count(mismatches).sum(axis=0, dtype=np.int16)
