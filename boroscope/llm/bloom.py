"""Blocked Bloom filters built and probed using only DataFrame functions.

The high bits of a 64-bit hash select a block, and the low bits select ``NUM_PROBES`` of its 64
bits to set. Each task populates its own blocks, which the aggregation then merges. The filter is
first built sparsely over a very large block space, so the row count is not needed in advance. It
is then folded down to fit its contents, capped at ``max_bytes``. A more saturated filter has more
false positives but still no false negatives.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from boroscope.llm.scratch import Scratch

NUM_PROBES = 4
HASHES_PER_BLOCK = 4
MAX_BYTES = 2**28
_PAGE_BITS = 8
_PAGE_BLOCKS = 2**_PAGE_BITS


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``block_count`` blocks, stored as one array of blocks per page."""

    pages: DataFrame | None
    block_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        hash_col: Column,
        scratch: Scratch,
        min_hits: int = 1,
        max_bytes: int = MAX_BYTES,
    ) -> "BloomFilter":
        """Build a filter containing every hash that occurs in at least ``min_hits`` rows.

        Rows are counted per block, and blocks below ``min_hits`` are cleared. A few other hashes
        may match as false positives.
        """
        populated_blocks, metrics = scratch.store_measured(
            df.groupBy(_block(hash_col).alias("block"))
            .agg(
                bit_or(_build_probe_mask(hash_col)).alias("bits"),
                count("*").alias("hits"),
            )
            .filter(col("hits") >= min_hits),
            blocks=count("*"),
        )
        if not metrics["blocks"]:
            return cls(None, 0)
        required_pages = math.ceil(metrics["blocks"] / HASHES_PER_BLOCK / _PAGE_BLOCKS)
        block_count = _PAGE_BLOCKS * max(
            1, min(required_pages, max_bytes // 8 // _PAGE_BLOCKS)
        )

        empty_blocks = df.sparkSession.range(block_count).select("id", lit(0))
        sorted_blocks = sort_array(collect_list(struct("block", "bits")))
        pages = (
            populated_blocks.select((col("block") % block_count).alias("block"), "bits")
            .union(empty_blocks)
            .groupBy("block")
            .agg(bit_or("bits").alias("bits"))
            .groupBy(shiftright("block", _PAGE_BITS).alias("bloom_page"))
            .agg(sorted_blocks["bits"].alias("bloom_bits"))
        )
        return cls(scratch.store(pages), block_count)

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        if self.pages is None:
            return df.limit(0), df
        block = _block(hash_col) % self.block_count
        mask = _build_probe_mask(hash_col)
        bits = get(self.pages["bloom_bits"], (block % _PAGE_BLOCKS).cast("int"))
        join_condition = [
            shiftright(block, _PAGE_BITS) == self.pages["bloom_page"],
            bits.bitwiseAND(mask) == mask,
        ]
        # Safe to broadcast: the pages are capped at ``max_bytes``.
        pages = broadcast(self.pages)
        return df.join(pages, join_condition, "left_semi"), df.join(
            pages, join_condition, "left_anti"
        )


def _block(hash_col: Column) -> Column:
    return shiftrightunsigned(hash_col, 6 * NUM_PROBES)


def _build_probe_mask(hash_col: Column) -> Column:
    positions = (
        shiftright(hash_col, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(NUM_PROBES)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
