"""Exact deduplication in two passes, using a Bloom filter to reduce the shuffle.

The first pass hashes every text and builds a filter of the hashes that may be duplicated. In the
second, only rows that match the filter are shuffled and grouped by SHA-256; all others are
guaranteed to be unique and skip the shuffle. No Python runs on the executors.

Texts are duplicates if they are identical after ASCII lowercasing. Null is treated as an empty
string. The row with the largest ``doc_id`` in each group is kept. Null ids sort lowest, and exactly
one row is kept when ids tie. Empty input produces an empty result.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    translate,
    when,
    xxhash64,
)

from boroscope.llm.bloom import MAX_BYTES, BloomFilter
from boroscope.llm.groups import with_group_aggregates
from boroscope.llm.scratch import Scratch
from boroscope.llm.selection import apply_keep_flags, build_doc_key

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       text_sha256
FROM (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'))
               AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def mark_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row."""
    candidates_df, unique_df = _split_duplicate_candidates(
        docs, Scratch(docs.sparkSession, "copies"), max_filter_bytes
    )
    unique_defaults = {
        "keep_id": col("doc_id"),
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    columns = ["doc_id", *unique_defaults, "text_sha256"]
    return (
        unique_df.withColumns(unique_defaults)
        .select(columns)
        .union(candidates_df.select(columns))
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_BYTES
) -> DataFrame:
    """Drop exact duplicates, preserving all input columns regardless of their names."""
    scratch = Scratch(docs.sparkSession, "copies")
    candidates_df, _ = _split_duplicate_candidates(docs, scratch, max_filter_bytes)
    return apply_keep_flags(docs, candidates_df.filter(col("group_size") > 1), scratch)


def _split_duplicate_candidates(
    docs: DataFrame, scratch: Scratch, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split text digests into duplicate candidates, with group aggregates, and unique rows."""
    digests_df = scratch.store(
        docs.select(
            "doc_id",
            *build_doc_key(),
            sha2(_lower_ascii(coalesce("text", lit(""))), 256).alias("text_sha256"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    digest_hash = xxhash64("text_sha256")
    bloom_filter = BloomFilter.of(
        digests_df, digest_hash, scratch, min_hits=2, max_bytes=max_filter_bytes
    )
    candidates_df, unique_df = bloom_filter.split(digests_df, digest_hash)
    grouped_df = with_group_aggregates(
        candidates_df,
        ["text_sha256"],
        spread_by="serial",
        group_size=count("*"),
        last=F.max(struct("doc_id", "serial")),
    )
    keep_exprs = {
        "keep_id": col("last.doc_id"),
        "kept": col("last.serial") == col("serial"),
    }
    return grouped_df.withColumns(keep_exprs), unique_df


def _lower_ascii(text: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but it also lowercases non-ASCII letters.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
