"""Join per-document decisions back to the corpus without shuffling unaffected documents.

Decisions are computed on narrow tables keyed by ``DOC_KEY_COLUMNS``: hashes of the document id and
text. This key also works when ids are null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, min_by, to_json, xxhash64

from boroscope.llm.batches import pack_columns, sanitize_utf8_text
from boroscope.llm.bloom import BloomFilter
from boroscope.llm.scratch import Scratch

DOC_KEY_COLUMNS = ["id_hash", "text_hash"]


def build_doc_key() -> list[Column]:
    """Return the expressions that compute ``DOC_KEY_COLUMNS`` for a document table."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def with_texts(doc_keys: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Join ``text`` onto ``doc_keys``, a materialized table with one row per document key."""
    candidates, _ = _split(docs, doc_keys, scratch)
    return doc_keys.join(
        candidates.select(*build_doc_key(), sanitize_utf8_text()).dropDuplicates(
            DOC_KEY_COLUMNS
        ),
        DOC_KEY_COLUMNS,
    )


def apply_keep_flags(
    docs: DataFrame, keep_flags: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return documents absent from ``keep_flags``, plus one row per document flagged ``kept``.

    Rows with the same id and text are deduplicated, with a hash of the other columns as tiebreaker.
    """
    keep_flags = scratch.store(
        keep_flags.groupBy(*DOC_KEY_COLUMNS).agg(bool_or("kept").alias("kept"))
    )
    candidates, unmatched = _split(docs, keep_flags, scratch)
    retained = (
        candidates.select(*build_doc_key(), pack_columns(docs).alias("row"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            min_by("row", xxhash64(to_json(col("row").dropFields("text")))).alias("row")
        )
        .join(keep_flags.filter(~col("kept")), DOC_KEY_COLUMNS, "left_anti")
    )
    return unmatched.union(retained.select("row.*"))


def _split(
    docs: DataFrame, doc_keys: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    return BloomFilter.of(doc_keys, col("id_hash"), scratch).split(
        docs, xxhash64("doc_id")
    )
