"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

Documents with identical shingle sets are collapsed before the search. The Chosen Path algorithm
generates candidates, and only their texts are shuffled for exact verification, so there are no
false positives. Each connected component of linked documents forms a cluster.

Null texts and texts without words are duplicates of each other. Every row counts as a document,
even if its ``doc_id`` is null or duplicated. Empty input produces an empty result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from boroscope.llm.batches import map_texts
from boroscope.llm.chosen_path import SearchConfig, find_candidates
from boroscope.llm.groups import with_group_aggregates
from boroscope.llm.link_counts import BLOCK_BYTES, count_links
from boroscope.llm.scratch import Scratch
from boroscope.llm.selection import (
    DOC_KEY_COLUMNS,
    apply_keep_flags,
    build_doc_key,
    with_texts,
)
from boroscope.llm.shingles import ShingleSets, build_sketches
from boroscope.llm.spans import to_binary_array
from boroscope.operators.components import connected_components

SHINGLE_WORDS = 5

_EMBEDDING_SCHEMA = "high bigint, low bigint, signature binary, sketch binary"
_FINGERPRINT_COLUMNS = ["high", "low"]


def cluster_near_duplicates(
    docs: DataFrame,
    config: SearchConfig = SearchConfig(),
    width: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``kept`` for each row.

    ``n_links`` counts the other rows whose similarity to this one meets the threshold, including
    exact duplicates. ``class_id`` is the cluster's smallest id; one row with that id is ``kept``.
    """
    clusters_df = _cluster_documents(
        docs, config, width, block_bytes, Scratch(docs.sparkSession, "classes")
    )
    return clusters_df.drop(*DOC_KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, config: SearchConfig = SearchConfig(), width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row per cluster, preserving all input columns regardless of their names."""
    output_scratch = Scratch(docs.sparkSession, "classes")
    clusters_df = _cluster_documents(docs, config, width, BLOCK_BYTES, output_scratch)
    return apply_keep_flags(
        docs, clusters_df.filter(col("class_size") > 1), output_scratch
    )


def _cluster_documents(
    docs: DataFrame,
    config: SearchConfig,
    width: int,
    block_bytes: int,
    output_scratch: Scratch,
) -> DataFrame:
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        texts_df = docs.select("doc_id", *build_doc_key(), "text")
        embeddings_df = map_texts(
            texts_df,
            partial(_embed, width=width),
            _EMBEDDING_SCHEMA,
            ["doc_id", *DOC_KEY_COLUMNS],
        )
        rows_df = scratch.store(
            embeddings_df.withColumn("serial", monotonically_increasing_id())
        )
        fingerprint_counts_df = rows_df.groupBy(_FINGERPRINT_COLUMNS).agg(
            F.min("serial").alias("node"), count("*").alias("copies")
        )
        nodes_df = rows_df.withColumnRenamed("serial", "node").drop("doc_id")
        distinct_sets_df = scratch.store(
            nodes_df.join(fingerprint_counts_df.select("node", "copies"), "node")
        )

        candidates = find_candidates(distinct_sets_df, config, scratch)
        neighbourhoods_df = connected_components(candidates.edges).toDF(
            "node", "neighbourhood"
        )
        candidate_keys_df = distinct_sets_df.select(
            "node", "copies", *DOC_KEY_COLUMNS
        ).join(neighbourhoods_df, "node")
        candidate_texts_df = scratch.store(
            with_texts(scratch.store(candidate_keys_df), docs, scratch)
        )
        links_df = count_links(
            candidate_texts_df,
            candidates.leaves,
            width,
            config.threshold,
            scratch,
            block_bytes,
        )
        return output_scratch.store(
            _assign_clusters_to_rows(
                rows_df, distinct_sets_df, scratch.store(links_df), scratch
            )
        )


def _embed(texts: pa.Array, width: int) -> dict[str, np.ndarray | pa.Array]:
    shingle_sets = ShingleSets.of(texts, width)
    signatures = shingle_sets.signatures()
    row_offsets = np.arange(len(texts) + 1)
    return {
        **dict(zip(_FINGERPRINT_COLUMNS, shingle_sets.fingerprints().view(np.int64).T)),
        "signature": to_binary_array(signatures, row_offsets),
        "sketch": to_binary_array(build_sketches(signatures), row_offsets),
    }


def _assign_clusters_to_rows(
    rows_df: DataFrame,
    distinct_sets_df: DataFrame,
    links_df: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    components_df = connected_components(links_df.select("node", "root").toDF("a", "b"))
    link_counts_df = (
        links_df.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "node")
    )
    set_clusters_df = scratch.store(
        distinct_sets_df.join(link_counts_df, "node", "left").select(
            *_FINGERPRINT_COLUMNS,
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    clustered_df = rows_df.select(
        "doc_id", "serial", *DOC_KEY_COLUMNS, *_FINGERPRINT_COLUMNS
    ).join(set_clusters_df, _FINGERPRINT_COLUMNS)
    representative = F.min(struct(isnull("doc_id"), "doc_id", "text_hash", "serial"))
    return with_group_aggregates(
        clustered_df,
        ["component"],
        "serial",
        first=representative,
        class_size=count("*"),
    ).select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        "n_links",
        (col("serial") == col("first.serial")).alias("kept"),
        *DOC_KEY_COLUMNS,
    )
