"""Build a tokenized training mix from raw documents: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's full output and the data directory. All but the
last preserve their input columns. Each stage handles nulls, empty texts, duplicate rows and empty
tables as defined by its operator in ``boroscope.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from boroscope.llm import exact_dedup, jaccard_join, mixing, quality_classifier, queries
from boroscope.llm.batches import pack_columns
from boroscope.llm.scratch import Scratch
from boroscope.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``."""
    return quality_classifier.filter_by_quality(
        docs, queries.train_quality_model(docs, sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total size."""
    packed_docs = docs.select(
        "doc_id", "source", "text", pack_columns(docs).alias("document")
    )
    return mixing.mix_sources(packed_docs).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus digests of the ids and of their decoded text."""
    return queries.tokenize_documents(
        docs, keep=[name for name in docs.columns if name != "text"]
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark, "corpus")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
