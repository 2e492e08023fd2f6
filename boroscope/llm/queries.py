"""Predefined queries that run the corpus operators on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    inline_outer,
    lit,
    octet_length,
    sha2,
)

from boroscope.llm import (
    bpe,
    chat,
    exact_dedup,
    jaccard_join,
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
)
from boroscope.llm.rule_ensemble import RuleEnsemble
from boroscope.llm.text_statistics import with_word_count
from boroscope.sources.tables import read_table
from boroscope.workspace import new_run_folder

NUM_SHARDS = 16
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the length, repetition and per-language perplexity rules."""
    return quality_rules.apply_rules(read_table(spark, data_dir, "documents"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's lead and in each subsequent paragraph."""
    return token_counts.count_by_section(
        read_table(spark, data_dir, "documents"),
        token_counts.lead_and_paragraphs(),
        bpe.resolve_tokenizer_path(BYTE_TOKENIZER),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice, or one row of nulls for a document with no matches."""
    scanned = licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    )
    return scanned.select("doc_id", inline_outer("licenses"))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents to near-uniform source weights using temperature sampling."""
    return with_word_count(mixing.mix_sources(read_table(spark, data_dir, "documents")))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shuffled shards and return a manifest with one row per slot."""
    docs = read_table(spark, data_dir, "documents")
    text = coalesce("text", lit("")).cast("binary")
    return sharding.write_shards(
        docs, new_run_folder(spark, "shards"), NUM_SHARDS
    ).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier.score(
        docs, train_quality_model(docs, data_dir), keep=["doc_id"]
    )
    predicted = (col("score") >= quality_classifier.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return tokenize_documents(docs, keep=["doc_id"]).drop("packed_ids")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn in the conversations."""
    return chat.expand_replies(read_table(spark, data_dir, "conversations"))


def train_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labels in ``data_dir``, holding out one third."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality_classifier.train(docs, labels.filter(~_is_held_out()))


def tokenize_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Select ``keep`` and add ``n_tokens``, ``packed_ids``, ``ids_sha256`` and ``decoded_sha256``."""
    digests = {
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    encoded = bpe.encode_and_decode(
        docs, bpe.resolve_tokenizer_path(WORD_TOKENIZER), keep
    )
    return encoded.withColumns(digests).drop("decoded")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
