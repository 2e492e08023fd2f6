"""Reject documents that are too short, too repetitive, or perplexity outliers for their language.

Garbled text has much higher perplexity than prose, and templated text much lower. Perplexity under
the same model also varies by language, so each language has its own accepted range (band).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    greatest,
    lit,
    log,
    percentile,
    xxhash64,
)

from boroscope.llm import kneser_ney
from boroscope.llm.bloom import BloomFilter
from boroscope.llm.ngram_model import NgramModel, compute_perplexities
from boroscope.llm.scratch import Scratch
from boroscope.llm.text_statistics import with_counts

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Bin width for log perplexity. Binning bounds the percentile aggregation state per language.
_LOG_PERPLEXITY_STEP = 0.001


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the width of the perplexity bands.

    A band extends ``fence`` interquartile ranges beyond the quartiles of log perplexity, and by at
    least a factor of ``min_ratio``, which protects languages with few or very similar documents.
    Unlike fixed percentiles, this rejects nothing in a corpus without outliers.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 1.5
    min_ratio: float = 3.0


def apply_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the quality rules on every row. The model and bands are fitted to ``docs`` if omitted.

    Returns ``doc_id``, the ``BASE_COUNTS``, ``base_failed``, ``kept``, ``lang``, ``perplexity``,
    and the band limits ``min_perplexity`` and ``max_perplexity``; other columns are dropped. Null
    and empty texts fail the base rules. A null language is treated as a separate language, and a
    language without a band uses only the base rules. Rows with the same id get the same perplexity.

    Texts are deduplicated before fitting the model and each language's band. Otherwise the model
    would memorise duplicated prose and misclassify it as templated text.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    scores = scratch.store(
        compute_perplexities(docs, model or _fit_distinct_texts(docs))
    )
    hashed_docs = docs.select(
        "doc_id", "lang", "text", xxhash64("text").alias("text_hash")
    )
    counted_docs = with_counts(hashed_docs, keep=["doc_id", "lang", "text_hash"])
    word_count = col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    doc_metrics = scratch.store(
        counted_docs.join(
            scores, counted_docs["doc_id"].eqNullSafe(scores["doc_id"])
        ).select(
            counted_docs["doc_id"],
            *BASE_COUNTS,
            base_failed.alias("base_failed"),
            "lang",
            "text_hash",
            "perplexity",
        )
    )
    if bands is None:
        duplicate_groups = doc_metrics.filter(~col("base_failed")).groupBy(
            "lang", "text_hash"
        )
        deduplicated = duplicate_groups.agg(F.min("perplexity").alias("perplexity"))
        bands = scratch.store(compute_language_bands(deduplicated, rules))
    limits = bands.select(col("lang").alias("band"), "min_perplexity", "max_perplexity")
    in_band = col("perplexity").between(col("min_perplexity"), col("max_perplexity"))
    return doc_metrics.join(limits, col("lang").eqNullSafe(col("band")), "left").select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        (~col("base_failed") & coalesce(in_band, lit(True))).alias("kept"),
        "lang",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def compute_language_bands(
    scored_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``min_perplexity`` and ``max_perplexity`` per ``lang`` from all of its documents."""
    quartiles = percentile(
        floor(log("perplexity") / _LOG_PERPLEXITY_STEP), [0.25, 0.75]
    )
    q1, q3 = (floor(quartiles[i]) * _LOG_PERPLEXITY_STEP for i in range(2))
    margin = greatest(rules.fence * (q3 - q1), log(lit(rules.min_ratio)))
    return scored_docs.groupBy("lang").agg(
        exp(q1 - margin).alias("min_perplexity"),
        exp(q3 + margin).alias("max_perplexity"),
    )


def _fit_distinct_texts(docs: DataFrame) -> NgramModel:
    """Fit a model on deduplicated texts. Only candidate duplicates are shuffled."""
    texts = docs.select(coalesce("text", lit("")).alias("text"))
    text_hash = xxhash64("text")
    with Scratch(docs.sparkSession, "distinct-texts") as scratch:
        candidates, unique_texts = BloomFilter.of(
            texts, text_hash, scratch, min_hits=2
        ).split(texts, text_hash)
        return kneser_ney.fit(unique_texts.union(scratch.store(candidates.distinct())))
