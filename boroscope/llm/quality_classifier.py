"""Score document quality with a small, interpretable rule ensemble over text statistics.

The rules are fitted to a bounded sample of the labelled documents, then evaluated as a Spark
expression. Scores depend only on the text, so duplicate rows get the same score. Null text is
scored as empty text, for which every feature is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, pmod, struct, xxhash64

from boroscope.llm.batches import pack_columns
from boroscope.llm.rule_ensemble import RuleEnsemble, TrainingConfig, fit_rules
from boroscope.llm.text_statistics import with_counts

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.5

# Maps each ratio feature to its (numerator, denominator) count columns.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeated_phrase_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "pauses_per_word": ("n_pauses", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: TrainingConfig = TrainingConfig(),
) -> RuleEnsemble:
    """Fit a rule ensemble on up to ``max_rows`` ``labels`` (``doc_id`` and a 0/1 ``quality``).

    Rows are sampled by a seeded hash of the id. Null labels and labels with no matching document
    are ignored. A document with several labels uses the lowest, and rows that share an id are
    deduplicated to one example.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = _sample_by_hash(valid_labels, max_rows, config.seed)
    # max_rows bounds the broadcast and, with one example per id, the rows collected to the driver.
    labelled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    feature_columns = _feature_columns()
    example = struct(
        "quality", *(column.alias(name) for name, column in feature_columns.items())
    )
    examples = (
        with_counts(labelled_docs, keep=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.min(example).alias("example"))
        .select("doc_id", "example.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: examples[name].to_numpy() for name in feature_columns}
    return fit_rules(features, examples["quality"].to_numpy(), config)


def score(
    docs: DataFrame, model: RuleEnsemble, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus ``score``, the probability of good quality."""
    return _score_documents(docs, pack_columns(docs, ["score"], keep), model).select(
        "row.*", "score"
    )


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return (
        _score_documents(docs, pack_columns(docs), model)
        .filter(col("score") >= threshold)
        .select("row.*")
    )


def _sample_by_hash(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample by id hash, pre-filtering so tasks do not each send a full top-N to a single task."""
    sample_key = pmod(xxhash64(lit(seed), "doc_id"), lit(2**53)) / 2**53
    oversample_fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.filter(sample_key < oversample_fraction)
        .orderBy(sample_key, "doc_id")
        .limit(sample_size)
    )


def _score_documents(docs: DataFrame, row: Column, model: RuleEnsemble) -> DataFrame:
    feature_columns = _feature_columns()
    counted_docs = with_counts(docs.select(row.alias("row"), "text"), keep=["row"])
    probability = model.probability({name: col(name) for name in feature_columns})
    return counted_docs.withColumns(feature_columns).select(
        "row", probability.alias("score")
    )


def _feature_columns() -> dict[str, Column]:
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return {"words": col("n_words").cast("double"), **ratios}
