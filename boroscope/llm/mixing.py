"""Temperature-based sampling of corpus sources under a token budget.

A source's weight is its share of all tokens raised to an exponent, normalised. Exponent 1 keeps
the natural distribution and 0 gives uniform weights. Bisection finds the largest exponent that
meets the target entropy. If that would oversample a small source, the epoch limit takes precedence.

Each source's documents are hash-bucketed into blocks. In every epoch, the blocks and the documents
within them are sampled in a new seeded order, until the next document would exceed the source's
budget. No document therefore repeats until its whole source has been sampled once. Ordering is
derived from hashes and each document only needs its source's cutoff, so text is not shuffled.

A null source is treated as a separate source. Null text has zero tokens, and a source with zero
tokens has no weight and is not sampled. Rows with the same source and ``doc_id`` are sampled
together. Added columns overwrite existing columns of the same name. Empty input gives empty output.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from boroscope.llm.batches import pack_columns
from boroscope.llm.scratch import Scratch
from boroscope.llm.text_statistics import with_word_count
from boroscope.operators.columns import named_struct
from boroscope.operators.sequences import Sequences

# Broadcast the sampling plans for up to this many sources. Each plan is under 100 bytes.
MAX_BROADCAST_SOURCES = 1_000_000

_BISECTION_STEPS = 50
_ADDED_COLUMNS = ("weight", "epoch", "progress")
_HASH_RANGE = 2**53


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    ``target_entropy`` is a fraction of the entropy of uniform weights. ``max_epochs`` limits the
    number of passes over a source. ``token_budget`` defaults to the corpus token count.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    token_budget: int | None = None
    block_tokens: int = 2**16
    seed: int = 0


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, budget: int, config: MixtureConfig
) -> float:
    """Return the sampling exponent, given ``source_counts[i]`` sources of ``sizes[i]`` tokens each."""
    if budget > config.max_epochs * (sizes @ source_counts):
        raise ValueError(
            f"The corpus has no {budget} tokens in {config.max_epochs} epochs"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ source_counts)

    def meets_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy >= config.target_entropy * math.log(source_counts.sum())

    def is_within_epoch_limit(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / sizes).max() <= config.max_epochs

    return max(
        _bisect_boundary(meets_target_entropy, 0.0, 1.0),
        _bisect_boundary(is_within_epoch_limit, 1.0, 0.0),
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Return the value closest to ``target`` that satisfies a monotone predicate."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def compute_source_weights(
    sources: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget`` to per-source ``tokens`` totals."""
    tokens = col("tokens")
    sources = sources.filter(tokens > 0)
    # Safe to collect for any number of sources: n tokens give at most sqrt(2 n) distinct sizes.
    size_histogram = sources.groupBy(tokens).count().toArrow().sort_by("tokens")
    sizes, counts = (
        column.to_numpy().astype(float) for column in size_histogram.columns
    )
    budget = int(sizes @ counts) if config.token_budget is None else config.token_budget
    exponent = choose_exponent(sizes, counts, budget, config) if len(sizes) else 1.0
    weight = try_divide(F.pow(tokens, exponent), lit(float(sizes**exponent @ counts)))
    source_budget = least(
        F.round(weight * budget).cast("long"), floor(tokens * config.max_epochs)
    )
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": source_budget}
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample documents by source weight, returning one row each time a document is sampled.

    Adds the source's ``weight``, the zero-based ``epoch``, and ``progress``: the position of the
    document's block in its source's sampling order, from 0 to 1. When sorted by ``progress``, any
    range spanning many blocks matches the target weights. ``tokens`` defaults to the word count.
    """
    scratch = Scratch(docs.sparkSession, "mixture")
    if tokens is None:
        counted_docs = with_word_count(docs, keep=["doc_id", "source"])
        tokens = col("n_words")
    else:
        counted_docs = docs
    source_hash = xxhash64(lit(config.seed), "source")
    key_columns = source_hash.alias("origin"), xxhash64(source_hash, "doc_id").alias(
        "document"
    )
    doc_sizes = scratch.store(
        counted_docs.select(
            *key_columns, greatest(tokens.cast("long"), lit(0)).alias("n_tokens")
        )
    )
    source_totals, metrics = scratch.store_measured(
        doc_sizes.groupBy("origin").agg(
            F.sum("n_tokens").alias("tokens"),
            ceil(F.sum(col("n_tokens") + 1) / config.block_tokens).alias("blocks"),
        ),
        sources=count("*"),
    )

    def join_on_source(df: DataFrame, source_df: DataFrame) -> DataFrame:
        can_broadcast = metrics["sources"] <= MAX_BROADCAST_SOURCES
        return df.join(broadcast(source_df) if can_broadcast else source_df, "origin")

    full_epochs = expr("budget div tokens").cast("int")
    remainder = col("budget") % col("tokens")
    sources = scratch.store(
        compute_source_weights(source_totals, config).withColumns(
            {"last_epoch": full_epochs, "rest": remainder}
        )
    )
    cutoffs = _find_last_epoch_cutoffs(
        join_on_source(doc_sizes, sources), join_on_source, scratch
    )
    plans = scratch.store(sources.join(cutoffs, "origin", "left"))

    last_epoch = col("last_epoch")
    epoch = col("epoch")
    total_epochs = (
        last_epoch + coalesce(col("stop.block_lot") + 1, lit(0)) / _HASH_RANGE
    )
    return (
        join_on_source(
            docs.select(
                *key_columns, pack_columns(docs, without=_ADDED_COLUMNS).alias("row")
            ),
            plans,
        )
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .filter((epoch < last_epoch) | (_place(epoch) < col("stop")))
        .withColumn(
            "progress",
            try_divide(epoch + _place(epoch)["block_lot"] / _HASH_RANGE, total_epochs),
        )
        .select("row.*", *_ADDED_COLUMNS)
    )


def _place(epoch: Column) -> Column:
    """Return a document's sort key for an epoch: its block's hash, then its own hash."""
    block = pmod("document", "blocks")
    return named_struct(
        block_lot=pmod(xxhash64("origin", epoch, block), lit(_HASH_RANGE)),
        own_lot=xxhash64("document", epoch),
    )


def _find_last_epoch_cutoffs(
    doc_sizes: DataFrame,
    join_on_source: Callable[[DataFrame, DataFrame], DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Return the first over-budget document's sort key for each source with a partial last epoch."""
    remainder = col("rest")
    token_sum = F.sum("n_tokens").alias("n_tokens")
    keyed_docs = doc_sizes.filter(remainder > 0).select(
        "origin", remainder, "n_tokens", inline(array(_place(col("last_epoch"))))
    )
    blocks, metrics = scratch.store_measured(
        keyed_docs.groupBy("origin", remainder, "block_lot").agg(token_sum),
        blocks=count("*"),
    )
    cutoff_blocks = scratch.store(
        Sequences.of(blocks, ["origin"], ["block_lot"], metrics["blocks"])
        .with_running_total("spent", col("n_tokens"))
        .rows.withColumn("left", remainder - col("spent") + col("n_tokens"))
        .filter((col("left") >= 0) & (col("spent") > remainder))
        .select("origin", col("block_lot").alias("cut_lot"), "left")
    )
    cumulative_tokens = F.sum("n_tokens").over(
        Window.partitionBy("origin").orderBy("own_lot")
    )
    return (
        join_on_source(keyed_docs, cutoff_blocks)
        .filter(col("block_lot") == col("cut_lot"))
        .groupBy("origin", "left", "block_lot", "own_lot")
        .agg(token_sum)
        .withColumn("spent", cumulative_tokens)
        .filter(col("spent") > col("left"))
        .groupBy("origin")
        .agg(F.min(struct("block_lot", "own_lot")).alias("stop"))
    )
