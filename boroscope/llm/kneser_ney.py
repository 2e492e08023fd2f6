"""Train an interpolated, modified Kneser-Ney language model (Chen and Goodman, 1998).

Highest-order n-grams are counted map-side in blocks, then merged per shard. Lower-order n-grams and
their continuation counts (the number of distinct preceding words) are derived by aggregation. An
n-gram seen fewer than ``min_count`` times contributes to all these statistics but is pruned from
the model: its probability mass goes to its context's back-off weight. Without pruning, the model
would assign a high probability to any text in its training corpus, however garbled.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, least, lit, log, rint, when

from boroscope.llm.batches import map_batches, slice_batches
from boroscope.llm.ngram_model import (
    SHARD_SCHEMA,
    UNITS_PER_NAT,
    ShardLayout,
    NgramModel,
    fingerprints,
    hash_ngrams,
    build_context_windows,
)
from boroscope.llm.parcels import (
    PACKET_SCHEMA,
    Records,
    ShardRouter,
    batch_records,
    reduce_by_key,
)
from boroscope.llm.scratch import Scratch
from boroscope.operators.columns import union_by_name

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_BLOCK_RECORDS = 2**21
# Parquet v2 delta encoding halves the size of a sorted id column.
_DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}


def fit(
    docs: DataFrame,
    order: int = 2,
    min_count: int = 4,
    layout: ShardLayout = ShardLayout(),
) -> NgramModel:
    """Fit a model on all texts. Nulls count as empty; with no rows, every word has probability 1."""
    if order < 2:
        raise ValueError("The order must be at least 2")
    spark = docs.sparkSession
    shard_bits = layout.shard_bits(docs)
    with Scratch(spark, "ngrams") as scratch:
        with Scratch(spark, "ngram-counts") as counts_scratch:
            counts_df = _count_ngrams(docs, order, min_count, shard_bits, layout)
            stored_counts_df = counts_scratch.store(
                counts_df, **_DELTA_ENCODING_OPTIONS
            )
            ngrams_by_order = _build_ngrams_by_order(stored_counts_df, order, scratch)
            counts_of_counts = _compute_counts_of_counts(
                stored_counts_df, ngrams_by_order, order
            )
        word_weight, entries_df = _estimate_log_probs(
            ngrams_by_order, counts_of_counts, min_count, scratch
        )
        shards_df = Scratch(spark, "ngram-model").store(
            _build_shard_arrays(entries_df, shard_bits, layout)
        )
    return NgramModel(order, shard_bits, word_weight, shards_df)


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the counts of counts for 1 to 4.

    Discounts are rounded to multiples of a power of two so that sums of discounted counts are exact.
    """
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = (
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    rounded = tuple(round(estimate * 1_024) / 1_024 for estimate in estimates)
    return rounded if min(rounded) > 0 else FALLBACK_DISCOUNTS


def _words(start: int, end: int) -> list[str]:
    """Return word column names: ``w0`` is an n-gram's last word, ``w1`` the previous one, etc."""
    return [f"w{offset}" for offset in range(start, end)]


def _count_ngrams(
    docs: DataFrame, order: int, min_count: int, shard_bits: int, layout: ShardLayout
) -> DataFrame:
    """Count n-grams, returning three row types distinguished by ``length``.

    ``order``: highest-order n-grams seen at least ``min_count`` times.
    ``order - 1``: a lower-order n-gram's per-shard ``count`` and ``adjusted`` (continuation) count.
    0: the per-shard ``count`` of highest-order n-grams that were seen ``adjusted`` times.
    """
    route = ShardRouter(
        [*[np.uint32] * order, np.int64],
        lambda records: hash_ngrams(records[:-1]),
        shard_bits,
        layout.hop_bits,
        combine=lambda records: reduce_by_key(
            hash_ngrams(records[:-1]), records[:-1], records[-1:]
        ),
    )

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            build_context_windows(batch["text"], order)[0]
            for batch in slice_batches(batches, "text")
        )
        for words in batch_records(chunks, _BLOCK_RECORDS):
            yield route.send([*words, np.ones(len(words[0]), np.int8)])

    def build_table(*columns: np.ndarray) -> pa.Table:
        *words, count, adjusted = columns
        padding = [np.zeros(len(count), np.uint32)] * (order - len(words))
        word_ids = {
            name: word.view(np.int32)
            for name, word in zip(_words(0, order), words + padding)
        }
        length = np.full(len(count), len(words), np.int32)
        table = pa.table(
            {"length": length, **word_ids, "count": count, "adjusted": adjusted}
        )
        return table.sort_by("w0")

    def merge_shard(packets: pa.Table) -> pa.Table:
        *words, counts = route.combine(route.unpack(packets["parcel"]))
        frequent = (column[counts >= min_count] for column in (*words, counts, counts))
        lower_order = reduce_by_key(
            hash_ngrams(words[:-1]), words[:-1], [counts, np.ones_like(counts)]
        )
        counts_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)[
            1:5
        ], np.arange(1, 5)
        return pa.concat_tables(
            [
                build_table(*frequent),
                build_table(*lower_order),
                build_table(*counts_of_counts),
            ]
        )

    word_fields_ddl = "".join(f"{name} int, " for name in _words(0, order))
    return (
        route.deliver(map_batches(docs.select("text"), count_blocks, PACKET_SCHEMA))
        .groupBy("shard")
        .applyInArrow(
            merge_shard, f"length int, {word_fields_ddl}count bigint, adjusted bigint"
        )
    )


def _build_ngrams_by_order(
    counts_df: DataFrame, order: int, scratch: Scratch
) -> dict[int, DataFrame]:
    """Return n-grams with ``count`` and ``adjusted`` by order. Only the highest order is pruned."""
    length = col("length")
    count = F.sum("count").alias("count")
    partial_counts = counts_df.filter(length == order - 1).groupBy(_words(0, order - 1))
    ngrams_by_order = {
        order: scratch.store(counts_df.filter(length == order).drop("length")),
        order
        - 1: scratch.store(
            partial_counts.agg(count, F.sum("adjusted").alias("adjusted"))
        ),
    }
    for lower_order in range(order - 2, 0, -1):
        by_suffix = ngrams_by_order[lower_order + 1].groupBy(_words(0, lower_order))
        ngrams_by_order[lower_order] = scratch.store(
            by_suffix.agg(count, F.count("*").alias("adjusted"))
        )
    return ngrams_by_order


def _compute_counts_of_counts(
    counts_df: DataFrame, ngrams_by_order: Mapping[int, DataFrame], order: int
) -> dict[int, dict[int, int]]:
    """Count the n-grams of each order that have an adjusted count of 1, 2, 3 and 4."""
    highest_order_df = counts_df.filter(col("length") == 0).withColumn(
        "length", lit(order)
    )
    lower_order_dfs = (
        ngrams_by_order[length].withColumns({"length": lit(length), "count": lit(1)})
        for length in range(1, order)
    )
    rare_df = union_by_name([highest_order_df, *lower_order_dfs]).filter(
        col("adjusted") <= 4
    )
    counts_of_counts = {length: {} for length in ngrams_by_order}
    for length, adjusted, count in (
        rare_df.groupBy("length", "adjusted").sum("count").collect()
    ):
        counts_of_counts[length][adjusted] = count
    return counts_of_counts


def _estimate_log_probs(
    ngrams_by_order: Mapping[int, DataFrame],
    counts_of_counts: Mapping[int, Mapping[int, int]],
    min_count: int,
    scratch: Scratch,
) -> tuple[int, DataFrame]:
    """The log probability of an unknown word, and the terms that n-grams add to it.

    An n-gram adds the log of how much likelier it makes its last word than backing off would. As
    the context of the next word it also adds the log of its back-off share.
    """

    def apply_discounts(length: int) -> DataFrame:
        discount_index = least(col("adjusted"), lit(3)).cast("int")
        mass = col("adjusted") - element_at(
            lit(list(estimate_discounts(counts_of_counts[length]))), discount_index
        )
        return ngrams_by_order[length].withColumn(
            "mass", when(col("count") >= min_count, mass)
        )

    def build_entries(
        df: DataFrame, word_cols: list[str], ratio: Column, count: Column
    ) -> DataFrame:
        word_ids = (
            col(word_col).alias(name)
            for word_col, name in zip(word_cols, _words(0, len(word_cols)))
        )
        weight = rint(log(ratio) * UNITS_PER_NAT).cast("int")
        return df.select(
            lit(len(word_cols)).alias("length"),
            weight.alias("weight"),
            count.alias("count"),
            *word_ids,
        )

    agg_exprs = F.count("*"), F.sum("adjusted"), F.sum("mass")
    vocab_size, total, retained_mass = apply_discounts(1).agg(*agg_exprs).first()
    unknown_prob = (1 - (retained_mass or 0) / (total or 1)) / (vocab_size + 1)
    probs_df = (
        apply_discounts(1)
        .dropna()
        .withColumn("chance", col("mass") / total + unknown_prob)
    )
    entry_dfs = [
        build_entries(
            probs_df, _words(0, 1), col("chance") / unknown_prob, col("count")
        )
    ]

    for length in range(2, len(ngrams_by_order) + 1):
        context_cols = _words(1, length)
        suffix_cols = _words(0, length - 1)
        retained_df = apply_discounts(length).dropna()
        if length < len(ngrams_by_order):
            totals_df = ngrams_by_order[length].select(
                *context_cols, col("adjusted").alias("total")
            )
        else:
            # Texts start and end with the same padding, so context counts equal n-gram counts.
            totals_df = probs_df.select(*suffix_cols, "count").toDF(
                *context_cols, "total"
            )
        contexts_df = scratch.store(
            union_by_name([retained_df.select(*context_cols, "mass"), totals_df])
            .groupBy(context_cols)
            .agg(F.sum("total").alias("total"), F.sum("mass").alias("mass"))
            .select(
                *context_cols,
                "total",
                (1 - col("mass") / col("total")).alias("backoff"),
            )
            .dropna()
        )
        backoff_prob = col("backoff") * col("lower")
        probs_df = (
            retained_df.join(contexts_df, context_cols)
            .join(
                probs_df.select(*suffix_cols, col("chance").alias("lower")), suffix_cols
            )
            .withColumn("chance", col("mass") / col("total") + backoff_prob)
        )
        if length < len(ngrams_by_order):
            probs_df = scratch.store(probs_df)
        entry_dfs += [
            build_entries(
                probs_df, _words(0, length), col("chance") / backoff_prob, col("count")
            ),
            build_entries(contexts_df, context_cols, col("backoff"), lit(0)),
        ]
    return round(math.log(unknown_prob) * UNITS_PER_NAT), union_by_name(entry_dfs)


def _build_shard_arrays(
    entries_df: DataFrame, shard_bits: int, layout: ShardLayout
) -> DataFrame:
    """Sum the entries by n-gram and pack them into one row of arrays per shard."""
    dtypes = (np.uint64, np.int32, np.int64)
    route = ShardRouter(dtypes, lambda records: records[0], shard_bits, layout.hop_bits)

    def build_shard(packets: pa.Table) -> pa.Table:
        hashes, *values = route.unpack(packets["parcel"])
        summed = zip(reduce_by_key(hashes, [hashes], values), dtypes)
        arrays = [[column.astype(dtype).tobytes()] for column, dtype in summed]
        return pa.table(
            [packets["shard"][:1], *arrays], ["shard", "hashes", "weights", "counts"]
        )

    packets_df = entries_df.mapInArrow(
        partial(_send_entries, route=route), PACKET_SCHEMA
    )
    return (
        route.deliver(packets_df)
        .groupBy("shard")
        .applyInArrow(build_shard, SHARD_SCHEMA)
    )


def _send_entries(
    batches: Iterator[pa.RecordBatch], route: ShardRouter
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[Records]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                entries = batch.filter(lengths == length)
                words = [
                    entries[name].to_numpy().view(np.uint32)
                    for name in _words(0, length)
                ]
                hashes = fingerprints(hash_ngrams(words), route.shard_bits)
                yield hashes, entries["weight"].to_numpy(), entries["count"].to_numpy()

    return map(route.send, batch_records(iter_records(), _BLOCK_RECORDS))
