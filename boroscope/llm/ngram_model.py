"""An n-gram language model stored as sorted hash arrays, with document perplexity scoring.

In a back-off model, the log probability of a text is a sum with one term per n-gram, for every
length up to the model order. The model is therefore a single lookup table from n-gram hash to
weight, where missing n-grams have weight zero. The table grows with the corpus and is never
collected: it is hash-partitioned into shards, each stored as one row of sorted arrays.

Only the head, a bounded set of the most frequent n-grams, is broadcast. This resolves all hot keys
map-side. The remaining n-grams are routed to their shards, which return partial sums. Text is not
shuffled, and weights are integers, so results do not depend on summation order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    sequence,
)

from boroscope.llm.batches import map_batches, slice_batches, together
from boroscope.llm.parcels import (
    HOP_BITS,
    PACKET_SCHEMA,
    Records,
    ShardRouter,
    batch_records,
    reduce_by_key,
)
from boroscope.llm.spans import (
    GOLDEN_GAMMA,
    Texts,
    mix64,
    offsets_to_segment_ids,
    find_run_starts,
)
from boroscope.sources import files

UNITS_PER_NAT = 2**16
SHARD_SCHEMA = "shard bigint, hashes binary, weights binary, counts binary"
BOUNDARY_ID = 0
# Number of hash bits after the shard prefix that identify an n-gram within its shard.
_FINGERPRINT_BITS = 36
_BLOCK_RECORDS = 2**20
_NULL_ID = -(2**63)


@dataclass(frozen=True)
class ShardLayout:
    """Sharding settings: text bytes per shard, broadcast n-gram limit, and fan-out per hop."""

    shard_text_bytes: int = 2**24
    head_size: int = 2**20
    hop_bits: int = HOP_BITS

    def shard_bits(self, docs: DataFrame) -> int:
        """Return log2 of the number of shards needed for the documents' n-grams."""
        total_bytes = docs.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + 8)
        ).first()[0]
        return math.ceil(math.log2(max(1, (total_bytes or 0) / self.shard_text_bytes)))


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram weight table, plus a constant weight added for each predicted word."""

    order: int
    shard_bits: int
    word_weight: int
    shards: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.shards.write.parquet(files.join(path, "shards"), compression="zstd")
        settings = [lit(self.order), lit(self.shard_bits), lit(self.word_weight)]
        settings_df = self.shards.sparkSession.range(1).select(settings)
        settings_df.toDF("order", "shard_bits", "word_weight").write.parquet(
            files.join(path, "settings")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load a saved model from a directory."""
        settings, shards = (
            spark.read.parquet(files.join(files.escape_glob(path), name))
            for name in ("settings", "shards")
        )
        return cls(*settings.first(), shards)


def build_context_windows(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return word id arrays at lags 0 to ``order - 1``, and each text's offsets into them.

    Words are split on whitespace, and their ids are 32-bit hashes. Each text is padded on both
    sides with ``order - 1`` boundary tokens. The trailing ones are predicted like words.
    """
    batch = Texts(texts)
    words, padding = batch.words(), order - 1
    offsets = words.bounds + padding * np.arange(len(batch) + 1)
    word_ids = np.full(padding + offsets[-1], BOUNDARY_ID, np.uint32)
    positions = np.arange(len(words.starts)) + padding * (
        offsets_to_segment_ids(words.bounds) + 1
    )
    word_ids[positions] = np.maximum(
        batch.hashes(words) >> np.uint64(32), BOUNDARY_ID + 1
    )
    return [
        word_ids[padding - lag : len(word_ids) - lag] for lag in range(order)
    ], offsets


def hash_ngrams(word_ids: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each n-gram, given columns of word ids ordered from last word to first."""
    return reduce(
        lambda hashes, ids: mix64(hashes + GOLDEN_GAMMA + ids),
        word_ids,
        np.zeros(1, np.uint64),
    )


def fingerprints(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    """Clear the low hash bits that are not needed to distinguish n-grams within a shard."""
    unused_bits = np.uint64(max(0, 64 - shard_bits - _FINGERPRINT_BITS))
    return hashes >> unused_bits << unused_bits


def compute_perplexities(
    docs: DataFrame, model: NgramModel, layout: ShardLayout = ShardLayout()
) -> DataFrame:
    """Compute ``perplexity`` per integer ``doc_id``. The model may be trained on another corpus.

    Rows with the same id, including null, are scored together as one document. Null text is
    treated as empty, and empty text is scored on its boundary tokens alone.
    """
    shard_bits = max(model.shard_bits, layout.shard_bits(docs))
    dtypes = (np.int64, np.uint64, np.int64, np.int32)
    request_router = ShardRouter(
        dtypes, lambda records: records[1], shard_bits, layout.hop_bits
    )
    head = docs.sparkSession.sparkContext.broadcast(
        _collect_top_ngrams(model.shards, layout.head_size)
    )
    send_lookups = partial(
        _send_lookups,
        head=head,
        route=request_router,
        order=model.order,
        shard_bits=model.shard_bits,
    )
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID)).alias("id")
    requests = request_router.deliver(
        map_batches(docs.select(doc_id, "text"), send_lookups, PACKET_SCHEMA)
    )

    num_replicas = 2 ** (shard_bits - model.shard_bits)
    target_shards = sequence(
        col("shard") * num_replicas, (col("shard") + 1) * num_replicas - 1
    )
    tables = model.shards.select(
        explode(target_shards).alias("shard"), "hashes", "weights"
    )
    tables_and_requests = tables.unionByName(requests, allowMissingColumns=True)
    response_router = ShardRouter(
        [np.int64] * 3,
        lambda records: mix64(records[0].view(np.uint64)),
        shard_bits,
        layout.hop_bits,
        combine=lambda records: reduce_by_key(records[0], records[:1], records[1:]),
    )
    resolve_lookups = partial(
        _resolve_lookups, route=request_router, back=response_router
    )
    responses = together(tables_and_requests, "shard", isnull("hashes")).mapInArrow(
        resolve_lookups, PACKET_SCHEMA
    )

    def aggregate_perplexity(packets: pa.Table) -> pa.Table:
        doc_ids, weights, word_counts = response_router.combine(
            response_router.unpack(packets["parcel"])
        )
        perplexity = np.exp(-(weights / word_counts + word_weight) / UNITS_PER_NAT)
        return pa.table(
            {
                "doc_id": pa.array(doc_ids, mask=doc_ids == _NULL_ID),
                "perplexity": perplexity,
            }
        )

    word_weight = model.word_weight
    by_shard = response_router.deliver(responses).groupBy("shard")
    return by_shard.applyInArrow(
        aggregate_perplexity, "doc_id bigint, perplexity double"
    )


def _collect_top_ngrams(
    shards: DataFrame, max_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted hashes and weights of up to ``max_ngrams`` most frequent n-grams."""

    def explode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, weights, counts in zip(
                batch["hashes"], batch["weights"], batch["counts"]
            ):
                # Log-scale buckets: 16 levels per doubling of a 64-bit count, about 1,000 at most.
                level = (16 * np.log2(_binary_to_numpy(counts, np.int64) + 1)).astype(
                    np.int32
                )
                columns = [
                    _binary_to_numpy(hashes, np.int64),
                    _binary_to_numpy(weights, np.int32),
                    level,
                ]
                yield pa.record_batch(columns, ["hash", "weight", "level"])

    ngrams = shards.mapInArrow(explode_shards, "hash bigint, weight int, level int")
    min_level, remaining = math.inf, max_ngrams
    for level, count in sorted(ngrams.groupBy("level").count().collect(), reverse=True):
        remaining -= count
        min_level = level if remaining >= 0 else min_level
    head = ngrams.filter(col("level") >= min_level).select("hash", "weight").toArrow()
    hashes = head["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], head["weight"].to_numpy()[order]


def _binary_to_numpy(value: pa.Scalar, dtype: type) -> np.ndarray:
    return np.frombuffer(value.as_py(), dtype)


def _look_up_weights(
    query_hashes: np.ndarray, hashes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted ``hashes``, returning a match mask and weights (0 if missing)."""
    if not len(hashes):
        return np.zeros(len(query_hashes), bool), np.zeros(len(query_hashes), np.int64)
    order = np.argsort(query_hashes)
    positions = np.empty(len(query_hashes), np.int64)
    positions[order] = np.searchsorted(hashes[:-1], query_hashes[order])
    found = hashes[positions] == query_hashes
    return found, np.where(found, weights[positions], np.int64(0))


def _send_lookups(
    batches: Iterator[pa.RecordBatch],
    head: Broadcast,
    route: ShardRouter,
    order: int,
    shard_bits: int,
) -> Iterator[pa.RecordBatch]:
    """Emit a (doc_id, hash, 0, 0) lookup request for each n-gram not in the broadcast head.

    One extra record per document carries its total head weight and predicted word count.
    """

    def generate_requests() -> Iterator[Records]:
        for batch in slice_batches(batches, "text"):
            doc_ids, (word_ids, offsets) = batch[
                "id"
            ].to_numpy(), build_context_windows(batch["text"], order)
            ngram_doc_ids = doc_ids[offsets_to_segment_ids(offsets)]
            head_weights = 0
            for length in range(1, order + 1):
                hashes = fingerprints(hash_ngrams(word_ids[:length]), shard_bits)
                found, weights = _look_up_weights(hashes, *head.value)
                head_weights += np.add.reduceat(weights, offsets[:-1])
                zeros = np.zeros(len(hashes) - found.sum(), np.int32)
                yield ngram_doc_ids[~found], hashes[~found], zeros, zeros
            yield doc_ids, mix64(doc_ids.view(np.uint64)), head_weights, np.diff(
                offsets
            ).astype(np.int32)

    return map(route.send, batch_records(generate_requests(), _BLOCK_RECORDS))


def _resolve_lookups(
    batches: Iterator[pa.RecordBatch], route: ShardRouter, back: ShardRouter
) -> Iterator[pa.RecordBatch]:
    """Sum each packet's weights by document. A shard's table, if any, must precede its packets."""
    tables = {}
    empty_table = (np.zeros(0), np.zeros(0))

    def generate_partial_sums() -> Iterator[Records]:
        for batch in batches:
            columns = (
                batch["shard"].to_pylist(),
                batch["hashes"],
                batch["weights"],
                batch["parcel"],
            )
            for shard, hashes, weights, packet in zip(*columns):
                if hashes.is_valid:
                    tables.clear()
                    tables[shard] = _binary_to_numpy(
                        hashes, np.uint64
                    ), _binary_to_numpy(weights, np.int32)
                    continue
                doc_ids, query_hashes, head_weights, word_counts = route.unpack(
                    [packet]
                )
                starts = find_run_starts(doc_ids)
                _, shard_weights = _look_up_weights(
                    query_hashes, *tables.get(shard, empty_table)
                )
                weight_sums = np.add.reduceat(
                    np.where(word_counts, head_weights, shard_weights), starts
                )
                count_sums = np.add.reduceat(word_counts, starts, dtype=np.int64)
                yield [
                    column[(weight_sums | count_sums) != 0]
                    for column in (doc_ids[starts], weight_sums, count_sums)
                ]

    return map(back.send, batch_records(generate_partial_sums(), _BLOCK_RECORDS))
