"""Shuffle a corpus of any size and split it into shards whose row counts differ by at most one.

This is a two-pass external shuffle. A seeded hash of the id assigns each record to one of many
buckets that fit in memory, and each bucket is then permuted with a Fisher-Yates shuffle. The
concatenated buckets form a uniform permutation of the corpus, and the shards are equal-sized
ranges of it. The texts are shuffled once, and no Python runs on the executors.

The result depends on the rows and the seed, not on the input partitioning. Null and empty texts
get no special treatment. Rows with a duplicate or null ``doc_id`` are bucketed independently, even
if identical. Existing ``shard`` and ``slot`` columns are replaced. An empty table has no shards.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    concat,
    count,
    element_at,
    explode,
    first,
    get,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    to_json,
    transform,
    when,
    xxhash64,
)

from boroscope.functions.utc import floor_div
from boroscope.llm.batches import pack_columns
from boroscope.llm.bloom import BloomFilter
from boroscope.llm.scratch import SHUFFLE_CLEANUP_CONFIG, Scratch
from boroscope.operators.columns import named_struct
from boroscope.operators.sequences import Sequences
from boroscope.session import use_default_settings
from boroscope.sources.files import escape_glob

BUCKET_BYTES = 2**24
# Estimated size of a record excluding its text. This also bounds the record count per bucket.
RECORD_BYTES = 256
_DUPLICATES_PER_CHUNK = 4_096
# JSON timestamps default to millisecond precision, which would make distinct rows compare equal.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_ROW_KEY_COLUMNS = ("doc_id", "content", "copy")


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    ``docs`` is read more than once and must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    row_count, text_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    num_buckets = max(
        num_shards,
        math.ceil(((text_bytes or 0) + row_count * RECORD_BYTES) / bucket_bytes),
    )
    scratch = Scratch(docs.sparkSession, "buckets")
    bucketed = _assign_unique_keys(docs, scratch).withColumn(
        "bucket", pmod(xxhash64(lit(seed), *_ROW_KEY_COLUMNS), lit(num_buckets))
    )

    bucket_window = Window.partitionBy("bucket").orderBy(*_ROW_KEY_COLUMNS)
    position = col("first") + element_at("places", col("arrival"))
    shard = floor_div(position * num_shards, max(row_count, 1))
    slot = position - floor_div(shard * row_count + num_shards - 1, num_shards)
    return (
        bucketed.withColumn("arrival", row_number().over(bucket_window))
        # Avoid a broadcast: the permutation table has few rows but one array element per document.
        .join(
            _compute_bucket_permutations(bucketed, num_buckets, seed, scratch).hint(
                "merge"
            ),
            "bucket",
        ).select("row.*", shard.cast("int").alias("shard"), slot.alias("slot"))
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write to a new ``path``, partitioned by shard with files sorted by slot, and read it back."""
    spark = docs.sparkSession
    sharded = assign_shards(docs, num_shards, seed, bucket_bytes)
    with use_default_settings(spark, SHUFFLE_CLEANUP_CONFIG):
        sharded.sortWithinPartitions("shard", "slot").write.parquet(
            path, partitionBy="shard", compression="zstd"
        )
    return spark.read.schema(sharded.schema).parquet(escape_glob(path))


def _assign_unique_keys(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Give each ``row`` a unique key in ``_ROW_KEY_COLUMNS``.

    Only rows whose id may be duplicated are shuffled, and a content hash distinguishes them.
    Identical rows are aggregated map-side, then exploded back into numbered copies.
    """
    id_hash = xxhash64("doc_id")
    rows = docs.select(
        "doc_id", pack_columns(docs, without=["shard", "slot"]).alias("row")
    )
    candidates, unique = BloomFilter.of(docs, id_hash, scratch, min_hits=2).split(
        rows, id_hash
    )
    chunk_start = col("lot")
    last_copy = col("copies") - 1
    keyed_candidates = (
        candidates.groupBy(
            "doc_id",
            xxhash64(to_json("row", _TIMESTAMP_FORMAT_OPTIONS)).alias("content"),
        )
        .agg(first("row").alias("row"), count("*").alias("copies"))
        .withColumn(
            "lot", explode(sequence(lit(0), last_copy, lit(_DUPLICATES_PER_CHUNK)))
        )
        .repartition("content", "lot")
        .withColumn(
            "copy",
            explode(
                sequence(
                    chunk_start,
                    least(chunk_start + _DUPLICATES_PER_CHUNK - 1, last_copy),
                )
            ),
        )
    )
    keyed_unique = unique.withColumns({"content": lit(0), "copy": lit(0)})
    return keyed_unique.unionByName(keyed_candidates.select(keyed_unique.columns))


def _compute_bucket_permutations(
    bucketed: DataFrame, num_buckets: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Compute each bucket's global start offset (``first``) and row permutation (``places``)."""
    bucket_sizes = scratch.store(
        bucketed.groupBy("bucket").count().withColumn("corpus", lit(0))
    )
    size, bucket = col("count"), col("bucket")
    running_totals = Sequences.of(
        bucket_sizes, ["corpus"], ["bucket"], num_buckets
    ).with_running_total("end", size)
    permutation = fisher_yates(
        size.cast("int"), lambda step: pmod(xxhash64(lit(seed), bucket, step), step + 1)
    )
    return running_totals.rows.repartition("bucket").select(
        bucket, (col("end") - size).alias("first"), permutation.alias("places")
    )


def fisher_yates(size: Column, draw_index: Callable[[Column], Column]) -> Column:
    """Return the final positions of ``size`` >= 1 items after an inside-out Fisher-Yates shuffle.

    Step ``i`` draws an index ``j`` from 0 to ``i``, moves the element at ``j`` to ``i``, and writes
    item ``i`` to ``j``. Spark arrays are immutable, so applying the swaps one by one would copy the
    array at each step. However, an element stays at its index until a later step draws that index,
    and then moves to that step's index. Sorting the draws yields these moves as pointers, and
    pointer doubling resolves them to final positions, giving the same permutation in O(n log n).
    """
    steps = sequence(lit(0), size - 1)
    # Node k is the element that step k moves to index k, and node size + k is item k.
    moves = transform(steps, lambda step: named_struct(place=step, node=step))
    inserts = transform(
        steps,
        lambda step: named_struct(place=draw_index(step).cast("int"), node=size + step),
    )

    def build_pointers(writes: Column) -> Column:
        """Map each node to its successor, or to ``-1 - place`` if it is never displaced."""

        def build_pointer(write: Column, index: Column) -> Column:
            displacing_step = get(writes, index + 1)["node"] - size
            target = when(displacing_step >= 0, displacing_step).otherwise(
                -1 - write["place"]
            )
            return named_struct(node=write["node"], target=target)

        return sort_array(transform(writes, build_pointer))["target"]

    def double_pointers(pointers: Column, _: Column) -> Column:
        return transform(
            pointers,
            lambda target: when(target < 0, target).otherwise(get(pointers, target)),
        )

    # Wrap the writes in a single-element array so they are sorted once rather than at each use.
    pointers = transform(array(sort_array(concat(moves, inserts))), build_pointers)[0]
    resolved = aggregate(
        sequence(lit(0), ceil(log2(size)).cast("int")), pointers, double_pointers
    )
    return transform(F.slice(resolved, size + 1, size), lambda encoded: -1 - encoded)
