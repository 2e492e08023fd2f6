"""Shuffle large numbers of small records by packing them into a few compressed rows.

One Spark row per n-gram would take many times the size of the corpus. Instead, each task sorts a
block of records by shard and emits one compressed packet (the ``parcel`` column) per shard. A
packed record takes about five bytes, close to its entropy. A shard is a range of 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from boroscope.llm.spans import sizes_to_offsets, find_run_starts

PACKET_SCHEMA = "shard bigint, parcel binary"
# Above 2 ** HOP_BITS shards, packets would be too small to be efficient, so use more shuffle hops.
HOP_BITS = 12

Records = Sequence[np.ndarray]


def hash_to_shard(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` shards."""
    return (hashes >> np.uint64(1) >> np.uint64(63 - bits)).astype(
        np.min_scalar_type(2**bits)
    )


def batch_records(chunks: Iterable[Records], block_size: int) -> Iterator[Records]:
    """Concatenate chunks into blocks of about ``block_size`` records."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= block_size:
            block = _concat_chunks(buffer)
            buffer = []
            count = 0
            yield block
    if count:
        yield _concat_chunks(buffer)


def reduce_by_key(
    keys: np.ndarray, group_columns: Records, value_columns: Records
) -> Records:
    """Return one record per key, in key order: its group columns, then its summed values."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    sums = (
        np.add.reduceat(column[order], starts, dtype=np.int64)
        for column in value_columns
    )
    return [*(column[order[starts]] for column in group_columns), *sums]


def _concat_chunks(chunks: Iterable[Records]) -> Records:
    return [np.concatenate(parts) for parts in zip(*chunks)]


@dataclass(frozen=True)
class ShardRouter:
    """Routes columnar records of the given ``types`` to ``2 ** shard_bits`` shards.

    ``combine`` can pre-aggregate records at each hop, so that a hot key does not reach its shard
    once for every block of the corpus.
    """

    types: Sequence[type]
    hashes: Callable[[Records], np.ndarray]
    shard_bits: int
    hop_bits: int = HOP_BITS
    combine: Callable[[Records], Records] = list

    def send(self, records: Records) -> pa.RecordBatch:
        """Pack a block of records into packets for the first hop."""
        return self._pack(records, min(self.shard_bits, self.hop_bits))

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Shuffle packets through any remaining hops, so that ``shard`` is their final shard."""
        for bits in range(self.hop_bits, self.shard_bits, self.hop_bits):
            # Salt each coarse shard into groups the size of a final shard, then split each further.
            # A retried task may produce different packets, so derive the salt from the partition id.
            salt = spark_partition_id() % 2 ** (self.shard_bits - bits)
            repack = partial(
                self._repack, bits=min(self.shard_bits, bits + self.hop_bits)
            )
            groups = packets.withColumn("lot", salt).groupBy("shard", "lot")
            packets = groups.applyInArrow(lambda table: repack(table), PACKET_SCHEMA)
        return packets

    def unpack(self, packets: Iterable[pa.Scalar]) -> Records:
        """Decode one or more packets. Each packet's records are sorted by their first column."""
        decompress = zstandard.ZstdDecompressor().decompress
        byte_offsets = sizes_to_offsets(
            [np.dtype(dtype).itemsize for dtype in self.types]
        )
        chunks = []
        for packet in packets:
            planes = np.frombuffer(decompress(packet.as_py()), np.uint8).reshape(
                byte_offsets[-1], -1
            )
            deltas, *other_columns = (
                np.ascontiguousarray(planes[start:end].T).reshape(-1).view(dtype)
                for (start, end), dtype in zip(pairwise(byte_offsets), self.types)
            )
            chunks.append([np.cumsum(deltas, dtype=deltas.dtype), *other_columns])
        return _concat_chunks(chunks)

    def _repack(self, packets: pa.Table, bits: int) -> pa.Table:
        return pa.table(self._pack(self.unpack(packets["parcel"]), bits))

    def _pack(self, records: Records, bits: int) -> pa.RecordBatch:
        """Pack by shard, delta-encoding the first column and compressing byte planes separately."""
        records = self.combine(records)
        shards = hash_to_shard(self.hashes(records), bits)
        order = np.argsort(records[0])
        order = order[np.argsort(shards[order], kind="stable")]
        starts = find_run_starts(shards[order])
        compressor = zstandard.ZstdCompressor(level=1)
        packets = []
        for indices in np.split(order, starts[1:]):
            columns = [
                column[indices].astype(dtype)
                for column, dtype in zip(records, self.types)
            ]
            columns[0][1:] = np.diff(columns[0])
            frame = compressor.compressobj(sum(column.nbytes for column in columns))
            blocks = [
                frame.compress(plane.tobytes())
                + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
                for column in columns
                for plane in column.view(np.uint8).reshape(len(indices), -1).T
            ]
            packets.append(b"".join([*blocks, frame.flush()]))
        return pa.record_batch(
            {"shard": shards[order[starts]].astype(np.int64), "parcel": packets}
        )
