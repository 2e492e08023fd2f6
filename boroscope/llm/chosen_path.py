"""Generate similarity join candidates with Chosen Path (Christiani, Pagh, Sivertsen, 2018).

Each set is embedded as the tokens of its MinHash signature. A run starts with all sets in one
bucket. A bucket samples each signature position with probability 1 / (threshold * length) and
splits into one child bucket per token that its sets share at that position. A pair at the
threshold therefore collides in one child bucket on average, while less similar pairs quickly
separate. Small buckets are compared by brute force on sketches. Large ones are split again, unless
their sets are too similar for a split to separate. Runs repeat until the target recall is reached.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from boroscope.llm.batches import slice_batches, together, rebatch_by_key
from boroscope.llm.scratch import Scratch
from boroscope.llm.shingles import SIGNATURE_LENGTH, SKETCH_BITS, count_sketch_matches
from boroscope.llm.spans import GOLDEN_GAMMA, mix64, to_byte_buffer, find_run_starts
from boroscope.operators.columns import union_by_name
from boroscope.operators.components import union_components

_PLANNED_DEPTH = 4
_DENSITY_SAMPLE_SIZE = 48


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for the similarity search.

    ``recall`` is the minimum probability of finding a pair exactly at ``threshold``; it is higher
    for more similar pairs. Buckets of up to ``bucket_limit`` sets are compared by brute force.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 2_048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1], and the recall in (0, 1)"
            )
        if not self.min_agreement():
            raise ValueError(
                f"Signatures cannot reach this recall at threshold {self.threshold}"
            )

    def min_agreement(self) -> int:
        """Return the sketch matches a candidate needs, using 10% of the false-negative budget."""
        return int(np.searchsorted(np.cumsum(self._sharing()), (1 - self.recall) / 10))

    def assured_recall(self, depths: Sequence[int]) -> float:
        """Compute recall at the threshold from each run's max depth, using a branching process."""
        shared_counts = np.arange(SIGNATURE_LENGTH + 1)
        miss_prob = np.ones(len(shared_counts))
        for depth in depths:
            survival_prob = np.ones(len(shared_counts))
            for _ in range(depth):
                survival_prob = (
                    1 - (1 - self.sampling_rate() * survival_prob) ** shared_counts
                )
            miss_prob *= 1 - survival_prob
        return float(
            self._sharing()
            @ ((1 - miss_prob) * (shared_counts >= self.min_agreement()))
        )

    def sampling_rate(self) -> float:
        """Return the probability that a bucket splits on a given signature position."""
        return min(1.0, 1 / (self.threshold * SIGNATURE_LENGTH))

    def _sharing(self) -> np.ndarray:
        """Return the binomial distribution of shared token counts for a pair at the threshold."""
        n, p = SIGNATURE_LENGTH, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )


@dataclass(frozen=True)
class Candidates:
    """Edges (``a``, ``b``) connecting all candidates, and the ``path`` of each node's buckets."""

    edges: DataFrame
    leaves: DataFrame


class _SplitResult(NamedTuple):
    """The members of the leaf buckets from one split, and any sets that need further splitting."""

    small: DataFrame
    dense: DataFrame | None = None
    frontier: DataFrame | None = None


def find_candidates(
    sets: DataFrame, config: SearchConfig, scratch: Scratch
) -> Candidates:
    """Find candidates in a materialized table of ``node``, ``signature`` and ``sketch``.

    Runs execute in parallel. Their depth is only known at runtime, so if it exceeds the planned
    depth, extra runs are added to reach the target recall.
    """
    depths, levels = [], []
    while config.assured_recall(depths) < config.recall:
        planned_depth = max(depths, default=_PLANNED_DEPTH)
        num_runs = next(
            num_runs
            for num_runs in count(1)
            if config.assured_recall(depths + [planned_depth] * num_runs)
            >= config.recall
        )
        root_paths = [
            xxhash64(lit(config.seed), lit(len(depths) + run))
            for run in range(num_runs)
        ]
        frontier = sets.withColumn("paths", array(root_paths))
        depth = 0
        while frontier is not None:
            levels.append(_split_buckets(frontier, sets, config, scratch))
            frontier, depth = levels[-1].frontier, depth + 1
        depths += [depth] * num_runs

    small_dfs = [level.small for level in levels]
    dense_dfs = [level.dense for level in levels if level.dense is not None]
    members = (
        union_by_name(small_dfs)
        .drop("first")
        .join(sets.select("node", "sketch"), "node")
    )
    # Sorting buckets by size minimizes wasted comparisons. The ordering is total,
    # so a retried task produces the same spanning forest.
    forest_edges = (
        members.repartition("path")
        .sortWithinPartitions("size", "path", "node")
        .mapInArrow(
            partial(_compare_all_pairs, min_agreement=config.min_agreement()),
            "a long, b long",
        )
    )
    star_edges = [
        df.select(col("node").alias("a"), col("first").alias("b")) for df in dense_dfs
    ]
    leaves = union_by_name(small_dfs + dense_dfs).select("node", "path")
    return Candidates(union_by_name([forest_edges, *star_edges]).distinct(), leaves)


def _split_buckets(
    frontier: DataFrame, sets: DataFrame, config: SearchConfig, scratch: Scratch
) -> _SplitResult:
    """Split every bucket once. ``frontier`` has one row per set, with its bucket ``paths``."""
    extend_paths = partial(_split, rate=config.sampling_rate())
    assignments = scratch.store(
        frontier.select("node", "signature", "paths").mapInArrow(
            extend_paths, "node long, path long"
        )
    )
    is_large = col("size") > config.bucket_limit
    buckets, bucket_metrics = scratch.store_measured(
        assignments.groupBy("path")
        .agg(F.count("*").alias("size"), F.min("node").alias("first"))
        .filter(col("size") > 1),
        large=count_if(is_large),
    )
    members = scratch.store(assignments.join(buckets, "path"))
    small_df = members.filter(~is_large)
    large_df = members.filter(is_large)
    if not bucket_metrics["large"]:
        return _SplitResult(small_df)

    # Sampling only decides whether a large bucket is split again; no members are dropped.
    sample = large_df.filter(
        pmod(xxhash64("node", "path"), col("size")) < _DENSITY_SAMPLE_SIZE
    )
    sample_sketches = together(
        sample.join(sets.select("node", "sketch"), "node"), "path"
    )
    dense_paths, dense_metrics = scratch.store_measured(
        sample_sketches.mapInArrow(
            _compute_mean_agreement, "path long, agreement double"
        )
        .filter(col("agreement") >= config.min_agreement())
        .select("path"),
        buckets=F.count("*"),
    )
    dense_df = large_df.join(dense_paths, "path", "left_semi")
    if dense_metrics["buckets"] == bucket_metrics["large"]:
        return _SplitResult(small_df, dense_df)
    remaining_by_node = large_df.join(dense_paths, "path", "left_anti").groupBy("node")
    paths = remaining_by_node.agg(collect_list("path").alias("paths"))
    return _SplitResult(small_df, dense_df, paths.join(sets, "node"))


def _split(batches: Iterator[pa.RecordBatch], rate: float) -> Iterator[pa.RecordBatch]:
    """Extend each set's paths with its token at every signature position that the path samples."""
    position_hashes = mix64(
        np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    for batch in slice_batches(batches, "signature"):
        tokens = (
            to_byte_buffer(batch["signature"])[0]
            .view(np.uint32)
            .reshape(batch.num_rows, -1)
        )
        paths = batch["paths"].flatten().dictionary_encode()
        hashes = mix64(
            paths.dictionary.to_numpy().view(np.uint64)[:, None] + position_hashes
        )
        path_indices = paths.indices.to_numpy()
        sampled, positions = np.nonzero((hashes < rate * 2.0**64)[path_indices])
        row_indices = np.repeat(
            np.arange(batch.num_rows), pc.list_value_length(batch["paths"])
        )[sampled]
        child_paths = mix64(
            mix64(hashes[path_indices[sampled], positions])
            + tokens[row_indices, positions]
        )
        yield pa.record_batch(
            {
                "node": batch["node"].take(row_indices),
                "path": child_paths.view(np.int64),
            }
        )


def _unpack_sketches(batch: pa.RecordBatch) -> np.ndarray:
    sketches = (
        to_byte_buffer(batch["sketch"])[0]
        .view(np.uint64)
        .reshape(batch.num_rows, SKETCH_BITS, -1)
    )
    return np.ascontiguousarray(sketches.transpose(1, 2, 0))


def _compute_mean_agreement(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the mean pairwise sketch agreement of each bucket's sample, or 0 if it has no pairs."""
    for batch in rebatch_by_key(batches, "path"):
        sketches = _unpack_sketches(batch)
        starts = find_run_starts(batch["path"].to_numpy())
        means = []
        for start, end in pairwise([*starts, batch.num_rows]):
            left, right = np.triu_indices(end - start, 1)
            match_counts = count_sketch_matches(
                sketches[..., start + left], sketches[..., start + right]
            )
            means.append(match_counts.mean() if len(match_counts) else 0.0)
        yield pa.record_batch({"path": batch["path"].take(starts), "agreement": means})


def _compare_all_pairs(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket and yield a spanning forest of the matching pairs."""
    for batch in rebatch_by_key(batches, "path"):
        sketches = _unpack_sketches(batch)
        paths = batch["path"].to_numpy()
        sizes = batch["size"].to_numpy()
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        for offset in range(1, sizes[-1]):
            start = np.searchsorted(sizes, offset, side="right")
            left_slice = slice(start, -offset)
            right_slice = slice(start + offset, None)
            is_similar = (
                count_sketch_matches(
                    sketches[..., left_slice], sketches[..., right_slice]
                )
                >= min_agreement
            )
            left = start + np.flatnonzero(
                is_similar & (paths[left_slice] == paths[right_slice])
            )
            roots = union_components(
                roots, node_indices[left], node_indices[left + offset]
            )
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})
