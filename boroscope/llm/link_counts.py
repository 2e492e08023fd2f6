"""Verify candidates exactly and count each shingle set's links without materializing the pairs.

A group of n near duplicates has up to n * n / 2 links. Each connected component of candidates (a
neighbourhood) is therefore compared using matrices within tasks, which emit only a link count and
a spanning edge per set.

A neighbourhood too large for one task is split into blocks. Each set is compared with its own block
and with every earlier block containing a set it shared a bucket with, so no pair is counted twice.
Jaccard distance is a metric, so the triangle inequality prunes comparisons in dense clusters. Given
a link radius r, sets within r / 2 of the neighbourhood's centre (the core) are all linked to each
other, and none of them is linked to a set more than 3 r / 2 from the centre.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from boroscope.llm.batches import slice_batches, together, rebatch_by_key
from boroscope.llm.groups import with_group_aggregates
from boroscope.llm.scratch import Scratch
from boroscope.llm.shingles import ShingleSets
from boroscope.llm.spans import find_run_starts
from boroscope.operators.columns import union_by_name
from boroscope.operators.components import union_components

BLOCK_BYTES = 2**21
# Minimum bytes each text counts toward its block's size, which bounds the number of sets per block.
MIN_CANDIDATE_LOAD = 4_096

_FAR, _FRINGE, _CORE = range(3)
_RESIDENT, _HOST, _VISITOR = range(3)
_EPSILON = 1e-9


def count_links(
    candidates_df: DataFrame,
    leaves_df: DataFrame,
    width: int,
    threshold: float,
    scratch: Scratch,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return rows of ``node``, a partial ``links`` count, and a ``root`` connected to that node.

    ``candidates_df`` must be materialized and contain each candidate's ``node``, ``neighbourhood``,
    ``text`` and ``copies`` (the weight of a link to that node).
    """
    load_bytes = greatest(octet_length("text"), lit(MIN_CANDIDATE_LOAD))
    skewed_groups_df, metrics = scratch.store_measured(
        candidates_df.groupBy("neighbourhood")
        .agg(
            ceil(F.sum(load_bytes) / block_bytes).alias("blocks"),
            F.min("node").alias("first"),
        )
        .filter(col("blocks") > 1),
        crowds=count("*"),
    )
    non_skewed_df = candidates_df.join(skewed_groups_df, "neighbourhood", "left_anti")
    tile_dfs = [_assign_tile_roles(non_skewed_df, ["neighbourhood"], _RESIDENT)]
    core_link_dfs = []
    if metrics["crowds"]:
        skewed_df = candidates_df.join(skewed_groups_df, "neighbourhood").withColumn(
            "load", load_bytes
        )
        zoned_df = scratch.store(_assign_zones(skewed_df, width, 1 - threshold))
        tile_dfs += _assign_skewed_tiles(zoned_df, leaves_df, block_bytes, scratch)
        core_link_dfs = [_count_core_links(zoned_df)]
    compare = partial(_compare_tiles, width=width, threshold=threshold)
    tiles_df = together(union_by_name(tile_dfs), "tile", "seat")
    return union_by_name(
        [
            tiles_df.mapInArrow(compare, "node long, links long, root long"),
            *core_link_dfs,
        ]
    )


def _assign_tile_roles(rows: DataFrame, tile_keys: list[str], role: int) -> DataFrame:
    """Assign each row a tile id and a comparison role.

    A tile either self-joins its ``_RESIDENT`` rows or compares ``_HOST`` with ``_VISITOR`` rows.
    """
    tile_cols = xxhash64(*tile_keys).alias("tile"), lit(role).alias("seat")
    return rows.select(*tile_cols, "node", "copies", "text")


def _hash_bucket(node: str, num_buckets_col: str) -> Column:
    """Hash a node into a bucket. Different bucket-count columns give independent assignments."""
    return pmod(xxhash64(node, lit(num_buckets_col)), col(num_buckets_col))


def _assign_zones(skewed_df: DataFrame, width: int, radius: float) -> DataFrame:
    """Assign each set a ``zone`` and ``block``, numbering far blocks first and core blocks last.

    Results are correct for any centre. The shingles in most of one bucket's sets are a good choice.
    """
    passthrough_cols = [
        "neighbourhood",
        "node",
        "copies",
        "text",
        "load",
        "blocks",
        "lot",
    ]

    def compute_centre(bucket: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets.of(bucket["text"].combine_chunks(), width)
        hashes, counts = np.unique(shingle_sets.hashes, return_counts=True)
        centre = hashes[2 * counts > bucket.num_rows].tobytes()
        return bucket.select(["neighbourhood", "blocks"])[:1].append_column(
            "centre", [[centre]]
        )

    def compute_distances(bucket: pa.Table, centres: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets.of(bucket["text"].combine_chunks(), width)
        centre = np.frombuffer(centres["centre"][0].as_py(), np.uint64)
        overlap = np.add.reduceat(
            np.isin(shingle_sets.hashes, centre),
            shingle_sets.bounds[:-1],
            dtype=np.int64,
        )
        return bucket.append_column(
            "distance", [1 - overlap / (shingle_sets.sizes + len(centre) - overlap)]
        )

    bucketed_df = skewed_df.withColumn("lot", _hash_bucket("node", "blocks"))
    centres_df = (
        bucketed_df.filter(col("lot") == _hash_bucket("first", "blocks"))
        .groupBy("neighbourhood")
        .applyInArrow(compute_centre, "neighbourhood long, blocks long, centre binary")
        .withColumn("lot", explode(sequence(lit(0), col("blocks") - 1)))
    )
    bucketed_df = bucketed_df.select(passthrough_cols)
    distances_df = (
        bucketed_df.groupBy("neighbourhood", "lot")
        .cogroup(centres_df.groupBy("neighbourhood", "lot"))
        .applyInArrow(
            compute_distances, bucketed_df.withColumn("distance", lit(0.0)).schema
        )
    )
    zone = (
        when(col("distance") < radius / 2 - _EPSILON, _CORE)
        .when(col("distance") > 3 * radius / 2 + _EPSILON, _FAR)
        .otherwise(_FRINGE)
    )
    return distances_df.withColumns(
        {"zone": zone, "block": zone * col("blocks") + col("lot")}
    )


def _count_core_links(zoned_df: DataFrame) -> DataFrame:
    core_df = zoned_df.filter(col("zone") == _CORE).select(
        "neighbourhood", "node", "copies"
    )
    totals_df = with_group_aggregates(
        core_df, ["neighbourhood"], "node", total=F.sum("copies"), root=F.min("node")
    )
    return totals_df.select(
        "node", (col("total") - col("copies")).alias("links"), "root"
    )


def _assign_skewed_tiles(
    zoned_df: DataFrame, leaves_df: DataFrame, block_bytes: int, scratch: Scratch
) -> list[DataFrame]:
    """Build tiles comparing each non-core block with itself and each bucket of its probe rows."""
    is_non_core = col("zone") != _CORE
    node_paths_df = scratch.store(
        zoned_df.select("node", "neighbourhood", "zone", "block").join(
            leaves_df, "node"
        )
    )
    probe_zones = explode(sequence(col("zone"), col("zone") + 1))
    target_blocks_df = (
        node_paths_df.filter(is_non_core)
        .select(
            "path",
            "neighbourhood",
            col("block").alias("host"),
            probe_zones.alias("zone"),
        )
        .distinct()
    )
    probes_df = scratch.store(
        node_paths_df.join(
            scratch.store(target_blocks_df), ["path", "neighbourhood", "zone"]
        )
        .filter(col("host") < col("block"))
        .select("node", "host")
        .distinct()
    )
    # Avoid a broadcast join: near duplicates use far more memory than their compressed size suggests.
    probes_df = probes_df.join(zoned_df.hint("merge"), "node")
    bucket_counts_df = scratch.store(
        probes_df.groupBy("neighbourhood", "host").agg(
            ceil(F.sum("load") / block_bytes).alias("sittings")
        )
    )
    non_core_df = zoned_df.filter(is_non_core).withColumn("host", col("block"))
    all_buckets = explode(sequence(lit(0), col("sittings") - 1))
    block_keys = ["neighbourhood", "host"]
    tile_keys = ["neighbourhood", "host", "sitting"]
    bucketed_probes_df = probes_df.join(bucket_counts_df, block_keys).withColumn(
        "sitting", _hash_bucket("node", "sittings")
    )
    return [
        _assign_tile_roles(non_core_df, block_keys, _RESIDENT),
        _assign_tile_roles(
            non_core_df.join(bucket_counts_df, block_keys).withColumn(
                "sitting", all_buckets
            ),
            tile_keys,
            _HOST,
        ),
        _assign_tile_roles(bucketed_probes_df, tile_keys, _VISITOR),
    ]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], width: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(slice_batches(batches, "text"), "tile"):
        shingle_sets = ShingleSets.of(batch["text"], width)
        nodes, copies, roles = (
            batch[name].to_numpy() for name in ("node", "copies", "seat")
        )
        link_counts = np.zeros(batch.num_rows, np.int64)
        roots = nodes.copy()
        for start, end in pairwise(
            [*find_run_starts(batch["tile"].to_numpy()), batch.num_rows]
        ):
            probe_start = start + np.searchsorted(roles[start:end], _VISITOR)
            block_sets = shingle_sets.part(start, probe_start)
            if roles[start] == _RESIDENT:
                adjacency = block_sets.jaccard(block_sets) >= threshold
                link_counts[start:end] = (
                    adjacency @ copies[start:end] - copies[start:end]
                )
            else:
                adjacency = (
                    block_sets.jaccard(shingle_sets.part(probe_start, end)) >= threshold
                )
                link_counts[start:probe_start] = adjacency @ copies[probe_start:end]
                link_counts[probe_start:end] = copies[start:probe_start] @ adjacency
            left, right = np.nonzero(adjacency)
            root_indices = union_components(
                np.arange(end - start), left, right + end - start - adjacency.shape[1]
            )
            roots[start:end] = nodes[start + root_indices]
        yield pa.record_batch(
            {"node": nodes, "links": link_counts, "root": roots}
        ).filter(link_counts > 0)
