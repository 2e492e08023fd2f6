import zlib
from collections import Counter
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import get, size

from boroscope.llm import queries
from boroscope.llm.sharding import assign_shards, fisher_yates, write_shards
from tests.llm.corpus import CONFLICTING_COLUMNS, ODD_TEXTS, documents, executed_plan
from tests.rows import collect_sorted_tuples


def assert_balanced_and_contiguous(sharded, num_rows, num_shards):
    slots = collect_sorted_tuples(sharded, "shard", "slot")
    sizes = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert len(slots) == num_rows
    assert {sizes[shard] for shard in range(num_shards)} <= {
        num_rows // num_shards,
        -(-num_rows // num_shards),
    }


def test_fisher_yates_expression_matches_reference(spark):
    def reference_positions(draws):
        items = []
        for item, position in enumerate(draws):
            items.append(item)
            items[item], items[position] = items[position], item
        return sorted(range(len(items)), key=items.__getitem__)

    rng = Random(0)
    cases = [
        list(d) for n in range(1, 6) for d in product(*(range(i + 1) for i in range(n)))
    ]
    cases += [
        [rng.randint(0, i) for i in range(3_000)],
        [max(i - 1, 0) for i in range(1_025)],
    ]
    df = spark.createDataFrame(zip(cases), "draws array<int>")
    positions = fisher_yates(size("draws"), lambda step: get("draws", step))
    assert collect_sorted_tuples(df, "draws", positions) == sorted(
        (draws, reference_positions(draws)) for draws in cases
    )


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    docs = documents(spark, ((n, "text") for n in range(3_001)))

    def collect_shuffled_ids(df, seed):
        sharded = assign_shards(df, 4, seed, bucket_bytes=40_000)
        assert_balanced_and_contiguous(sharded, 3_001, 4)
        return [
            doc_id
            for *_, doc_id in collect_sorted_tuples(sharded, "shard", "slot", "doc_id")
        ]

    ids = collect_shuffled_ids(docs, 1)
    assert sorted(ids) == list(range(3_001))
    assert (
        ids
        == collect_shuffled_ids(docs.repartition(5), 1)
        != collect_shuffled_ids(docs, 2)
    )
    assert sum(a < b for a, b in zip(ids, ids[1:])) == pytest.approx(1_500, abs=60)
    assert sum(ids[:750]) / 750 == pytest.approx(1_500, abs=120)


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(ODD_TEXTS), (None, "a"), (None, "a"), *[(5, "again")] * 40]
    docs = documents(spark, rows, slot=9, **CONFLICTING_COLUMNS)
    written = write_shards(docs, str(tmp_path / "shards"), 3)
    assert_balanced_and_contiguous(written, len(rows), 3)
    assert collect_sorted_tuples(
        written.drop("shard", "slot")
    ) == collect_sorted_tuples(docs.drop("slot"))
    for path in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_heavily_duplicated_row_is_spread_evenly_across_shards(spark):
    rows = [(None, "again")] * 10_000 + [(n, "once") for n in range(20_000)]
    sharded = assign_shards(documents(spark, rows), 4, bucket_bytes=100_000)
    assert_balanced_and_contiguous(sharded, 30_000, 4)
    duplicates_per_shard = Counter(
        collect_sorted_tuples(sharded.filter("doc_id IS NULL"), "shard")
    )
    assert list(duplicates_per_shard.values()) == pytest.approx([2_500] * 4, rel=0.08)


@pytest.mark.parametrize("rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    docs = documents(spark, ((n, "text") for n in range(rows)))
    assert_balanced_and_contiguous(
        write_shards(docs, str(tmp_path / "shards"), 16), rows, 16
    )


def test_plan_has_no_python_udfs_broadcast_or_single_partition(spark):
    plan = executed_plan(assign_shards(documents(spark, [(1, "a"), (2, "b")]), 2))
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Broadcast", "SinglePartition")
    )


def test_sample_corpus_round_trips_through_shards(spark, sample_corpus):
    data_dir, texts = sample_corpus
    manifest = queries.shuffled_shards(spark, data_dir)
    assert_balanced_and_contiguous(manifest, len(texts), queries.NUM_SHARDS)
    assert collect_sorted_tuples(manifest, "doc_id", "size", "text_crc32") == [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
