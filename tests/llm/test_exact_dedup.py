import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from boroscope.llm import queries
from boroscope.llm.bloom import BloomFilter
from boroscope.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from boroscope.llm.groups import with_group_aggregates
from boroscope.llm.scratch import Scratch
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import CONFLICTING_COLUMNS, ODD_TEXTS, documents, executed_plan
from tests.rows import collect_sorted_tuples


def test_sample_corpus_matches_sql_without_python_udfs(spark, sample_corpus):
    data_dir, _ = sample_corpus
    marked = queries.exact_copies(spark, data_dir)
    assert_same_table(marked, run_sql(data_dir, EXACT_DUPLICATES_SQL))
    assert not any(
        keyword in executed_plan(marked) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_lowercases_ascii_only_and_treats_null_as_empty(spark):
    texts = ["Été Chaud", "Été chaud", "été chaud", None, "", " ", "\u212a", "k", "K"]
    marked = mark_exact_duplicates(documents(spark, enumerate(texts)))
    assert [
        keep_id for _, keep_id in collect_sorted_tuples(marked, "doc_id", "keep_id")
    ] == [1, 1, 2, 4, 4, 5, 6, 8, 8]
    digests = [
        hashlib.sha256((text or "").encode().lower()).hexdigest() for text in texts
    ]
    assert collect_sorted_tuples(marked, "doc_id", "text_sha256") == list(
        enumerate(digests)
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "A"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (1, "c"),
        (2, "C"),
    ]
    docs = documents(
        spark, rows + list(enumerate(ODD_TEXTS, 10)), **CONFLICTING_COLUMNS
    )
    marked = mark_exact_duplicates(docs).where("kept AND coalesce(doc_id, 0) < 10")
    assert collect_sorted_tuples(marked, "doc_id", "keep_id", "group_size") == [
        (None, None, 2),
        (1, 1, 4),
        (2, 2, 2),
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [n for (n,) in collect_sorted_tuples(deduplicated, "doc_id")] == [
        None,
        1,
        2,
        *range(11, 10 + len(ODD_TEXTS)),
    ]


def test_saturated_bloom_filter_does_not_affect_results(spark):
    docs = documents(spark, ((n, str(n % 30_000)) for n in range(50_000)))
    marked = collect_sorted_tuples(
        mark_exact_duplicates(docs, max_filter_bytes=1), "group_size", "kept"
    )
    assert Counter(marked) == {(1, True): 10_000, (2, True): 20_000, (2, False): 20_000}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).union(spark.range(5_000))
    bloom_filter = BloomFilter.of(
        df, xxhash64("id"), Scratch(spark, "test"), min_hits=2
    )
    candidates, unique = bloom_filter.split(df, xxhash64("id"))
    assert unique.where("id < 5000").isEmpty()
    assert 10_000 <= candidates.count() < 10_500
    assert candidates.count() + unique.count() == 55_000
    assert "hashpartitioning" not in executed_plan(unique)


def test_group_aggregates_spread_skewed_key_across_partitions(spark, settings):
    df = spark.range(20_000).withColumn("key", col("id") - col("id"))
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(no_broadcast_or_aqe):
        with_sizes = with_group_aggregates(df, ["key"], "id", size=count("*"))
        partition_counts = Counter(
            collect_sorted_tuples(with_sizes, "size", spark_partition_id())
        )
    assert {size for size, _ in partition_counts} == {20_000}
    assert max(partition_counts.values()) < 3_000


@pytest.mark.parametrize("operator", [mark_exact_duplicates, drop_exact_duplicates])
def test_empty_input(spark, operator):
    assert operator(documents(spark, [])).count() == 0
