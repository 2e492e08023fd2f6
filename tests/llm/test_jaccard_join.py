from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest

from boroscope.llm import chosen_path, link_counts, queries
from boroscope.llm.chosen_path import SearchConfig
from boroscope.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from boroscope.llm.shingles import ShingleSets
from tests.llm.all_pairs import cluster_by_brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    ODD_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.rows import collect_sorted_tuples


def numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def shifted_pairs(shifts):
    """Return two 90-shingle texts per shift. A shift of 10 gives a Jaccard similarity of 0.8."""
    starts = [
        500 * pair + offset
        for pair, shift in enumerate(shifts)
        for offset in (0, shift)
    ]
    return [numbered_words(start, start + 94) for start in starts]


def test_sample_corpus_matches_brute_force(spark, sample_corpus):
    data_dir, texts = sample_corpus
    assert collect_sorted_tuples(
        queries.near_copy_classes(spark, data_dir)
    ) == cluster_by_brute_force(texts)


def test_dense_clusters_chains_and_shared_passages_match_brute_force_with_small_buckets_and_blocks(
    spark,
):
    rng = Random(0)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    texts = [
        replace_random_words(rng, original, rng.choice([0, 1, 1, 2, 3, 5, 8]))
        for _ in range(150)
    ]
    texts += [replace_random_words(rng, text, 1) for text in texts[:40]]
    texts += [numbered_words(4 * step, 4 * step + 100) for step in range(80)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 90))}" for _ in range(100)]
    clusters = cluster_near_duplicates(
        documents(spark, enumerate(texts)),
        SearchConfig(bucket_limit=40),
        block_bytes=80_000,
    )
    assert collect_sorted_tuples(clusters) == cluster_by_brute_force(
        dict(enumerate(texts))
    )


def test_dense_cluster_is_linked_without_pairwise_comparisons(spark):
    rng = Random(0)
    original = generate_text(rng, 300)
    docs = documents(
        spark, ((n, replace_random_words(rng, original, 1)) for n in range(3_000))
    )
    compared_row_counts = []
    original_together = link_counts.together

    def spy_together(assignments, *sort_cols):
        compared_row_counts.append(assignments.count())
        return original_together(assignments, *sort_cols)

    with patch.object(link_counts, "together", spy_together):
        clusters = cluster_near_duplicates(docs)
    assert set(
        collect_sorted_tuples(clusters, "class_id", "class_size", "n_links")
    ) == {(0, 3_000, 2_999)}
    assert compared_row_counts == [0]


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = enumerate(shifted_pairs([10] * 1_000 + [11] * 200))
    linked = collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, rows)).filter("n_links > 0"), "doc_id"
    )
    assert len(linked) >= 0.999 * 2_000
    assert linked[-1] < (2_000,)


def test_recall_bound_decreases_with_depth_and_increases_with_runs():
    config = SearchConfig()
    assert config.assured_recall([1]) == pytest.approx(0.63, abs=0.01)
    assert (
        config.assured_recall([9] * 20)
        < config.recall
        < config.assured_recall([9] * 50)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        SearchConfig(threshold=0.01)


def test_runs_are_added_when_buckets_split_deeper_than_planned(spark, monkeypatch):
    rng = Random(0)
    passage = generate_text(rng, 60)
    texts = {n: f"{passage} {generate_text(rng, 60)}" for n in range(100)}
    monkeypatch.setattr(chosen_path, "_PLANNED_DEPTH", 1)
    recorded_depths = []
    original_assured_recall = SearchConfig.assured_recall

    def spy_assured_recall(config, depths):
        recorded_depths.append(list(depths))
        return original_assured_recall(config, depths)

    config = SearchConfig(recall=0.9, bucket_limit=60, seed=1)
    with patch.object(SearchConfig, "assured_recall", spy_assured_recall):
        clusters = cluster_near_duplicates(documents(spark, texts.items()), config)
    assert collect_sorted_tuples(clusters) == cluster_by_brute_force(texts)
    assert max(recorded_depths[-1]) > 1 and len(recorded_depths[-1]) > 3
    assert config.assured_recall(recorded_depths[-1]) >= config.recall


def test_signature_agreement_estimates_jaccard_similarity():
    signatures = ShingleSets.of(pa.array(shifted_pairs([10] * 200)), 5).signatures()
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.2)


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    long_near_duplicate = replace_random_words(Random(0), ODD_TEXTS[-1], 50)
    rows = [
        *enumerate(ODD_TEXTS),
        (3, "one"),
        (3, "ONE "),
        (3, "two"),
        (50, long_near_duplicate),
    ]
    docs = documents(
        spark, [*rows, (None, "one"), *[(None, "no id")] * 2], **CONFLICTING_COLUMNS
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [n for (n,) in collect_sorted_tuples(deduplicated, "doc_id")] == [
        None,
        0,
        3,
        *range(3, len(ODD_TEXTS)),
    ]


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
