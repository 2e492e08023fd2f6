from collections import Counter

import corpus_pipeline
from boroscope.llm import queries
from boroscope.llm.__main__ import main
from boroscope.llm.scratch import Scratch
from boroscope.sources.tables import read_table
from tests.llm.all_pairs import cluster_by_brute_force
from tests.llm.corpus import CONFLICTING_COLUMNS, ODD_TEXTS, documents
from tests.rows import collect_sorted_tuples


def test_each_stage_processes_full_output_of_previous_stage(spark, sample_corpus):
    data_dir, texts = sample_corpus
    texts = texts | dict(enumerate(ODD_TEXTS[:-1], 10_000))
    rows = [
        (n, text, None, ["web", "web", "web", "web", None][n % 5])
        for n, text in texts.items()
    ]
    stage_dfs = [documents(spark, rows + rows[:9], weight=1, **CONFLICTING_COLUMNS)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            Scratch(spark, "test").store(stage(spark, stage_dfs[-1], data_dir))
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    ids_per_stage = (
        [n for (n,) in collect_sorted_tuples(df, "doc_id")] for df in stage_dfs[1:]
    )
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        ids_per_stage
    )

    labels = collect_sorted_tuples(
        read_table(spark, data_dir, "labels"), "doc_id", "quality"
    )
    assert sum((n in filtered_ids) == quality for n, quality in labels) >= 0.98 * len(
        labels
    )
    assert exact_dedup_ids == sorted(
        {(texts[n] or "").encode().lower(): n for n in filtered_ids}.values()
    )
    clusters = cluster_by_brute_force({n: texts[n] for n in exact_dedup_ids})
    assert exact_dedup_ids != near_dedup_ids == [n for n, *_, kept in clusters if kept]
    sample_counts = Counter(mixed_ids)
    assert {sample_counts[n] for n in near_dedup_ids if n % 5 < 4} == {0, 1}
    assert (
        min(sample_counts[n] for n in near_dedup_ids if n % 5 == 4)
        >= 1
        < max(sample_counts.values())
    )
    assert encoded_ids == mixed_ids and set(mixed_ids) < set(near_dedup_ids)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "packed_ids").count()
        == 0
    )


def test_cli_runs_single_query(spark, tmp_path):
    documents(spark, [(1, "Twice"), (2, "twice")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["exact_copies", "--data", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "doc_id", "keep_id"
    ) == [(1, 2), (2, 2)]


def test_invalid_utf8_is_read_as_replacement_character(spark, tmp_path):
    # The first text is intentionally invalid UTF-8.
    texts = [b"All rights reserved \xe2", "All rights reserved \ufffd".encode()]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text binary")
    docs.withColumn("text", docs.text.cast("string")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for query in (
        queries.token_round_trip,
        queries.section_token_counts,
        queries.license_matches,
    ):
        invalid_row, replacement_row = collect_sorted_tuples(
            query(spark, str(tmp_path)).drop("doc_id")
        )
        assert invalid_row == replacement_row
    assert collect_sorted_tuples(
        queries.near_copy_classes(spark, str(tmp_path)), "class_id"
    ) == [(0,), (0,)]
