import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from boroscope.llm import quality_classifier, queries
from boroscope.llm.rule_ensemble import fit_rules, fit_lasso_logistic
from boroscope.sources.tables import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    ODD_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from tests.rows import collect_sorted_tuples


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 30)) < 0.3
    counts = rng.integers(1, 4, 3_000)
    targets = rng.logistic(size=3_000) < 2 * features[:, 0] - 3 * features[:, 1]
    intercept, *weights = fit_lasso_logistic(features, targets, counts, penalty=0.015)
    residuals = (
        counts
        / counts.sum()
        * (1 / (1 + np.exp(-intercept - features @ weights)) - targets)
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.sum(), *(residuals @ features)[:2]] == pytest.approx(
        [0, -0.015, 0.015], abs=1e-5
    )
    assert abs(residuals @ features)[2:].max() < 0.015


def test_learns_conjunction_from_noisy_labels_and_scores_as_column_expression(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(6_000) for name in "abcd"}
    true_labels = (features["a"] > 0.4) & (features["b"] <= 0.7)
    noisy_labels = (true_labels ^ (rng.random(6_000) < 0.1)).astype(int)
    model = fit_rules(
        {name: values[:4_000] for name, values in features.items()},
        noisy_labels[:4_000],
    )
    assert "a >" in str(model) and " and " in str(model)

    held_out_rows = np.column_stack(list(features.values()))[4_000:].tolist()
    probability_col = model.probability({name: col(name) for name in features})
    probabilities = (
        spark.createDataFrame(held_out_rows, list(features))
        .select(probability_col)
        .collect()
    )
    assert np.mean((np.ravel(probabilities) >= 0.5) == true_labels[4_000:]) > 0.98


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    data_dir, texts = sample_corpus
    labels_df = read_table(spark, data_dir, "labels")
    scored = collect_by_id(queries.quality_scores(spark, data_dir))
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 3 == 1}
    assert {n for n, row in scored.items() if row["held_out"]} == held_out_ids
    for quality in (0, 1):
        ids_in_class = held_out_ids & {
            n
            for (n,) in collect_sorted_tuples(
                labels_df.filter(labels_df.quality == quality), "doc_id"
            )
        }
        assert (
            np.mean([scored[n]["predicted"] == quality for n in ids_in_class]) >= 0.95
        )

    flipped = when(
        labels_df.doc_id.isin(held_out_ids), 1 - labels_df.quality
    ).otherwise(labels_df.quality)
    labels_df.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == scored


def test_drops_low_quality_documents_and_scores_edge_case_rows(spark):
    rng = Random(0)
    texts = [
        generate_text(rng, 80).replace(" ", " " if n % 2 else " ### ")
        for n in range(200)
    ]
    edge_case_rows = [*enumerate(ODD_TEXTS, 1_000), (None, "no id"), (1, texts[1])]
    docs = documents(
        spark, [*enumerate(texts), *edge_case_rows], score=3, **CONFLICTING_COLUMNS
    )
    label_rows = [
        *((n, n % 2) for n in range(120)),
        (0, 1),
        (150, None),
        (None, 1),
        (-7, 0),
    ]
    model = quality_classifier.train(docs, labels(spark, label_rows), max_rows=100)

    scores = collect_sorted_tuples(
        quality_classifier.score(docs, model), "doc_id", "score"
    )
    assert len(scores) == docs.count() and all(0 < score < 1 for _, score in scores)
    assert dict(scores)[1_000] == dict(scores)[1_001]
    filtered = quality_classifier.filter_by_quality(docs, model).filter("doc_id < 200")
    assert collect_sorted_tuples(filtered) == collect_sorted_tuples(
        docs.filter("doc_id < 200 AND doc_id % 2 = 1")
    )


@pytest.mark.parametrize(
    ("known", "expected"), [([], 0.5), ([(1, 1)], 0.75), ([(1, 0)], 0.25)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, known, expected):
    docs = documents(spark, [(1, "one"), (2, "two")])
    model = quality_classifier.train(docs, labels(spark, known))
    scores = collect_sorted_tuples(quality_classifier.score(docs, model), "score")
    assert scores == [(pytest.approx(expected),)] * 2
    assert (
        quality_classifier.filter_by_quality(documents(spark, []), model).count() == 0
    )
