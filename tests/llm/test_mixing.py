import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from boroscope.llm.mixing import MixtureConfig, choose_exponent, mix_sources
from boroscope.llm.text_statistics import with_word_count
from tests.llm.corpus import CONFLICTING_COLUMNS, ODD_TEXTS, documents, executed_plan
from tests.rows import records, collect_sorted_tuples

SIZES = np.array([100.0, 1_000.0, 50_000.0])
SOURCES = np.array([3.0, 2.0, 1.0])
TOTAL = int(SIZES @ SOURCES)


def mixing_weights(exponent):
    powers = np.repeat(SIZES, SOURCES.astype(int)) ** exponent
    return powers / powers.sum()


def test_exponent_meets_target_entropy():
    weights = mixing_weights(
        choose_exponent(SIZES, SOURCES, TOTAL, MixtureConfig(0.8, max_epochs=1_000))
    )
    assert -weights @ np.log(weights) == pytest.approx(0.8 * math.log(6))
    assert choose_exponent(SIZES, SOURCES, TOTAL, MixtureConfig(0.01)) == 1


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = mixing_weights(
        choose_exponent(SIZES, SOURCES, TOTAL, MixtureConfig(0.99, max_epochs=3))
    )
    assert weights[0] * TOTAL / SIZES[0] == pytest.approx(3)
    with pytest.raises(ValueError, match="no 999999 tokens in 3 epochs"):
        choose_exponent(SIZES, SOURCES, 999_999, MixtureConfig(max_epochs=3))


def test_source_budgets_are_spread_evenly_over_documents_and_stream(spark, monkeypatch):
    rng = Random(0)
    sources = ["web"] * 3_000 + ["books"] * 600 + [None] * 300
    rows = [
        (n, "word " * rng.randint(1, 20), "en", source)
        for n, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    config = MixtureConfig(0.95, block_tokens=40)

    def collect_mix(df):
        return records(
            with_word_count(mix_sources(df, config)).orderBy("progress", "doc_id")
        )

    mix = collect_mix(docs)

    budget = sum(len(text.split()) for _, text, *_ in rows)
    weights = {row["source"]: row["weight"] for row in mix}
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(
        0.95 * math.log(3)
    )
    for source, weight in weights.items():
        source_rows = [row for row in mix if row["source"] == source]
        assert (
            0
            <= round(weight * budget) - sum(row["n_words"] for row in source_rows)
            < 20
        )
        first_half_words = sum(
            row["n_words"] for row in source_rows if row["progress"] <= 0.5
        )
        assert first_half_words == pytest.approx(weight * budget / 2, rel=0.2)
        assert 0.98 < source_rows[-1]["progress"] <= 1
        counts_by_id = Counter(row["doc_id"] for row in source_rows)
        sample_counts = [
            counts_by_id[n]
            for n, doc_source in enumerate(sources)
            if doc_source == source
        ]
        assert max(sample_counts) - min(sample_counts) == 1
    assert len({(row["doc_id"], row["epoch"]) for row in mix}) == len(mix)
    assert all(row["text"] == rows[row["doc_id"]][1] for row in mix)
    monkeypatch.setattr("boroscope.llm.mixing.MAX_BROADCAST_SOURCES", 0)
    assert mix == collect_mix(docs.repartition(3))


def test_natural_weights_preserve_edge_case_rows(spark):
    rows = [*enumerate(ODD_TEXTS), (None, "no id"), (3, "one"), (3, "other text")]
    docs = documents(
        spark, [*rows, (0, "", "en", "no tokens")], epoch=5, **CONFLICTING_COLUMNS
    )
    mix = mix_sources(docs)
    assert collect_sorted_tuples(
        mix.drop("weight", "progress", "epoch")
    ) == collect_sorted_tuples(docs.filter("source IS NULL").drop("epoch"))


def test_custom_token_budget_and_token_count_expression(spark):
    docs = documents(spark, ((n, None, "en", str(n % 2)) for n in range(100)))
    mix = mix_sources(docs, MixtureConfig(token_budget=300), tokens=lit(10))
    assert Counter(collect_sorted_tuples(mix, "source")) == {("0",): 15, ("1",): 15}
    assert "hashpartitioning" not in executed_plan(mix)


def test_empty_input(spark):
    assert mix_sources(documents(spark, [])).count() == 0
