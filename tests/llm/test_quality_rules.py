import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from boroscope.llm import kneser_ney, queries
from boroscope.llm.ngram_model import ShardLayout, NgramModel, compute_perplexities
from boroscope.llm.quality_rules import BASE_COUNTS, apply_rules
from boroscope.sources.tables import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    ODD_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from tests.rows import collect_sorted_tuples

MULTI_SHARD_MULTI_HOP_LAYOUT = ShardLayout(
    shard_text_bytes=5_000, head_size=50, hop_bits=2
)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_base_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (*counts, len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words))


class ReferenceKneserNeyModel:
    """Recursive, dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order, min_count):
        self.order = order
        self.totals = Counter()
        self.masses = defaultdict(dict)
        ngrams = [gram for text in texts for gram in self.grams(text)]
        for length in range(1, order + 1):
            raw_counts = Counter(gram[-length:] for gram in ngrams)
            left_extensions = {gram[-length - 1 :] for gram in ngrams}
            adjusted_counts = (
                raw_counts
                if length == order
                else Counter(gram[1:] for gram in left_extensions)
            )
            discounts = kneser_ney.estimate_discounts(Counter(adjusted_counts.values()))
            for gram, count in adjusted_counts.items():
                self.totals[gram[:-1]] += count
                if raw_counts[gram] >= min_count:
                    self.masses[gram[:-1]][gram[-1]] = (
                        count - discounts[min(count, 3) - 1]
                    )
        self.vocabulary = {gram[-1] for gram in ngrams}
        self.kept = {
            context: sum(masses.values()) for context, masses in self.masses.items()
        }

    def grams(self, text):
        padded = (
            [None] * (self.order - 1)
            + split_on_whitespace(text)
            + [None] * (self.order - 1)
        )
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def chance(self, gram):
        if not gram:
            return 1 / (len(self.vocabulary) + 1)
        context = gram[:-1]
        total = self.totals[gram[:-1]] or 1
        backoff = 1 - self.kept.get(context, 0) / total
        return self.masses[context].get(gram[-1], 0) / total + backoff * self.chance(
            gram[1:]
        )

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.chance(gram)) for gram in ngrams) / len(ngrams)
        )


def test_estimates_discounts_from_counts_of_counts():
    discounts = kneser_ney.estimate_discounts({1: 600, 2: 200, 3: 100, 4: 50})
    assert discounts == pytest.approx((0.6, 1.1, 1.8), abs=1e-3)
    assert kneser_ney.estimate_discounts({1: 5, 2: 1}) == kneser_ney.FALLBACK_DISCOUNTS


@pytest.mark.parametrize(
    ("order", "min_count", "layout"),
    [
        (2, 4, ShardLayout()),
        (3, 1, ShardLayout(head_size=0)),
        (4, 2, MULTI_SHARD_MULTI_HOP_LAYOUT),
    ],
)
def test_perplexities_match_reference_model(spark, tmp_path, order, min_count, layout):
    rng = Random(order)
    texts = [
        *(generate_text(rng, rng.randrange(200)) for _ in range(80)),
        *ODD_TEXTS[:-1],
    ]
    reference = ReferenceKneserNeyModel(texts, order, min_count)
    context = reference.grams(texts[0])[order][:-1]
    all_words = [*reference.vocabulary, "an unknown word"]
    assert sum(
        reference.chance((*context, word)) for word in all_words
    ) == pytest.approx(1)

    kneser_ney.fit(documents(spark, enumerate(texts)), order, min_count, layout).save(
        str(tmp_path)
    )
    texts += [generate_text(rng, 1_500) + " never seen" for _ in range(20)]
    model = NgramModel.load(spark, str(tmp_path))
    assert collect_sorted_tuples(
        compute_perplexities(documents(spark, enumerate(texts)), model, layout)
    ) == [
        (n, pytest.approx(reference.perplexity(text), rel=1e-4))
        for n, text in enumerate(texts)
    ]


def test_perplexity_bounds_are_computed_per_language(spark):
    rng = Random(0)

    def generate_simple_text():
        return " ".join(rng.choices("abcdefghijklmnopqrst", k=100))

    def generate_noise():
        return " ".join(str(rng.getrandbits(50)) for _ in range(100))

    def run_rules(rows):
        return apply_rules(documents(spark, ((n, *row) for n, row in enumerate(rows))))

    rich_texts = [generate_text(rng, 100) for _ in range(300)]
    inliers = [(text, "rich") for text in rich_texts + rich_texts[:3] * 5] + [
        (generate_simple_text(), None) for _ in rich_texts
    ]
    outliers = [
        (generate_noise(), "rich"),
        (generate_text(rng, 100), None),
        (generate_simple_text(), "rich"),
    ]
    results = collect_by_id(run_rules(outliers + inliers))
    assert not any(row["base_failed"] for row in results.values())
    rejected = {n: row for n, row in results.items() if not row["kept"]}
    assert {
        n for n, row in rejected.items() if row["perplexity"] > row["max_perplexity"]
    } == {0, 1}
    assert len(rejected) <= 2 + len(inliers) / 100

    without_duplicates = (
        outliers + [(text, "rich") for text in rich_texts] + inliers[-300:]
    )
    assert collect_sorted_tuples(
        run_rules(without_duplicates).filter("NOT kept"), "doc_id"
    ) == [(0,), (1,), (2,)]


def test_rejects_templated_texts_regardless_of_duplicate_prose(spark):
    # The prose and the templated texts are synthetic.
    rng = Random(0)
    template = " {} ".join(generate_text(rng, 25) for _ in range(4))
    templated = [template.format(*rng.sample(range(10**6), 3)) for _ in range(50)]
    prose = [generate_text(rng, 100) for _ in range(500)]
    duplicates = prose[:1] * 400 + prose[1:11] * 5
    results = collect_by_id(
        apply_rules(documents(spark, enumerate(templated + prose + duplicates)))
    )
    assert len(results) == 1_000 and not any(
        row["base_failed"] for row in results.values()
    )
    assert {n for n, row in results.items() if not row["kept"]} == set(range(50))
    assert all(
        results[n]["perplexity"] < results[n]["min_perplexity"] for n in range(50)
    )

    without_duplicates = collect_by_id(
        apply_rules(documents(spark, enumerate(templated + prose)))
    )
    assert without_duplicates == {n: results[n] for n in range(550)}


def test_computes_base_counts_and_applies_rules_to_edge_case_rows(spark):
    rows = [
        *enumerate(ODD_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, "a b c x a b c " * 2 + "c x"),
    ]
    results = apply_rules(documents(spark, rows, perplexity=1, **CONFLICTING_COLUMNS))
    actual = collect_sorted_tuples(results, "doc_id", *BASE_COUNTS, "base_failed")
    assert Counter(actual) == Counter(
        (n, *reference_base_counts(text)) for n, text in rows
    )
    assert results.filter("kept = base_failed OR NOT perplexity >= 1").isEmpty()


def test_keeps_prose_and_rejects_most_low_quality_documents_in_sample_corpus(
    spark, sample_corpus
):
    data_dir, texts = sample_corpus
    results = queries.perplexity_filter(spark, data_dir)
    assert collect_sorted_tuples(results, "doc_id", *BASE_COUNTS, "base_failed") == [
        (n, *reference_base_counts(text)) for n, text in texts.items()
    ]
    labelled = results.filter("NOT base_failed").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_tuples(labelled, "quality", "kept"))
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_empty_input(spark):
    assert apply_rules(documents(spark, [])).count() == 0
