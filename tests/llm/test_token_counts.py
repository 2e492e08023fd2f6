from collections import Counter
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from boroscope.llm import queries
from boroscope.llm.bpe import resolve_tokenizer_path
from boroscope.llm.token_counts import (
    ALLOCATION_RULES,
    count_by_section,
    concat_fields,
    lead_and_paragraphs,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, ODD_TEXTS, documents, generate_text
from tests.rows import collect_sorted_tuples

SECTIONED_DOC_SCHEMA = (
    "doc_id long, text string, sections array<struct<name: string, length: int>>"
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def reference_token_attribution(offsets, text, lengths, rule):
    section_by_char = [
        n for n, length in enumerate([*lengths, len(text)]) for _ in range(length)
    ]
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in offsets:
        overlaps = Counter(section_by_char[start:end])
        crossing_counts.update(list(overlaps) * (len(overlaps) > 1))
        if rule == "proportional":
            token_counts.update(
                {n: chars / (end - start) for n, chars in overlaps.items()}
            )
        else:
            section_by_rule = {"first": min(overlaps), "last": max(overlaps)}
            token_counts[
                section_by_rule.get(rule, max(overlaps, key=overlaps.get))
            ] += 1
    return token_counts, crossing_counts


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_allocation_rules_match_tokenizer_offsets(spark, path, library, rule):
    rng, rows, expected = Random(0), [], []
    for doc_id in range(40):
        text = generate_text(rng, 12) + rng.choice(
            ["", " 日本語😀😀 internationalization\n\n  x"]
        )
        lengths = [rng.choice([0, 1, 2, 3, 9, 30]) for _ in range(rng.randrange(14))]
        rows.append((doc_id, text, [("part", length) for length in lengths]))
        token_counts, crossing_counts = reference_token_attribution(
            library.encode(text).offsets, text, lengths, rule
        )
        num_sections = len(lengths) + (sum(lengths) < len(text))
        expected += [
            (doc_id, n, pytest.approx(token_counts[n]), crossing_counts[n])
            for n in range(num_sections)
        ]
    counts = count_by_section(
        spark.createDataFrame(rows, SECTIONED_DOC_SCHEMA), col("sections"), path, rule
    )
    assert (
        collect_sorted_tuples(counts, "doc_id", "section", "n_tokens", "n_crossing")
        == expected
    )


def test_token_starting_in_separator_is_attributed_to_its_field(spark, path):
    fields = spark.createDataFrame(
        [(1, "Hello", "big world")], "doc_id long, a string, b string"
    )
    counts = count_by_section(
        concat_fields(fields, ["a", "b"], " "), col("sections"), path
    )
    assert collect_sorted_tuples(counts.drop("doc_id")) == [
        (0, "a", 0, 5, 1, 0, 3),
        (1, "separator", 5, 6, 0, 1, 3),
        (2, "b", 6, 15, 2, 1, 3),
    ]


def test_null_sections_and_lengths_are_treated_as_empty(spark, path):
    rows = [
        (1, "one two", None),
        (2, None, []),
        (3, "one", [None, ("a", -4), ("b", None)]),
    ]
    counts = count_by_section(
        spark.createDataFrame(rows, SECTIONED_DOC_SCHEMA), col("sections"), path
    )
    assert collect_sorted_tuples(counts, "doc_id", "section", "name", "n_tokens") == [
        (1, 0, None, 2),
        (2, 0, None, 0),
        *((3, n, name, n == 3) for n, name in enumerate([None, "a", "b", None])),
    ]


def test_section_counts_sum_to_document_total_for_edge_case_texts(spark, path, library):
    docs = documents(
        spark, [*enumerate(ODD_TEXTS), (3, "one")], section=1, **CONFLICTING_COLUMNS
    )
    counts = count_by_section(
        docs, lead_and_paragraphs(), path, keep=docs.drop("text").columns
    )
    totals = [
        len(library.encode(text or "")) * (1 + (n == 3))
        for n, text in enumerate(ODD_TEXTS)
    ]
    assert collect_sorted_tuples(counts.groupBy("doc_id").sum("n_tokens")) == list(
        enumerate(totals)
    )
    assert (
        count_by_section(documents(spark, []), lead_and_paragraphs(), path).count() == 0
    )


def test_section_counts_sum_to_document_total_for_sample_corpus(
    spark, sample_corpus, library
):
    data_dir, texts = sample_corpus
    counts = queries.section_token_counts(spark, data_dir).groupBy(
        "doc_id", "doc_tokens"
    )
    sizes = map(len, library.encode_batch(list(texts.values())))
    assert collect_sorted_tuples(counts.sum("n_tokens")) == [
        (n, size, size) for n, size in zip(texts, sizes)
    ]


def test_rejects_lossy_tokenizer(spark):
    lossy_tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    with pytest.raises(PythonException, match="keeps every byte"):
        count_by_section(
            documents(spark, [(1, "a b")]), lead_and_paragraphs(), lossy_tokenizer_path
        ).collect()
