import re
from random import Random

import numpy as np
import pytest

from boroscope.llm import queries
from boroscope.llm.alignment import GAP, MATCH, MISMATCH, align
from boroscope.llm.license_notices import build_notice_templates, license_texts
from boroscope.llm.licenses import scan_licenses, winnow
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    ODD_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.rows import records, collect_sorted_tuples


def find_license_matches(spark, texts, **options):
    scanned = scan_licenses(documents(spark, enumerate(texts)), **options).orderBy(
        "doc_id"
    )
    return [
        [
            (m["license"], m["coverage"], row["text"][m["start"] : m["end"]])
            for m in row["licenses"]
        ]
        for row in records(scanned)
    ]


def test_winnow_selects_minimum_hash_of_each_window():
    hashes = np.random.default_rng(0).integers(0, 2**63, 2_000)
    selected = set(winnow(hashes, 4))
    assert selected == {
        start + hashes[start : start + 4].argmin() for start in range(len(hashes) - 3)
    }
    assert len(selected) == pytest.approx(2_000 * 2 / 5, rel=0.1)


def test_alignment_score_matches_banded_smith_waterman():
    rng = np.random.default_rng(0)
    for _ in range(300):
        template, text = rng.integers(0, 4, 12), rng.integers(0, 4, 20)
        min_diagonal = int(rng.integers(-14, 18))
        max_diagonal = min_diagonal + int(rng.integers(0, 12))
        scores = {}
        for i, word in enumerate(template):
            for j in range(
                max(i + min_diagonal, 0), min(i + max_diagonal + 1, len(text))
            ):
                diagonal_score = scores.get((i - 1, j - 1), 0) + (
                    MATCH if word == text[j] else MISMATCH
                )
                gap_score = (
                    max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) + GAP
                )
                scores[i, j] = max(0, diagonal_score, gap_score)
        score, pairs = align(template, text, min_diagonal, max_diagonal)
        assert score == max(scores.values(), default=0) <= MATCH * len(pairs)
        assert all(template[i] == text[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


def test_each_common_notice_matches_only_its_own_license(spark):
    notices = [
        (name, text.replace("{", "").replace("}", ""))
        for name, text in build_notice_templates()
    ]
    texts = [f"Élan 😀 first.\n“{notice}.” Then more." for _, notice in notices]
    assert find_license_matches(spark, texts) == [
        [(name, 1.0, notice)] for name, notice in notices
    ]


def test_distinguishes_standard_license_texts_in_block_comments(spark):
    texts = [
        "/* " + text.replace("\n", "\n * ") + " */ int x;"
        for _, text in license_texts()
    ]
    actual = [
        [match[:2] for match in matches]
        for matches in find_license_matches(spark, texts)
    ]
    assert actual == [[(name, 1.0)] for name, _ in license_texts()]


def test_ignores_formatting_and_rejects_similar_notices(spark):
    texts = [
        "// RELEASED under\n// the\u00a0MIT license",
        "Released under the Acme License. Licensed under the Apache License, Version 1.1",
        "All rights reserved. " * 3,
    ]
    assert find_license_matches(spark, texts) == [
        [("MIT", 1.0, texts[0][3:])],
        [],
        [("LicenseRef-All-Rights-Reserved", 1.0, "All rights reserved")] * 3,
    ]


def test_detects_modified_long_license_and_reports_coverage(spark):
    # Both licenses are synthetic.
    rng = Random(0)
    first = generate_text(rng, 400).replace(".", "")
    second = generate_text(rng, 400)
    words = first.split()
    modified = " ".join(
        [*words[:5], replace_random_words(rng, " ".join(words[5:-5]), 40), *words[-5:]]
    )
    padded = " ".join([*words[:200], *["clause"] * 30, *words[200:]])
    truncated = " ".join(words[:300])
    texts = [f"{'x ' * 50_000}{body} y" for body in (modified, padded, truncated)]
    templates = [("first", first), ("second", second)]
    half, passage, phrase = (" ".join(words[:count]) for count in (200, 30, 29))
    assert find_license_matches(
        spark, [*texts, half, passage, phrase], templates=templates
    ) == [
        [("first", 0.9, modified)],
        [("first", 1.0, padded)],
        [("first", 0.75, truncated)],
        [("first", 0.5, half)],
        [("first", 0.075, passage)],
        [],
    ]


def test_reports_partial_coverage_for_grant_without_warranty(spark):
    grant_endings = {
        "Apache-2.0": "LICENSE-2.0",
        "BSD-2-Clause": "with the distribution",
        "BSD-3-Clause": "written permission",
        "GPL-2.0-or-later": "any later version",
        "GPL-3.0-or-later": "any later version",
        "LGPL-2.1-or-later": "any later version",
        "MIT": "following conditions",
    }
    texts, expected = [], []
    for name, ending in grant_endings.items():
        full_text = re.sub("[{}]", "", dict(license_texts())[name])
        grant = full_text[: full_text.index(ending) + len(ending)]
        match = (
            name,
            len(re.findall(r"\w+", grant)) / len(re.findall(r"\w+", full_text)),
            grant,
        )
        texts += [
            f"Élan first. {grant}. Then more.",
            f"{grant}.{' code' * 10} {grant}.",
        ]
        expected += [[match], [match, match]]
    assert find_license_matches(spark, texts) == expected


def test_reports_all_consecutive_grants(spark):
    names = ["GPL-2.0-or-later", *["GPL-3.0-or-later"] * 5]
    grants = (
        re.sub("[{}]", "", dict(license_texts())[name]).split(". ")[0] for name in names
    )
    (matches,) = find_license_matches(spark, [". ".join(grants)])
    assert [name for name, *_ in matches] == names


def test_excerpts_of_unknown_licenses_do_not_match(spark):
    gpl = re.sub("[{}]", "", dict(license_texts())["GPL-3.0-or-later"])
    affero_grant = gpl.split(". ")[0].replace("General", "Affero General")
    isc_warranty = (
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO '
        "THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO "
        "EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
        "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
        "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    )
    assert find_license_matches(spark, [affero_grant, isc_warranty]) == [[], []]


def test_edge_case_rows_have_no_matches_and_preserve_columns(spark):
    docs = documents(
        spark,
        [*enumerate(ODD_TEXTS), (None,), (None,)],
        licenses=1,
        **CONFLICTING_COLUMNS,
    )
    scanned = scan_licenses(docs)
    assert collect_sorted_tuples(scanned.drop("licenses")) == collect_sorted_tuples(
        docs.drop("licenses")
    )
    assert scanned.filter("size(licenses) <> 0").isEmpty()
    assert scan_licenses(documents(spark, [])).count() == 0


def test_detects_notices_in_sample_corpus(spark, sample_corpus):
    data_dir, texts = sample_corpus
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0-only": "General Public License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    expected = {
        (doc_id, name)
        for doc_id, text in texts.items()
        for name in [name for name, phrase in phrases.items() if phrase in text]
        or [None]
    }
    assert (
        set(
            collect_sorted_tuples(
                queries.license_matches(spark, data_dir), "doc_id", "license"
            )
        )
        == expected
    )
