"""Tests for the license scan against exact containment computed over every window."""

import re
from collections import defaultdict
from math import ceil, log2
from random import Random

import pytest

from daybook.llm.license_templates import TEMPLATES, LicenseTemplate
from daybook.llm.licenses import LicenseScanConfig, scan_licenses
from daybook.llm.queries import license_matches, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import tuples


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:], strict=False))


def best_containment(text, template, min_containment):
    template_shingles = shingles(template.text)
    text_shingles = shingles(text)
    stride = 2 ** ceil(log2(len(template_shingles) / min_containment))
    windows = [
        set(text_shingles[start : start + 2 * stride])
        for start in range(0, len(text_shingles), stride)
    ]
    return max(len(window & set(template_shingles)) for window in windows) / len(
        set(template_shingles)
    )


def test_lsh_banding_matches_exact_containment(spark):
    rng = Random(1)
    sizes = enumerate((4, 9, 14, 30, 55, 120))
    templates = [
        LicenseTemplate(
            f"made-up-{n}", "notice", " ".join(f"t{n}w{m}" for m in range(size))
        )
        for n, size in sizes
    ]
    edited_notices = [
        apply_random_edits(
            rng, template.text, rng.randrange(len(template.text) // 25 + 2)
        )
        for template in templates * 40
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(3, 300))} {notice} {generate_text(rng, 20)}"
        for notice in edited_notices
    ]

    exact_scores = [
        (n, template.license, best_containment(text, template, 0.7))
        for n, text in enumerate(texts)
        for template in templates
    ]
    matches_df = scan_licenses(
        make_corpus(spark, texts), templates, LicenseScanConfig(min_containment=0.7)
    )
    assert tuples(matches_df, "doc_id", "license", "containment") == [
        match for match in exact_scores if match[2] >= 0.7
    ]
    assert (
        sum(0.7 <= score < 0.8 for *_, score in exact_scores)
        > 10
        < sum(0.5 < score < 0.7 for *_, score in exact_scores)
    )


def test_each_template_matches_only_its_own_license(spark):
    rng, licenses_by_doc = Random(2), defaultdict(set)
    texts = [
        f"{generate_text(rng, n * 7)}\n# {template.text.upper()}\n{generate_text(rng, 30)}"
        for n, template in enumerate(TEMPLATES)
    ]
    for match in scan_licenses(make_corpus(spark, texts)).collect():
        licenses_by_doc[match.doc_id].add(match.license)
        assert match.start_word >= match.doc_id * 7
    assert licenses_by_doc == {
        n: {template.license} for n, template in enumerate(TEMPLATES)
    }


def test_handles_adjacent_licenses_scattered_words_and_edge_cases(spark):
    scattered_text = f" {generate_text(Random(3), 99)} ".join(
        ["Apache License Version", "License Version 2", "Version 2.0"]
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "Pictures: CC BY-NC 4.0. Text: CC BY 4.0."),
        (21, scattered_text),
        *[(22, "long " * 30_000 + "All rights reserved.")] * 2,
        (22, "Released under the MIT License. " * 500),
        (None, "all RIGHTS\nreserved"),
    ]
    matches_df = scan_licenses(with_conflicting_columns(make_corpus(spark, rows)))
    assert tuples(matches_df, "doc_id", "license", "start_word", "end_word") == [
        (None, "LicenseRef-All-Rights-Reserved", 0, 3),
        (20, "CC-BY-4.0", 7, 11),
        (20, "CC-BY-NC-4.0", 1, 6),
        (22, "LicenseRef-All-Rights-Reserved", 30_000, 30_003),
        (22, "MIT", 2, 5),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )


def test_handles_empty_inputs_and_rejects_short_templates(spark):
    assert scan_licenses(make_corpus(spark, [])).collect() == []
    assert (
        scan_licenses(make_corpus(spark, ["All rights reserved"]), []).collect() == []
    )
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            make_corpus(spark, []), [LicenseTemplate("MIT", "name", "MIT License")]
        )


def test_detects_licenses_in_sample_corpus(spark, data_dir):
    license_by_phrase = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "the MIT License": "MIT",
    }
    documents = tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, name)
        for doc_id, text in documents
        for phrase, name in license_by_phrase.items()
        if phrase in text
    ]
    assert (
        expected
        and tuples(license_matches(spark, data_dir), "doc_id", "license") == expected
    )
