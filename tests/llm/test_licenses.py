"""Tests that licenses are detected at any offset, and only if they meet the containment threshold."""

import pytest

from cofre.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from cofre.llm.licenses import (
    ROWS_PER_BAND,
    document_licenses,
    scan_licenses,
    build_template_index,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    load_sample_texts,
    compute_shingles,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


def test_each_common_template_matches_only_its_own_license(spark):
    comments = [
        template.text.upper().replace(" ", "\n * ") for template in COMMON_TEMPLATES
    ]
    texts = [
        f"{generate_text(n, 7 * n)} {comment} {generate_text(n, 40)}"
        for n, comment in enumerate(comments)
    ]
    licenses_df = scan_licenses(documents(spark, texts)).select("doc_id", "licenses")
    assert collect_sorted_rows(licenses_df) == [
        (n, [name]) for n, (name, _) in enumerate(COMMON_TEMPLATES)
    ]


def test_containment_matches_brute_force_across_offsets_and_edit_counts(spark):
    templates = [
        LicenseTemplate(f"L{size}", generate_text(size, size))
        for size in (9, 30, 53, 120)
    ]
    texts = [
        f"{generate_text(1_000 + n, n * 5)} {replace_random_words(template.text, n, n % 9)} {generate_text(2_000 + n, 9)}"
        for template in templates
        for n in range(45)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for name, template_text in templates:
            template_shingles = compute_shingles(template_text, 3)
            overlap, size = len(template_shingles & compute_shingles(text, 3)), len(
                template_shingles
            )
            expected += [(doc_id, name, overlap / size)] * (100 * overlap >= 80 * size)
    matches = scan_licenses(documents(spark, texts), templates).selectExpr(
        "*", "inline(matches)"
    )
    assert collect_sorted_rows(matches["doc_id", "license", "containment"]) == expected
    assert 60 < len(expected) < 140


def test_ignores_scattered_fragments_and_detects_license_at_end_of_long_text(spark):
    template_words = generate_text(1, 40).split()
    fragments = [
        " ".join(template_words[start : start + 6]) for start in range(0, 40, 4)
    ]
    texts = [
        f" {generate_text(2, 200)} ".join(fragments),
        f"{generate_text(3, 200_000)} {generate_text(1, 40)}",
    ]
    licenses_df = scan_licenses(
        documents(spark, texts), [LicenseTemplate("L", generate_text(1, 40))]
    )
    matches = licenses_df.selectExpr("doc_id", "inline(matches)")
    assert collect_sorted_rows(matches) == [(1, 200_000, 200_039, "L", 1.0)]


def test_lsh_bands_bound_false_negative_rate_at_min_similarity(spark):
    for template in build_template_index(spark, COMMON_TEMPLATES, 80, 1e-4).collect():
        assert (1 - template.least_similarity**ROWS_PER_BAND) ** template.bands <= 1e-4


def test_handles_edge_cases_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, " ".join(NOTICES))] * 2,
        (0, "under the MIT license"),
    ]
    licenses_df = scan_licenses(
        with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    )["doc_id", "licenses"]
    result = collect_sorted_rows(licenses_df)
    assert len(result) == len(rows)
    all_licenses_row = (None, list(NOTICES.values()))
    assert [row for row in result if row[1]] == [
        all_licenses_row,
        all_licenses_row,
        (0, ["MIT"]),
    ]
    assert collect_sorted_rows(scan_licenses(documents(spark, []))) == []


def test_rejects_oversized_templates(spark):
    with pytest.raises(ValueError, match="characters"):
        scan_licenses(documents(spark, []), [LicenseTemplate("L", "word " * 1_000_000)])


def test_job_detects_license_notices_in_sample_data(spark, sample_data):
    expected = [
        (doc_id, [name for notice, name in NOTICES.items() if notice in text])
        for doc_id, text in load_sample_texts(sample_data, "sf0.01").items()
    ]
    licenses_df = document_licenses(spark, str(sample_data / "sf0.01"))[
        "doc_id", "licenses"
    ]
    assert collect_sorted_rows(licenses_df) == sorted(expected)
    assert any(names for _, names in expected)
