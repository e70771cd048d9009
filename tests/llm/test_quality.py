"""Tests for exact document quality metrics and host filtering by smoothed failure rate."""

import random

import pytest

from cofre.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    assess_quality,
    drop_low_quality,
    extract_host,
    assess_hosts,
    quality_verdicts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    compute_text_metrics,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

PAGE_SCHEMA = "doc_id long, text string, source string"


def expected_base(text: str | None) -> tuple:
    num_words, *_, num_repeated = metrics = compute_text_metrics(text)
    return *metrics, num_words < 50 or 100 * num_repeated > 50 * num_words


@pytest.fixture(scope="module")
def web(spark):
    """Create synthetic pages for ten good hosts, a spam host and a small, mostly failing host."""
    good = generate_text(1, 60)
    bad = generate_text(2, 60).replace(" ", " | ")
    hosts = {f"site{n}.example": [bad] * (n % 4) + [good] * 30 for n in range(10)}
    hosts |= {
        "spam.example": [bad] * 24 + [good] * 6,
        "unlucky.example": [bad, bad, good],
    }
    pages = [
        (text, f"https://{host}/page")
        for host, texts in hosts.items()
        for text in texts
    ]
    pages += [(bad, None)] * 20 + [("too short", "site0.example")]
    return create_df(
        spark, PAGE_SCHEMA, [(doc_id, *page) for doc_id, page in enumerate(pages)]
    )


def test_metrics_match_reference_on_edge_case_long_and_borderline_texts(spark):
    half_repeated = [
        f"{generate_text(3, 25)} {generate_text(4, num_unique)} {generate_text(3, 25)}"
        for num_unique in (49, 50)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 49),
        generate_text(1, 50),
        *half_repeated,
        "a a a a",
        generate_text(5, 400_000),
    ]
    result = assess_quality(
        create_df(spark, PAGE_SCHEMA, [(i, text, None) for i, text in enumerate(texts)])
    )
    expected = [
        (i, *base, not base[-1]) for i, base in enumerate(map(expected_base, texts))
    ]
    assert (
        collect_sorted_rows(
            result.select("doc_id", *METRIC_COLUMNS, "base_failed", "kept")
        )
        == expected
    )
    assert [is_kept for *_, is_kept in expected[len(EDGE_CASE_TEXTS) :]] == [
        False,
        True,
    ] * 3


def test_rejects_all_pages_from_spam_host_but_keeps_small_host(web):
    assessed_df = assess_quality(web)
    rejected_counts = (
        assessed_df.where("NOT kept")
        .groupBy("host", "base_failed", "host_rejected")
        .count()
    )
    assert collect_sorted_rows(rejected_counts) == [
        ("site0.example", True, False, 1),
        ("spam.example", False, True, 30),
    ]
    rates = dict(collect_sorted_rows(assessed_df.select("host", "host_failure_rate")))
    assert (
        rates["site3.example"]
        < rates["unlucky.example"]
        < 0.5
        < rates["spam.example"]
        < 0.8
    )


def test_drop_low_quality_matches_assessment_and_preserves_schema(web):
    docs = with_conflicting_columns(web.union(web.where("doc_id = 0")))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df.select("doc_id")) == collect_sorted_rows(
        assess_quality(docs).where("kept")[["doc_id"]]
    )


def test_fitted_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(1)
    rates = [rng.betavariate(3, 12) for _ in range(600)]
    pages = [
        (str(h), rng.random() < rate) for h, rate in enumerate(rates) for _ in range(60)
    ]
    rows = [
        (host, 0 if failed else 100, 500, 0, 0, 0)
        for host, failed in [*pages, ("new", True)]
    ]
    metrics_df = create_df(
        spark, "host string, " + ", ".join(f"{m} long" for m in METRIC_COLUMNS), rows
    )
    new_host = assess_hosts(metrics_df, QualityRules()).where("host = 'new'").first()
    assert new_host.host_failure_rate == pytest.approx((3 + 1) / (15 + 1), abs=0.015)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_empty_input_and_single_host(spark, count):
    docs = create_df(spark, PAGE_SCHEMA, [(None, generate_text(1, 60), "only")] * count)
    assert (
        collect_sorted_rows(assess_quality(docs).select("doc_id", "kept"))
        == [(None, True)] * count
    )


def test_keeps_valid_documents_when_all_hosts_have_equally_high_failure_rates(spark):
    pages = [
        (n, generate_text(n, 60 if n < 10 else 5), f"host{n % 2}") for n in range(100)
    ]
    assert (
        collect_sorted_rows(drop_low_quality(create_df(spark, PAGE_SCHEMA, pages)))
        == pages[:10]
    )


def test_extracts_host_from_urls_and_source_names(spark):
    sources = [
        "HTTPS://user@WWW.Example.org:8080/a?b",
        "example.org/x",
        "src7",
        " ",
        None,
    ]
    df = create_df(spark, "n long, source string", enumerate(sources))
    hosts = [
        host
        for _, host in collect_sorted_rows(df.select("n", extract_host(df["source"])))
    ]
    assert hosts == ["example.org", "example.org", "src7", None, None]


def test_job_keeps_documents_passing_base_rules_when_no_host_is_rejected(
    spark, sample_data
):
    result = quality_verdicts(spark, str(sample_data / "sf0.001"))
    base_results = {
        doc_id: expected_base(text)
        for doc_id, text in load_sample_texts(sample_data).items()
    }
    expected = sorted(
        (doc_id, *values, not values[-1]) for doc_id, values in base_results.items()
    )
    assert collect_sorted_rows(result.select(result.columns[:8])) == expected
