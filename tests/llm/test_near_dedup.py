"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cofre.llm import boilerplate, near_dedup
from cofre.llm.near_dedup import (
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicates,
)
from cofre.llm.odd_sketch import SimilarityConfig
from cofre.runtime import ScratchSpace
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    find_near_duplicate_groups,
    documents,
    replace_random_words,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, create_df, collect_sorted_rows, settings


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_job_matches_brute_force_on_sample_and_synthetic_texts(
    spark, sample_data, tmp_path
):
    at_threshold = [make_numbered_words(0, 101), make_numbered_words(0, 81)]
    below_threshold = [make_numbered_words(200, 301), make_numbered_words(200, 280)]
    chain = [
        make_numbered_words(start, start + 100) for start in range(1_100, 1_000, -10)
    ]
    long_texts = [
        generate_text(1, 100_000),
        replace_random_words(generate_text(1, 100_000), 2, 500),
    ]
    case_variants = ["Word", "WORD\t", "ÉCOLE", "éCOLE", "one two", "one"]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        *long_texts,
        *case_variants,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += load_sample_texts(sample_data).values()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_sorted_rows(near_duplicates(spark, str(tmp_path)))
    assert result == find_near_duplicate_groups(list(enumerate(texts)), 2)
    assert [component for _, _, component, _ in result[:16]] == [
        0,
        0,
        2,
        3,
        *[4] * 10,
        14,
        14,
    ]


def test_finds_non_pivot_matches_across_blocks(spark, monkeypatch):
    """Many similar texts share LSH buckets, but each has only one near-duplicate."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 16)
    prefix = make_numbered_words(0, 100)
    passages = [make_numbered_words(1_000 * n, 1_000 * n + 14) for n in range(1, 41)]
    paired_texts = [
        f"{prefix} {passages[seed // 2]} {generate_text(seed, 13)}"
        for seed in range(2 * len(passages))
    ]
    variants = [
        replace_random_words(generate_text(7, 100), seed, seed % 9)
        for seed in range(150)
    ]
    texts = [prefix, *paired_texts, *variants]
    config = SimilarityConfig(shingle_words=2, bands=12, rows_per_band=1)
    with settings(spark, NO_BROADCAST):
        result = collect_sorted_rows(
            group_near_duplicates(documents(spark, texts), config)
        )
    assert result == find_near_duplicate_groups(list(enumerate(texts)), 2)


@pytest.mark.parametrize("rare_texts", [2, 16])
def test_finds_all_matches_in_skewed_buckets_via_rare_or_common_shingles(
    spark, monkeypatch, rare_texts
):
    """Pages share one template and add passages of varying document frequency."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(near_dedup, "CROWDED_BLOCKS", 2)
    monkeypatch.setattr(boilerplate, "RARE_TEXTS", rare_texts)
    rng = random.Random(rare_texts)
    passages = [generate_text(seed, rng.randint(8, 24)) for seed in range(120)]
    weights = [1 + 40 // rank for rank in range(1, len(passages) + 1)]
    samples = (rng.sample(passages, 3, counts=weights) for _ in range(250))
    texts = [" ".join([make_numbered_words(0, 100), *sample]) for sample in samples]
    config = SimilarityConfig(shingle_words=2, bands=12, rows_per_band=1)
    with settings(spark, NO_BROADCAST):
        result = collect_sorted_rows(
            group_near_duplicates(documents(spark, texts), config)
        )
    assert result == find_near_duplicate_groups(list(enumerate(texts)), 2)
    assert 50 < sum(is_kept for *_, is_kept in result) < 240


def test_avoids_all_pairs_comparison_for_pages_just_below_threshold(spark):
    template = make_numbered_words(0, 400)
    pages = [
        f"{template} {generate_text(seed, 55 if seed < 200 else 150)}"
        for seed in range(300)
    ]
    texts = [*pages, f"{pages[7]} twin", f"{pages[250]} twin", template]
    nodes = documents(spark, texts).selectExpr(
        "doc_id AS node", "doc_id AS root", "text"
    )
    index = boilerplate.ShingleFrequencyIndex(
        nodes, SimilarityConfig(), ScratchSpace(spark)
    )
    assert collect_sorted_rows(index.likely_pairs()) == [(300, 7), (301, 250)]
    distinctive = [(node, True) for node in [*range(200), 300]]
    assert collect_sorted_rows(index.mostly_common()) == [*distinctive, (302, False)]


def test_block_pairs_cover_required_comparisons_and_limit_replication(spark):
    external, internal, distinctive = near_dedup._ROLES
    group_roles = [
        [external] * 2,
        [external] * 9 + [internal] * 9 + [distinctive] * 9,
        [distinctive] * 9,
    ]
    group_roles.append([internal] + [distinctive] * 40)
    members = [
        (n, 100 * n + i, role)
        for n in range(4)
        for i, role in enumerate(group_roles[n])
    ]
    members_df = create_df(spark, "host long, node long, role int", members)
    candidates = members_df.selectExpr("node", "node AS sketch", "'' AS text")
    members_df = members_df.selectExpr("*", "node AS root", "0.25D AS share")
    replicas = collect_sorted_rows(
        near_dedup._replicate_to_block_pairs(
            members_df, candidates, ScratchSpace(spark)
        )
    )
    block_pairs = {
        node: {row[:3] for row in replicas if row[3] == node} for _, node, _ in members
    }
    for (left_group, left, left_role), (right_group, right, right_role) in combinations(
        members, 2
    ):
        if left_group == right_group and (
            left_role == external or left_role != right_role
        ):
            assert block_pairs[left] & block_pairs[right]
    assert not block_pairs[200] and {
        len(block_pairs[node]) for node in range(301, 341)
    } == {1}


def test_drop_near_duplicates_keeps_one_row_per_group_with_null_and_duplicate_ids(
    spark,
):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (3, text_a),
        (3, text_a),
        (3, replace_random_words(text_a, 1, 1)),
        (None, text_a),
        (None, text_b),
        (None, text_b),
    ]
    rows += [
        (3, text_c),
        (2, replace_random_words(text_c, 2, 2)),
        (8, replace_random_words(text_c, 3, 8)),
        (6, None),
        (7, None),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [
        (None,),
        (2,),
        (3,),
        (6,),
        (7,),
        (8,),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(group_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize(("shared", "passing_share"), [(160, 1), (190, 1), (110, 0)])
def test_sketches_estimate_similarity_and_reject_only_distant_pairs(
    shared, passing_share
):
    config = SimilarityConfig(shingle_words=1)
    num_pairs = 300
    starts = range(0, 200 * num_pairs, 200)
    texts = [
        make_numbered_words(start, start + size)
        for size in (200, shared)
        for start in starts
    ]
    sketches = (
        config.summarise(pa.array(texts))["sketch"].flatten().to_numpy().view(np.uint64)
    )
    distances = np.bitwise_count(
        np.bitwise_xor(*sketches.reshape(2, num_pairs, -1))
    ).sum(axis=1)
    bits = config.sketch_bits
    estimates = 1 + bits / (4 * config.samples) * np.log(1 - 2 * distances / bits)
    assert estimates.mean() == pytest.approx(shared / 200, abs=0.01)
    pass_rate = np.mean(distances <= config.max_sketch_distance)
    assert pass_rate == pytest.approx(passing_share, abs=0.02)
    assert passing_share == 0 or distances.max() <= config.max_sketch_distance


def test_band_collision_rate_matches_independent_hashes():
    config = SimilarityConfig(shingle_words=1)
    num_pairs = 500
    texts = [
        make_numbered_words(n * 10, n * 10 + size)
        for size in (10, 8)
        for n in range(num_pairs)
    ]
    buckets = config.summarise(pa.array(texts))["buckets"].flatten().to_numpy()
    collisions = np.equal(*buckets.reshape(2, num_pairs, -1)).sum(axis=1)
    probability = 0.8**config.rows_per_band
    assert collisions.mean() == pytest.approx(config.bands * probability, rel=0.05)
    assert collisions.var() == pytest.approx(
        config.bands * probability * (1 - probability), rel=0.25
    )
