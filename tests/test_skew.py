"""Tests for salted joins and connected components."""

import random

import pytest

from cofre.operators.components import connected_components
from cofre.operators.skew import join_null_safe, join_skew_aware
from tests.support import (
    NO_BROADCAST,
    NO_COALESCING,
    create_df,
    max_task_row_fraction,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(scope="module")
def facts(spark):
    """Return fact rows split evenly among a matched hot key, an unmatched one, nulls and other keys."""
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN -1 WHEN 2 THEN id % 500 END AS key"
    )
    return spark.range(8000).selectExpr(key_expr, "id")


@pytest.fixture(scope="module")
def dimension(spark):
    return create_df(
        spark,
        "key int, label string",
        [(key, f"k{key}") for key in (None, *range(300))],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, dimension, how):
    with settings(spark, NO_BROADCAST):
        joined_df = join_skew_aware(facts, dimension, ["key"], spread_by="id", how=how)
        null_safe_df = join_skew_aware(
            facts, dimension, ["key"], spread_by="id", how=how, match_nulls=True
        )
        assert "_salt" in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts.join(dimension, "key", how)
        )
        assert collect_sorted_rows(null_safe_df) == collect_sorted_rows(
            join_null_safe(facts, dimension, ["key"], how)
        )


def test_salting_reduces_skew_when_joining_to_aggregate(spark):
    facts_df = spark.range(30_000).selectExpr("if(id % 2 = 0, 1, id) AS key", "id")
    counts_df = facts_df.groupBy("key").count()
    with settings(spark, NO_BROADCAST | NO_COALESCING):
        assert max_task_row_fraction(facts_df.join(counts_df, "key")) > 0.5
        assert (
            max_task_row_fraction(
                join_skew_aware(facts_df, counts_df, ["key"], spread_by="id")
            )
            < 0.2
        )


def test_small_dimension_is_broadcast_without_shuffle(facts, dimension):
    plan = get_physical_plan(join_skew_aware(facts, dimension, ["key"], spread_by="id"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def compute_expected_components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return sorted((node, root) for node, root in labels.items() if node != root)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((9999, leaf) for leaf in range(5000, 5400)),
        *((rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(150)),
        (7777, 7777),
    ]
    components_df = connected_components(
        create_df(spark, "one long, other long", edges)
    )
    assert collect_sorted_rows(components_df) == compute_expected_components(edges)
