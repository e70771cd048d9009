"""Test that skew-resistant windows match native windows and spread hot keys across tasks."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cofre.operators.ordered import (
    GroupSum,
    Next,
    OrderedGroups,
    Lag,
    RunningMax,
    RunningSum,
)
from cofre.operators.quantiles import exact_quantiles
from cofre.operators.trailing import with_trailing_sums
from tests.support import (
    NO_COALESCING,
    create_df,
    max_task_row_fraction,
    collect_sorted_rows,
    settings,
    sort_rows,
    utc,
)


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Generate rows with a hot key, many null keys, a skewed position and long runs of nulls."""
    rng = random.Random(7)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"cold{rng.randrange(200)}"]),
            position := rng.choice([None, 50, 50, *rng.choices(range(100), k=3)]),
            None if position in range(20, 45) else rng.choice([None, *range(-9, 10)]),
        )
        for row_id in range(4000)
    ]


@pytest.fixture(scope="module")
def rows(spark, records):
    return create_df(spark, "id long, key string, position int, value long", records)


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "global"])
@pytest.mark.parametrize(
    "order", [["position"], ["position", "id"]], ids=["ties", "no_ties"]
)
def test_running_aggregates_match_native_window(rows, keys, order):
    result = OrderedGroups.of(rows, keys, order).measure(
        so_far=RunningSum("value"), highest=RunningMax("value"), total=GroupSum("value")
    )
    window = Window.partitionBy(*keys)
    expected_df = rows.select(
        "*",
        F.zeroifnull(F.sum("value").over(window.orderBy(*order))),
        F.max("value").over(window.orderBy(*order)),
        F.sum("value").over(window),
    )
    assert collect_sorted_rows(result.rows()) == collect_sorted_rows(expected_df)


def test_lag_and_lead_match_native_window_with_filtering(rows):
    order = ["position", "id"]
    sparse_filter = F.col("id") % 37 == 0
    result = (
        OrderedGroups.of(rows, ["key"], order)
        .measure(before=Lag("value"))
        .where(sparse_filter)
        .measure(after=Next("value"), number=RunningSum(F.lit(1)))
    )
    window = Window.partitionBy("key").orderBy(*order)
    expected_df = (
        rows.withColumn("before", F.lag("value").over(window))
        .where(sparse_filter)
        .select("*", F.lead("value").over(window), F.row_number().over(window))
    )
    assert collect_sorted_rows(result.rows()) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("position", ["id", "0"], ids=["distinct", "all_tied"])
def test_single_group_is_distributed_across_tasks(spark, position):
    df = spark.range(40_000).selectExpr("id", "1 AS key", f"{position} AS position")
    with settings(spark, NO_COALESCING):
        result = OrderedGroups.of(df, ["key"], ["position"]).measure(
            total=RunningSum("id")
        )
        assert max_task_row_fraction(result.rows()) < 0.25


def test_running_sum_is_correct_with_many_shuffle_partitions(spark):
    df = spark.range(300_000).selectExpr("id", "id % 2 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        result = OrderedGroups.of(df, ["key"], ["id"]).measure(
            number=RunningSum(F.lit(1))
        )
        assert result.rows().where("number = id DIV 2 + 1").count() == df.count()


def test_exact_quantiles_match_sort_based_reference(rows, records):
    quantiles = {
        "least": Fraction(1, 10**6),
        "q1": Fraction(1, 4),
        "q2": Fraction(1, 2),
    }
    quantiles["most"] = Fraction(1)
    groups = defaultdict(list)
    for _, key, position, _ in records:
        if position is not None:
            groups[key].append(position)
    expected = (
        (
            key,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in groups.items()
    )
    assert collect_sorted_rows(
        exact_quantiles(rows, ["key"], "position", **quantiles)
    ) == sort_rows(expected)


def test_trailing_sums_match_brute_force_reference(spark):
    rng = random.Random(3)
    start = utc("2024-03-01")
    period = timedelta(days=3)
    payments = [
        (
            row_id,
            rng.choice([1, 1, 2, row_id]),
            start + timedelta(hours=rng.randrange(400)),
        )
        for row_id in range(600)
    ]
    expected = [
        (
            row_id,
            key,
            ts,
            sum(n for n, k, t in payments if k == key and ts - period < t <= ts),
        )
        for row_id, key, ts in payments
    ]
    df = create_df(spark, "id long, key long, at timestamp", payments)
    assert (
        collect_sorted_rows(
            with_trailing_sums(df, ["key"], "at", period, total=F.col("id"))
        )
        == expected
    )
