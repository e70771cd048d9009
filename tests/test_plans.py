"""Test query plans for column pruning, predicate pushdown, shuffle count and skew handling."""

import re
from datetime import timedelta

import pytest

from cofre.operators.skew import sample_for_partitioning
from cofre.plans.audits.integrity import orphan_activity
from cofre.plans.cards.irregularities import duplicate_card_charges
from cofre.plans.cards.spend import rolling_card_spend, top_spenders_by_category
from cofre.plans.credit.status import loan_status_history
from cofre.plans.customers.duplicates import duplicate_customer_groups
from cofre.plans.customers.engagement import dormant_customers
from cofre.plans.customers.holdings import customer_statement
from cofre.plans.customers.segments import net_balance_ranking
from cofre.plans.learning.fraud import card_fraud_scores
from cofre.plans.marts.models import customer_kpis
from cofre.plans.marts.staging import Staging
from cofre.plans.quality.data_tests import check_business_rules, check_failing_rows
from tests.support import (
    NO_BROADCAST,
    NO_COALESCING,
    max_task_row_fraction,
    get_physical_plan,
    settings,
    utc,
    write_extract,
)


@pytest.fixture(scope="module")
def lopsided_extract(tmp_path_factory) -> str:
    """Write a skewed extract where all rows of each table share one account, email or loan."""
    timestamps = list(
        enumerate(utc("2024-01-01") + timedelta(seconds=i) for i in range(6000))
    )
    return write_extract(
        tmp_path_factory.mktemp("lopsided"),
        users=[
            (key, None, "shared@example.com", "2024-06-01") for key, _ in timestamps
        ],
        card_transactions=[(key, 1, 10, "Lazer", ts) for key, ts in timestamps],
        loan_feed=[
            (key, 1, 1, 10, ("active", "paid")[key % 2], 1, ts, ts)
            for key, ts in timestamps
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        orphan_activity,
        customer_statement,
        net_balance_ranking,
        duplicate_customer_groups,
        rolling_card_spend,
        duplicate_card_charges,
        card_fraud_scores,
        loan_status_history,
    ],
)
def test_hot_key_is_distributed_across_tasks(spark, lopsided_extract, job):
    with settings(spark, NO_BROADCAST | NO_COALESCING):
        assert max_task_row_fraction(job(spark, lopsided_extract)) < 0.25


def test_customer_kpis_uses_one_pruned_scan_and_one_shuffle_per_table(
    spark, awkward_extract
):
    with settings(spark, NO_BROADCAST):
        plan = get_physical_plan(
            customer_kpis(Staging.of_extract(spark, awkward_extract))
        )
    assert plan.count("hashpartitioning") == 4
    assert plan.count("partial_sum") == 3
    assert "EqualTo(status,active)" in plan
    columns = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]
    amount_columns = ["user_id", "amount"]
    assert columns == [
        ["id", "name"],
        amount_columns,
        [*amount_columns, "status"],
        amount_columns,
    ]


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        (check_failing_rows, "LessThanOrEqual(amount,0.00)"),
        (check_business_rules, "Not(In(status"),
        (dormant_customers, "LessThan(created_at"),
    ],
)
def test_selective_predicates_are_pushed_down(spark, awkward_extract, job, condition):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)", get_physical_plan(job(spark, awkward_extract))
    )
    assert condition in "".join(pushed_filters)


def test_rolling_spend_scans_card_transactions_three_times(
    spark, lopsided_extract, monkeypatch
):
    """Expect one scan each for sampling (without a count), per-slice sums and the output rows."""
    cards_df = Staging.of_extract(spark, lopsided_extract).cards
    monkeypatch.setattr(
        type(cards_df), "count", lambda _: pytest.fail("The rows were counted")
    )
    sample_df = sample_for_partitioning(cards_df)
    result_df = rolling_card_spend(spark, lopsided_extract)
    assert [
        get_physical_plan(df).count("ReadSchema") for df in (sample_df, result_df)
    ] == [1, 2]
    ids = sample_df.toArrow()["transaction_id"].to_numpy()
    assert len(ids) == 512 and 2500 < ids.mean() < 3500


def test_top_spenders_applies_partial_group_limit_before_shuffle(
    spark, awkward_extract
):
    assert "row_number(), 5, Partial" in get_physical_plan(
        top_spenders_by_category(spark, awkward_extract)
    )
