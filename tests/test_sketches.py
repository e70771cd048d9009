"""Test that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from cofre.jobs import get_equivalent_sql
from cofre.plans.customers.segments import net_balance_ranking
from cofre.plans.sketches.counts import (
    estimate_active_accounts,
    approx_active_customers,
    approx_heavy_accounts,
)
from cofre.plans.sketches.percentiles import (
    approx_amount_percentiles,
    approx_balance_percentiles,
)
from tests.support import query_extract, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, sample_data, awkward_extract, empty_extract) -> str:
    sample = str(sample_data / "sf0.1")
    return {"sample": sample, "awkward": awkward_extract, "empty": empty_extract}[
        request.param
    ]


def assert_rank_within_tolerance(
    estimate, sorted_values: list, quantile: float
) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank, "The estimate is not a value of its group"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_active_customers_per_day_and_range(spark, warehouse, data_dir):
    users_by_day = defaultdict(list)
    sql = "SELECT transaction_date::DATE, user_id FROM card_transactions"
    for day, user_id in collect_sorted_rows(query_extract(data_dir, sql).drop_null()):
        users_by_day[day].append(user_id)

    def expect_distinct_count(start: date, end: date):
        user_ids = set().union(
            *(ids for day, ids in users_by_day.items() if start <= day <= end)
        )
        return pytest.approx(len(user_ids), rel=0.05, abs=2)

    assert collect_sorted_rows(
        approx_active_customers(spark, data_dir, warehouse.root)
    ) == [
        (
            day,
            len(user_ids),
            expect_distinct_count(day, day),
            expect_distinct_count(day - timedelta(days=29), day),
        )
        for day, user_ids in users_by_day.items()
    ]
    date_range = date(2024, 6, 1), date(2024, 8, 31)
    sketches_df = warehouse.read_table("mart.daily_card_users")
    assert estimate_active_accounts(sketches_df, *date_range) == expect_distinct_count(
        *date_range
    )


def test_heavy_hitters_match_accounts_above_frequency_threshold(spark, data_dir):
    accounts = query_extract(
        data_dir, "SELECT user_id FROM card_transactions"
    ).drop_null()
    counts = Counter(accounts["user_id"].to_pylist())
    total = counts.total()
    expected = sorted(
        (user_id, n, total) for user_id, n in counts.items() if n > total / 1000
    )
    assert collect_sorted_rows(approx_heavy_accounts(spark, data_dir)) == expected


def test_amount_percentiles(spark, data_dir):
    sql = """
        SELECT 'loans', status, amount FROM loans
        UNION ALL SELECT 'investments', type, amount FROM investments
        UNION ALL SELECT 'card_transactions', category, amount FROM card_transactions"""
    groups = defaultdict(list)
    for table, label, amount in collect_sorted_rows(query_extract(data_dir, sql)):
        if amount is not None:
            groups[table, label].append(amount)

    actual = collect_sorted_rows(approx_amount_percentiles(spark, data_dir))
    assert [row[:2] for row in actual] == list(groups)
    for table, label, count, min_amount, *estimates, max_amount in actual:
        amounts = groups[table, label]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_rank_within_tolerance(estimate, amounts, quantile)


def test_balance_percentiles(spark, data_dir):
    customers = query_extract(data_dir, get_equivalent_sql(net_balance_ranking))
    groups = defaultdict(list)
    for balance, segment in collect_sorted_rows(
        customers.select(["saldo_liquido", "segmento_cliente"])
    ):
        groups[segment].append(balance)
        groups["all"].append(balance)

    actual = collect_sorted_rows(approx_balance_percentiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (g, p) for g in sorted(groups) for p in range(1, 100)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for group, percentile, count, estimate in actual:
        assert count == len(groups[group])
        assert_rank_within_tolerance(estimate, groups[group], percentile / 100)
