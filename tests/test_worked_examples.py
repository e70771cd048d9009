"""Tests for analyses and data quality checks, using synthetic rows and hand-computed results."""

import pytest

from cofre.operators.checks import MissingColumnsError
from cofre.plans.audits.loading import late_arrival_profile, missed_changes_audit
from cofre.plans.audits.profile import column_profile
from cofre.plans.credit.applications import loan_application_features
from cofre.plans.credit.book import daily_loan_book
from cofre.plans.credit.portfolio import credit_portfolio_cube
from cofre.plans.credit.status import loan_status_projection
from cofre.plans.quality.data_tests import check_failing_rows, declared_data_tests
from cofre.settings import DataTest
from tests.support import collect_sorted_rows, utc, write_extract


def test_credit_cube_distinguishes_null_values_from_subtotals(spark, tmp_path):
    data_dir = write_extract(
        tmp_path,
        users=[(1, None, None, None), (2, None, None, None)],
        investments=[(1, 1, "CDB", 50000.01, None), (2, 2, "CDB", 50000, None)],
        loans=[
            (1, 1, 100, "active", 1, "2024-01-01 00:00"),
            (2, 1, 300, "active", 5, "2023-12-31 23:59"),
            (3, 2, -50, None, 9, "2024-06-01"),
            (4, 99, None, "paid", 2, None),
        ],
    )
    cube = {
        row[:6]: row[6:]
        for row in collect_sorted_rows(credit_portfolio_cube(spark, data_dir))
    }
    assert len(cube) == 1 + (3 + 3 + 3) + (3 + 4 + 4) + 4
    assert cube[True, True, True, None, None, None] == (4, 3, 350, 4.0)
    assert cube[False, True, True, "Alta Renda", None, None] == (2, 1, 400, 4.0)
    assert cube[False, False, False, "Varejo", None, 2024] == (1, 1, -50, None)
    assert cube[True, True, False, None, None, 2024] == (2, 2, 50, 1.0)
    assert cube[False, True, False, "unknown", None, None] == (1, 1, 0, None)


def test_application_features_use_only_data_before_application(spark, tmp_path):
    applied_at = "2024-04-01 12:00"
    data_dir = write_extract(
        tmp_path,
        loans=[
            (1, 7, 1, None, 1, applied_at),
            (2, 7, 1, None, 1, applied_at),
            (3, 7, 1, None, 1, "2024-01-01"),
            (4, None, 1, None, 1, applied_at),
        ],
        investments=[
            (1, 7, "CDB", 10, "2024-03-31"),
            (2, 7, "CDB", 20, "2024-04-01"),
            (3, 7, "CDB", 40, None),
        ],
        card_transactions=[
            (1, 7, 1, None, "2024-01-02 11:59:59.999999"),
            (2, 7, 2, None, "2024-01-02 12:00"),
            (3, 7, None, None, "2024-03-01"),
            (4, 7, 8, None, applied_at),
            (5, None, 16, None, "2024-03-02"),
        ],
    )
    features = (10, 1, 2, 2, utc("2024-03-01"))
    empty_features = (0, 0, 0, 0, None)
    expected = [
        (1, *features),
        (2, *features),
        (3, *empty_features),
        (4, *empty_features),
    ]
    assert collect_sorted_rows(loan_application_features(spark, data_dir)) == expected


def test_projection_halves_active_loans_at_each_step(spark, tmp_path):
    def make_loans(*statuses: str | None) -> list[tuple]:
        return [(key, 1, 100, status, 1, None) for key, status in enumerate(statuses)]

    current_loans = make_loans("active", "active", "paid", "defaulted", None)
    data_dir = write_extract(
        tmp_path, loans_prior=make_loans(*["active"] * 4), loans=current_loans
    )
    expected = []
    for step in range(13):
        active = 2 / 2**step
        state_counts = {
            "active": active,
            "defaulted": 2 - active / 2,
            "other": 1,
            "paid": 2 - active / 2,
        }
        expected += [
            (step, state, count, 100 * count) for state, count in state_counts.items()
        ]
    assert collect_sorted_rows(loan_status_projection(spark, data_dir)) == expected


@pytest.fixture(scope="module")
def stragglers(tmp_path_factory) -> str:
    """Write an extract of card transactions around a high-water mark of 10 January."""

    def make_transactions(*rows: tuple) -> list[tuple]:
        return [
            (key, 1, amount, None, ts and f"2024-01-{ts}") for key, amount, ts in rows
        ]

    return write_extract(
        tmp_path_factory.mktemp("stragglers"),
        card_transactions_prior=make_transactions(
            (1, 10, "10"), (2, 20, "02"), (3, 30, "03"), (4, 40, "04")
        ),
        card_transactions=make_transactions(
            *(
                (1, 10, "10"),
                (2, None, "02"),
                (4, 45, "11"),
                (5, 50, "10"),
                (6, 60, "09 00:01"),
            ),
            *((7, 70, "09"), (8, 80, "03"), (9, 90, None), (10, 100, "12")),
        ),
    )


def test_audit_reports_changes_missed_by_incremental_load(spark, stragglers):
    assert collect_sorted_rows(
        missed_changes_audit(spark, stragglers).drop("table_name")
    ) == [
        *((2, "stale", -20), (3, "deleted", -30), (5, "at_mark", 50)),
        *((6, "late", 60), (7, "late", 70), (8, "late", 80), (9, "undated", 90)),
    ]


def test_row_exactly_one_day_late_requires_two_day_lookback(spark, stragglers):
    profile_df = late_arrival_profile(spark, stragglers).drop("table_name")
    assert collect_sorted_rows(profile_df) == [
        (1, 2, 2, 0.5),
        (2, 1, 3, 0.75),
        (8, 1, 4, 1.0),
    ]


def test_column_profile_is_case_sensitive_and_counts_code_points(spark, tmp_path):
    names = ["ana", "ana", "ana", "Ana", "", "", "\U0001f600" * 4, None]
    data_dir = write_extract(
        tmp_path, users=[(key, n, None, None) for key, n in enumerate(names)]
    )
    profile = {
        row[:2]: row[2:] for row in collect_sorted_rows(column_profile(spark, data_dir))
    }
    assert len(profile) == 20
    assert profile["users", "name"] == (8, 1, 4, 2, 3, 4)
    assert profile["users", "id"] == (8, 0, 8, 0, 1, None)
    assert profile["users", "email"] == (8, 8, 0, 0, 0, None)
    assert profile["loans", "status"] == (0, 0, 0, 0, 0, None)


def test_loan_book_orders_by_sequence_number_and_ignores_intraday_statuses(
    spark, tmp_path
):
    messages = [
        (1, 1, 10, "defaulted", 1),
        (2, 1, 15, "active", 1),
        (5, 1, 15, "paid", 2),
    ]
    messages += [
        (4, 1, 99, "active", 5),
        (6, 2, None, None, 5),
        (7, None, 1, "paid", 9),
    ]
    data_dir = write_extract(
        tmp_path,
        loans=[(1, 1, 10, "active", 1, None)],
        loan_feed=[
            (sequence, key, 1, amount, status, 1, None, f"2025-01-0{day}")
            for sequence, key, amount, status, day in messages * 2
        ],
    )
    assert [
        (day.day, *rest)
        for day, *rest in collect_sorted_rows(daily_loan_book(spark, data_dir))
    ] == [
        (1, "active", 1, 15, 0, 0),
        *((2, "active", 0, 0, 0, 1), (2, "paid", 1, 15, 1, 0)),
        *((5, None, 1, 0, 1, 0), (5, "paid", 1, 15, 0, 0)),
        *((9, None, 1, 0, 0, 0), (9, "paid", 1, 15, 0, 0)),
    ]


@pytest.fixture(scope="module")
def borderline_loans(tmp_path_factory) -> str:
    amounts = [-0.01, 0, 0.01, 1000000, 1000000.01, None]
    loans = [(key, key, amount, "paid", 1, None) for key, amount in enumerate(amounts)]
    return write_extract(
        tmp_path_factory.mktemp("bounds"), loans=loans, users=[(0, "", "", None)]
    )


def test_loan_amount_bounds_are_inclusive(spark, borderline_loans):
    failures_df = check_failing_rows(spark, borderline_loans).select(
        "record_id", "check_name"
    )
    assert collect_sorted_rows(failures_df) == [
        *((0, "accepted_range"), (0, "positive"), (1, "positive")),
        *((4, "accepted_range"), (5, "not_null")),
    ]


def test_data_tests_use_configured_bounds_values_and_targets(spark, borderline_loans):
    tests = [
        DataTest("fact_credito", "valor_emprestimo", "accepted_range", highest=0.01),
        DataTest("stg_loans", "status", "accepted_values", values=("paid",)),
        DataTest("stg_loans", "user_id", "relationships", target="stg_users.user_id"),
    ]
    results = collect_sorted_rows(
        declared_data_tests(spark, borderline_loans, tests=tests)
    )
    assert [row[3:] for row in results] == [(6, 2, False), (6, 0, True), (6, 5, False)]


def test_invalid_data_test_raises_descriptive_error(spark, empty_extract):
    with pytest.raises(ValueError, match="unknown check uniq"):
        DataTest("stg_loans", "status", "uniq")
    with pytest.raises(ValueError, match="needs lowest or highest"):
        DataTest("stg_loans", "taxa_juros", "accepted_range")
    with pytest.raises(ValueError, match="unknown model loans"):
        declared_data_tests(
            spark, empty_extract, tests=[DataTest("loans", "status", "unique")]
        )
    with pytest.raises(MissingColumnsError, match="stg_loans lacks .* amount"):
        declared_data_tests(
            spark, empty_extract, tests=[DataTest("stg_loans", "amount", "unique")]
        )
