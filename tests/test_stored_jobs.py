"""Tests for the output and idempotency of jobs that write to the warehouse."""

from pathlib import Path

import pytest

from cofre.plans.audits.integrity import reconcile_kpis
from cofre.plans.marts.build import kpi_performance_geral
from cofre.plans.marts.history import (
    apply_kpi_changes,
    dim_clientes_history,
    refresh_kpi_incrementally,
    kpi_monthly_history,
    merge_customer_versions,
)
from cofre.plans.marts.models import customer_kpis
from cofre.plans.marts.staging import Staging, rename_to_staging_columns
from cofre.plans.quality.gate import publish_if_valid
from cofre.plans.quality.quarantine import loan_quarantine
from cofre.sources.extract import Extract
from cofre.sources.schemas import SCHEMAS
from tests.support import assert_matches_sql, create_df, collect_sorted_rows, utc


@pytest.fixture
def data_dir(sample_data: Path) -> str:
    return str(sample_data / "sf0.001")


@pytest.mark.parametrize(
    "job", [dim_clientes_history, kpi_monthly_history, loan_quarantine]
)
def test_job_is_idempotent(spark, warehouse, data_dir, job):
    job(spark, data_dir, warehouse.root)
    assert_matches_sql(job(spark, data_dir, warehouse.root), job, data_dir)


def test_incremental_kpi_refresh_matches_full_rebuild(spark, warehouse, data_dir):
    table = warehouse.table("mart.kpi_performance_geral")
    changes_df = refresh_kpi_incrementally(spark, data_dir, warehouse.root)
    assert_matches_sql(table.read(), kpi_performance_geral, data_dir)
    apply_kpi_changes(table, changes_df)
    assert_matches_sql(table.read(), kpi_performance_geral, data_dir)
    assert refresh_kpi_incrementally(spark, data_dir, warehouse.root).isEmpty()


def test_reconciliation_detects_stale_kpi_table(spark, data_dir):
    extract = Extract(spark, data_dir)
    reconciliation_df = reconcile_kpis(
        customer_kpis(Staging(extract.prior.table)), extract.table
    )
    assert reconciliation_df.where(
        "source_total = mart_total + null_user_total + unknown_user_total"
    ).isEmpty()


def test_deleted_and_reinserted_customer_has_gap_in_history(spark, warehouse):
    history = warehouse.table("mart.history")
    days = [utc(f"2025-01-0{n}") for n in range(1, 5)]
    extracts = (
        [(1, "Ana", None, None)],
        [(1, "Bia", None, None)],
        [],
        [(1, "Bia", None, None)],
    )
    for day, users in zip(days, extracts, strict=True):
        merge_customer_versions(
            history,
            rename_to_staging_columns("users", create_df(spark, "users", users)),
            day,
        )
    assert collect_sorted_rows(
        history.read().select("valid_from", "valid_to", "nome_completo")
    ) == [
        (days[0], days[1], "Ana"),
        (days[1], days[2], "Bia"),
        (days[3], None, "Bia"),
    ]


def test_accepted_and_quarantined_loans_preserve_all_columns(
    spark, warehouse, data_dir
):
    loan_quarantine(spark, data_dir, warehouse.root)
    assert warehouse.read_table("accepted.loans").columns == SCHEMAS["loans"].names
    assert warehouse.read_table("quarantine.loans").columns == [
        *SCHEMAS["loans"].names,
        "reasons",
    ]


def test_invalid_loan_blocks_publishing_both_marts(spark, warehouse):
    def try_publish(name: str, loans: list[tuple]):
        users_df = rename_to_staging_columns(
            "users", create_df(spark, "users", [(1, name, "a@example.com", None)])
        )
        return publish_if_valid(
            warehouse,
            users_df,
            rename_to_staging_columns("loans", create_df(spark, "loans", loans)),
        )

    loan = (1, 1, 10, "active", 1, None)
    assert try_publish("Ana", [loan]).published
    result = try_publish("Bia", [loan, loan, (2, *loan[1:])])
    assert not result.published
    assert (result.loans.offered_rows, result.loans.failing_rows) == (3, 2)
    for mart in ("mart.dim_clientes", "mart.fact_credito"):
        assert collect_sorted_rows(
            warehouse.read_table(mart).select("nome_completo")
        ) == [("Ana",)]
