"""Data quality gate that keeps the previous marts visible when new data fails validation."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.operators.checks import check_unique
from cofre.operators.frames import union_all
from cofre.operators.skew import join_skew_aware
from cofre.plans.marts.models import build_credit_facts, build_customer_dimension
from cofre.plans.marts.staging import Staging
from cofre.plans.quality.data_tests import count_failures, row_failure_condition
from cofre.runtime import concurrently, stash
from cofre.settings import LOAN_TESTS, USER_TESTS, DataTest
from cofre.sources.extract import Extract
from cofre.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Input and failed row counts for one mart, plus the rows that passed every test."""

    offered_rows: int
    failing_rows: int
    passing: DataFrame


@dataclass(frozen=True)
class PublishAttempt:
    """Customer and loan validation results for one publish attempt."""

    users: ValidationResult
    loans: ValidationResult

    @property
    def published(self) -> bool:
        return not self.users.failing_rows and not self.loans.failing_rows


def screen(rows: DataFrame, tests: Sequence[DataTest], key: str) -> ValidationResult:
    """Run the data tests and filter out the rows that fail them.

    A uniqueness test rejects every row that shares a duplicated value.
    """
    input_count, valid_df = rows.count(), rows
    results = count_failures({test.model: rows for test in tests}, tests)
    failed_checks = {
        (row.column_name, row.check_name)
        for row in results.where("NOT passed").collect()
    }
    for test in (test for test in tests if (test.column, test.check) in failed_checks):
        if (is_invalid := row_failure_condition(test)) is not None:
            valid_df = valid_df.where(~is_invalid.eqNullSafe(True))
        else:
            duplicates = stash(check_unique(rows, test.column))
            valid_df = join_skew_aware(
                valid_df, duplicates, [test.column], spread_by=key, how="left_anti"
            )
    invalid_count = input_count - valid_df.count() if failed_checks else 0
    return ValidationResult(input_count, invalid_count, valid_df.select(rows.columns))


def publish_credit_marts(
    warehouse: Warehouse, users: DataFrame, loans: DataFrame
) -> None:
    """Overwrite the customer dimension and credit fact table from staging, without validation."""
    marts = {
        "mart.dim_clientes": build_customer_dimension(users),
        "mart.fact_credito": build_credit_facts(loans, users),
    }
    warehouse.replace_together(marts)
    warehouse.keep_catalog_current(*marts)


def publish_if_valid(
    warehouse: Warehouse, users: DataFrame, loans: DataFrame
) -> PublishAttempt:
    """Publish both marts if all staged customers and loans pass validation, otherwise neither."""
    with concurrently(warehouse.spark) as submit:
        users_future = submit(screen, users, USER_TESTS, "user_id")
        loans_future = submit(screen, loans, LOAN_TESTS, "loan_id")
    attempt = PublishAttempt(users_future.result(), loans_future.result())
    if attempt.published:
        publish_credit_marts(warehouse, users, loans)
    else:
        invalid_counts = attempt.users.failing_rows, attempt.loans.failing_rows
        logger.warning(
            "Marts not published: %d customers and %d loans fail tests", *invalid_counts
        )
    return attempt


def gated_publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Try to publish the full extract, then only its valid rows, and report both attempts.

    If the marts do not exist yet, they are bootstrapped from the prior extract. ``visible_rows``
    is the row count that readers see after each attempt.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    if not warehouse.table("mart.fact_credito").exists():
        prior = Staging(extract.prior.table)
        publish_credit_marts(warehouse, prior.users, prior.loans)

    staging = Staging(extract.table)
    first = publish_if_valid(warehouse, staging.users, staging.loans)
    first_report = _build_attempt_report(warehouse, 1, first)
    second = publish_if_valid(warehouse, first.users.passing, first.loans.passing)
    return union_all([first_report, _build_attempt_report(warehouse, 2, second)])


def _build_attempt_report(
    warehouse: Warehouse, attempt_number: int, attempt: PublishAttempt
) -> DataFrame:
    return union_all(
        warehouse.read_table(f"mart.{mart}").agg(
            F.lit(attempt_number).alias("attempt"),
            F.lit(mart).alias("model"),
            F.lit(validation.offered_rows).cast("long").alias("offered_rows"),
            F.lit(validation.failing_rows).cast("long").alias("failing_rows"),
            F.lit(attempt.published).alias("published"),
            F.count("*").alias("visible_rows"),
        )
        for mart, validation in (
            ("dim_clientes", attempt.users),
            ("fact_credito", attempt.loans),
        )
    )
