"""Run the data tests declared in the settings against the models and report failing rows."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.operators import checks
from cofre.operators.frames import aggregate_to_rows, union_all
from cofre.plans.marts.build import MARTS
from cofre.plans.marts.staging import Staging
from cofre.settings import (
    DAILY_TESTS,
    LOAN_AMOUNT_RANGE,
    LOAN_TESTS,
    LOANS,
    USER_TESTS,
    EXTENDED_TESTS,
    DataTest,
    TableSpec,
)
from cofre.sources.extract import Extract
from cofre.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityReport:
    """Data test results, one row per test, and the overall pass/fail status."""

    results: DataFrame
    passed: bool


def row_failure_condition(test: DataTest) -> Column | None:
    """Return a predicate matching rows that fail the test, or None if it is not row-level."""
    match test.check:
        case "not_null":
            return F.isnull(test.column)
        case "positive":
            return checks.is_not_positive(test.column)
        case "accepted_range":
            return checks.is_out_of_range(test.column, test.lowest, test.highest)
        case "accepted_values":
            return ~F.col(test.column).isin(*test.values)
    return None


def count_failures(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Count ``failures`` per test: duplicated values for ``unique``, otherwise failing rows.

    All row-level checks on a model run in a single scan.

    Raises:
        ValueError: If ``tests`` is empty or a test references an unknown model or column.
    """
    _validate_test_references(models, tests)
    counts = [
        _count_failures_by_value(models, test)
        for test in tests
        if row_failure_condition(test) is None
    ]
    for model, df in models.items():
        row_checks = [
            _build_label_columns(test)
            | {"tested_rows": F.count("*"), "failures": F.count_if(condition)}
            for test in tests
            if test.model == model
            and (condition := row_failure_condition(test)) is not None
        ]
        counts += [aggregate_to_rows(df, row_checks)] if row_checks else []
    return union_all(counts).withColumn("passed", F.col("failures") == 0)


def _validate_test_references(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> None:
    if not tests:
        raise ValueError("There are no data tests to run")
    targets = (test.target.split(".") for test in tests if test.target)
    for model, column in (*((test.model, test.column) for test in tests), *targets):
        if model not in models:
            raise ValueError(
                f"A test names the unknown model {model}; use {', '.join(models)}"
            )
        checks.check_required_columns(models[model], [column], model)


def _count_failures_by_value(
    models: Mapping[str, DataFrame], test: DataTest
) -> DataFrame:
    """Count uniqueness or referential integrity failures.

    Rows are pre-aggregated by value, so a hot key is shuffled as one row per task.
    """
    value, row_count = F.col("value"), F.col("count")
    value_counts = models[test.model].groupBy(F.col(test.column).alias("value")).count()
    if test.check == "unique":
        failures = F.count_if(value.isNotNull() & (row_count > 1))
    else:
        model, column = test.target.split(".")
        parent_keys = models[model].select(F.col(column).alias("known")).distinct()
        value_counts = value_counts.join(parent_keys, value == F.col("known"), "left")
        failures = F.zeroifnull(
            F.sum(F.when(value.isNotNull() & F.isnull("known"), row_count))
        )
    tested_rows = F.zeroifnull(F.sum(row_count)).alias("tested_rows")
    return value_counts.agg(
        *_build_label_columns(test).values(), tested_rows, failures.alias("failures")
    )


def _build_label_columns(test: DataTest) -> dict[str, Column]:
    """Build the literal columns that identify a test in a report."""
    labels = {"model": test.model, "column_name": test.column, "check_name": test.check}
    return {column: F.lit(label).alias(column) for column, label in labels.items()}


def find_failed_row_checks(
    df: DataFrame, tests: Sequence[DataTest], *output_columns: Column
) -> DataFrame:
    """Return one row per record and failed row-level check, with ``output_columns``, in one scan."""
    conditions = {
        test: condition
        for test in tests
        if (condition := row_failure_condition(test)) is not None
    }
    failures = [
        F.when(condition, F.struct(*_build_label_columns(t).values()))
        for t, condition in conditions.items()
    ]
    invalid_df = df.where(reduce(or_, conditions.values()))
    return invalid_df.select(
        F.inline(F.array_compact(F.array(*failures))), *output_columns
    )


def run_data_tests(
    warehouse: Warehouse,
    models: Mapping[str, DataFrame],
    tests: Sequence[DataTest] = DAILY_TESTS,
) -> QualityReport:
    """Run every test, store the results as ``meta.data_tests`` and warn about each failure."""
    failure_message = F.format_string(
        "%s.%s fails %s %d times", "model", "column_name", "check_name", "failures"
    )
    table = warehouse.table("meta.data_tests")
    results = count_failures(models, tests)
    batch = table.stage(
        results, {"failed": F.collect_list(F.when(~F.col("passed"), failure_message))}
    )
    table.replace(batch)
    for message in batch.metrics["failed"]:
        logger.warning("Data test failed: %s", message)
    return QualityReport(batch.rows, passed=not batch.metrics["failed"])


def quality_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the nine data tests on customers and loans, and report failure counts per test."""
    staging = Staging.of_extract(spark, data_dir)
    models = {"stg_users": staging.users, "stg_loans": staging.loans}
    return run_data_tests(Warehouse.open(spark, warehouse_dir), models).results.drop(
        "tested_rows"
    )


def declared_data_tests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    tests: Sequence[DataTest] = EXTENDED_TESTS,
) -> DataFrame:
    """Run the given tests on any staging view or mart, and report failure counts per test."""
    staging = Staging.of_extract(spark, data_dir)
    models = staging.views() | {name: build(staging) for name, build in MARTS.items()}
    return run_data_tests(Warehouse.open(spark, warehouse_dir), models, tests).results


def check_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers and loans that fail the not-null, range and positive-amount tests."""
    staging = Staging.of_extract(spark, data_dir)
    user_failures = find_failed_row_checks(
        staging.users, USER_TESTS, F.col("user_id").alias("record_id")
    )
    loan_failures = find_failed_row_checks(
        staging.loans,
        LOAN_TESTS,
        F.col("loan_id").alias("record_id"),
        F.col("valor_emprestimo").alias("amount"),
    )
    return union_all([user_failures, loan_failures])


def check_unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate customer emails with their occurrence counts."""
    return checks.check_unique(Staging.of_extract(spark, data_dir).users, "email")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged loans whose amount is null."""
    return checks.check_not_null(
        Staging.of_extract(spark, data_dir).loans, "valor_emprestimo"
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged loans whose amount is outside the accepted range."""
    loans = Staging.of_extract(spark, data_dir).loans
    return checks.check_range(loans, "valor_emprestimo", *LOAN_AMOUNT_RANGE)


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged loans whose amount is zero or negative."""
    return checks.check_positive(
        Staging.of_extract(spark, data_dir).loans, "valor_emprestimo"
    )


def check_business_rules(
    spark: SparkSession, data_dir: str, spec: TableSpec = LOANS
) -> DataFrame:
    """List the loans that violate a business rule in the table spec, such as allowed statuses."""
    loans = Extract(spark, data_dir).table(spec.name)
    return checks.check_business_rules(loans, spec.business_rules).select(
        F.col("id").alias("loan_id"), "user_id", "amount", "status"
    )
