"""Quarantine loans that fail validation and record the failure reasons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.text import join_labels
from cofre.operators.checks import violates_any_rule, is_not_positive, is_out_of_range
from cofre.operators.frames import union_all
from cofre.settings import LOAN_AMOUNT_RANGE, LOANS
from cofre.sources.extract import Extract
from cofre.warehouse import Warehouse


def loan_failure_conditions() -> dict[str, Column]:
    """Map each loan failure reason to its condition on the source columns."""
    return {
        "null_amount": F.isnull("amount"),
        "out_of_range": is_out_of_range("amount", *LOAN_AMOUNT_RANGE),
        "not_positive": is_not_positive("amount"),
        "bad_status": violates_any_rule(LOANS.business_rules),
    }


def quarantine_invalid_loans(warehouse: Warehouse, loans: DataFrame) -> None:
    """Replace ``accepted.loans`` and ``quarantine.loans``; the latter also has ``reasons``."""
    flagged_loans = loans.withColumn("reasons", join_labels(loan_failure_conditions()))
    warehouse.replace_together(
        {
            "accepted.loans": flagged_loans.where(F.isnull("reasons")).drop("reasons"),
            "quarantine.loans": flagged_loans.where(F.isnotnull("reasons")),
        }
    )


def loan_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split loans into accepted and quarantine tables, and return each loan's destination."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    quarantine_invalid_loans(warehouse, Extract(spark, data_dir).table(LOANS.name))
    routed_loans = union_all(
        warehouse.read_table(f"{layer}.loans").withColumn("destination", F.lit(layer))
        for layer in ("accepted", "quarantine")
    )
    return routed_loans.select(
        F.col("id").alias("loan_id"), "amount", "status", "destination", "reasons"
    )
