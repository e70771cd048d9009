"""Standalone jobs for the individual measures used in the marts and reports."""

from pyspark.sql import DataFrame, SparkSession

from cofre.plans.marts import models
from cofre.plans.marts.staging import Staging


def active_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged loans that count as active debt."""
    return Staging.of_extract(spark, data_dir).loans.where(models.is_active())


def default_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each loan is in default."""
    loans = Staging.of_extract(spark, data_dir).loans
    return loans.select(
        "loan_id", "status", models.is_defaulted().alias("is_inadimplente")
    )


def investment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum investments per user ID, including IDs with no matching customer."""
    return models.investment_totals(Staging.of_extract(spark, data_dir).investments)


def active_debt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum active loans per user ID, including IDs with no matching customer."""
    return models.active_debt_totals(Staging.of_extract(spark, data_dir).loans)


def card_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum card transactions per user ID, including IDs with no matching customer."""
    return models.card_spend_totals(Staging.of_extract(spark, data_dir).cards)


def net_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total investments minus active debt."""
    holdings = models.build_customer_holdings(Staging.of_extract(spark, data_dir))
    return holdings.select("user_id", models.net_balance().alias("saldo_liquido"))


def customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total investments and the resulting segment."""
    return models.build_customer_segments(Staging.of_extract(spark, data_dir))
