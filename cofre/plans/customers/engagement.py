"""Customer engagement: signup cohort retention and dormancy."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.money import to_money, safe_divide
from cofre.functions.times import timestamp_literal, utc_month
from cofre.plans.marts.activity import build_activity_ledger, amount_from
from cofre.plans.marts.staging import Staging
from cofre.sources.extract import Extract

DORMANT_SINCE = datetime(2024, 7, 1, tzinfo=UTC)


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly signup cohort using any product, by month since signup."""
    read_table = Extract(spark, data_dir).table
    members = Staging(read_table).users.select(
        "user_id", utc_month("data_cadastro").alias("cohort_month")
    )
    cohort_sizes = members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_counts = (
        build_activity_ledger(read_table)
        .select("user_id", utc_month("event_time").alias("activity_month"))
        .distinct()
        .join(members, "user_id")
        .where(F.col("activity_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(F.count("*").alias("active_customers"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month")
        .cast("int")
        .alias("months_since"),
        "cohort_size",
        "active_customers",
        safe_divide(F.col("active_customers"), F.col("cohort_size")).alias(
            "active_share"
        ),
    )


def dormant_customers(
    spark: SparkSession, data_dir: str, since: datetime = DORMANT_SINCE
) -> DataFrame:
    """List existing customers inactive since a cutoff, with their investments and active debt."""
    read_table = Extract(spark, data_dir).table
    cutoff = timestamp_literal(since)
    account_summary = (
        build_activity_ledger(read_table)
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_activity"),
            F.sum(amount_from("investments")).alias("invested"),
            F.sum(F.when(F.col("in_kpi"), amount_from("loans"))).alias("debt"),
        )
    )
    existing_customers = Staging(read_table).users.where(
        F.col("data_cadastro") < cutoff
    )
    return (
        existing_customers.join(account_summary, "user_id", "left")
        .where(F.isnull("last_activity") | (F.col("last_activity") < cutoff))
        .select(
            "user_id",
            "last_activity",
            to_money("invested").alias("total_investido"),
            to_money("debt").alias("total_divida_ativa"),
        )
    )
