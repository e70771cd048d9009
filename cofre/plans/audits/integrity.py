"""Referential integrity audits of customer activity, and source-to-mart reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.money import money_sum
from cofre.functions.times import utc_date
from cofre.operators.frames import aggregate_to_rows
from cofre.operators.skew import join_skew_aware
from cofre.plans.marts.activity import KPI_BY_TABLE, build_activity_ledger
from cofre.plans.marts.models import KPI_TOTALS, customer_kpis
from cofre.plans.marts.staging import Staging
from cofre.sources.extract import Extract, Source


def orphan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity that belongs to no known customer or is dated before the customer's signup."""
    source = Extract(spark, data_dir).table
    signups_df = Staging(source).users.select(
        "user_id",
        utc_date("data_cadastro").alias("signup_date"),
        F.lit(True).alias("known"),
    )
    reason = (
        F.when(F.isnull("user_id"), "null_user")
        .when(F.isnull("known"), "unknown_user")
        .when(utc_date("event_time") < F.col("signup_date"), "before_signup")
    )
    return (
        join_skew_aware(
            build_activity_ledger(source), signups_df, ["user_id"], spread_by="id"
        )
        .select("table_name", "id", "user_id", "amount", reason.alias("reason"))
        .where(F.isnotnull("reason"))
    )


def reconcile_kpis(kpi_df: DataFrame, source: Source) -> DataFrame:
    """Return the source total, mart total and excluded amounts for each KPI.

    The KPI table is aggregated independently, so stale or incorrect data shows as a discrepancy.
    """
    account_totals_df = (
        build_activity_ledger(source)
        .where("in_kpi")
        .groupBy("user_id", "table_name")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("row_count"))
        .join(
            Staging(source).users.select("user_id", F.lit(True).alias("known")),
            "user_id",
            "left",
        )
    )
    has_user = F.isnotnull("user_id")
    is_dropped = F.isnull("known")

    def build_breakdown(table: str, measure: str):
        def value_for_table(column: str, condition=True):
            return F.when((F.col("table_name") == table) & condition, F.col(column))

        return {
            "measure": F.lit(measure),
            "source_total": money_sum(value_for_table("amount")),
            "null_user_total": money_sum(value_for_table("amount", ~has_user)),
            "unknown_user_total": money_sum(
                value_for_table("amount", has_user & is_dropped)
            ),
            "dropped_rows": F.zeroifnull(
                F.sum(value_for_table("row_count", is_dropped))
            ),
        }

    source_totals_df = aggregate_to_rows(
        account_totals_df, [build_breakdown(*pair) for pair in KPI_BY_TABLE.items()]
    )
    mart_totals_df = aggregate_to_rows(
        kpi_df,
        [
            {"measure": F.lit(total), "mart_total": money_sum(total)}
            for total in KPI_TOTALS
        ],
    )
    return source_totals_df.join(mart_totals_df, "measure").select(
        "measure",
        "source_total",
        "mart_total",
        "null_user_total",
        "unknown_user_total",
        "dropped_rows",
    )


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the KPI table's totals with the raw tables and report the excluded amounts."""
    source = Extract(spark, data_dir).table
    return reconcile_kpis(customer_kpis(Staging(source)), source)
