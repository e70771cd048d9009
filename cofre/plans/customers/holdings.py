"""Customer KPI breakdowns: statements and investment allocation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofre.functions.money import to_money, money_sum, safe_divide
from cofre.operators.frames import union_all
from cofre.operators.ordered import OrderedGroups, RunningMax, RunningSum
from cofre.plans.marts.activity import build_activity_ledger, amount_from
from cofre.plans.marts.staging import Staging
from cofre.sources.extract import Extract


def customer_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line items behind each customer's KPIs, with a running net balance and card spend.

    Each known customer gets a sentinel row that sorts before all their lines. This identifies
    unknown accounts within the same shuffle and avoids a join.
    """
    read_table = Extract(spark, data_dir).table
    lines = (
        build_activity_ledger(read_table)
        .where("in_kpi")
        .where(F.isnotnull("user_id"))
        .drop("in_kpi", "label")
    )
    sentinels = Staging(read_table).users.select("user_id", F.lit(True).alias("opens"))
    statements = OrderedGroups.of(
        union_all([lines, sentinels]), ["user_id"], ["event_time", "table_name", "id"]
    ).measure(
        known=RunningMax("opens"),
        line_no=RunningSum(F.isnull("opens").cast("int")),
        balance=RunningSum(
            F.coalesce(amount_from("investments"), -amount_from("loans"))
        ),
        spend=RunningSum(amount_from("card_transactions")),
    )
    return (
        statements.rows()
        .where(F.col("known") & F.isnull("opens"))
        .select(
            "table_name",
            "id",
            "user_id",
            "line_no",
            "event_time",
            "amount",
            to_money("balance").alias("saldo_liquido"),
            to_money("spend").alias("gastos_cartao"),
        )
    )


def investment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each customer's invested total down by product type."""
    staging = Staging.of_extract(spark, data_dir)
    totals_by_type = (
        staging.investments.groupBy("user_id", "tipo_investimento")
        .agg(
            F.count("*").alias("positions"),
            money_sum("valor_investido").alias("valor_investido"),
        )
        .join(staging.users, "user_id", "left_semi")
    )
    customer_total = to_money(
        F.sum("valor_investido").over(Window.partitionBy("user_id"))
    )
    share = safe_divide(F.col("valor_investido"), F.col("total_investido"))
    return totals_by_type.withColumn("total_investido", customer_total).withColumn(
        "allocation_share", F.when(F.col("total_investido") > 0, share)
    )
