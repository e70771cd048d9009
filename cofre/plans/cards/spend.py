"""Card spend by month, category, customer and rolling window."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofre.functions.money import to_money, money_sum
from cofre.functions.times import utc_month
from cofre.operators.trailing import with_trailing_sums
from cofre.plans.marts.staging import Staging


def monthly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card spend, refunds, customer count and prior-month spend per month and category."""
    cards = Staging.of_extract(spark, data_dir).cards
    amount = F.col("valor_transacao")
    monthly_spend = (
        cards.where(F.isnotnull("data_transacao"))
        .groupBy(utc_month("data_transacao").alias("month_start"), "categoria")
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("user_id").alias("customers"),
            money_sum(amount).alias("gastos"),
            money_sum(F.when(amount < 0, amount)).alias("refunds"),
        )
    )
    category_window = Window.partitionBy("categoria").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(category_window) == F.add_months(
        "month_start", -1
    )
    previous_spend = F.when(is_consecutive, F.lag("gastos").over(category_window))
    return monthly_spend.withColumn("previous_gastos", previous_spend)


def top_spenders_by_category(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Find the customers with the highest card spend in each category and month.

    Spark applies a window group limit in each task before the ranking shuffle, so a large
    category does not end up in a single task.
    """
    staging = Staging.of_extract(spark, data_dir)
    spend = (
        staging.cards.dropna(subset=["valor_transacao", "categoria", "data_transacao"])
        .groupBy(
            utc_month("data_transacao").alias("month_start"), "categoria", "user_id"
        )
        .agg(
            money_sum("valor_transacao").alias("gastos"),
            F.count("*").alias("transactions"),
        )
        .join(staging.users.select("user_id"), "user_id")
    )
    rank_window = Window.partitionBy("month_start", "categoria").orderBy(
        F.desc("gastos"), "user_id"
    )
    return (
        spend.withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top_n)
        .select(
            "month_start", "categoria", "rank_no", "user_id", "gastos", "transactions"
        )
    )


def rolling_card_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's rolling 30-day transaction count and spend at each card transaction."""
    cards = Staging.of_extract(spark, data_dir).cards
    rolling_totals = with_trailing_sums(
        cards.dropna(subset=["user_id", "data_transacao"]).drop("categoria"),
        ["user_id"],
        "data_transacao",
        timedelta(days=30),
        count_30d=F.lit(1),
        spend_30d=F.col("valor_transacao"),
    )
    return rolling_totals.select(
        "transaction_id",
        "user_id",
        "count_30d",
        to_money("spend_30d").alias("spend_30d"),
    )
