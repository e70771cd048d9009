"""Summary, migration and ranking reports for the two customer segments."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.money import money_sum
from cofre.operators.changes import join_snapshots
from cofre.operators.ordered import GroupSum, OrderedGroups, RunningSum
from cofre.operators.quantiles import exact_quantiles
from cofre.plans.marts.models import (
    HIGH_INCOME,
    KPI_TOTALS,
    build_customer_holdings,
    customer_kpis,
    build_customer_segments,
    with_balance_and_segment,
)
from cofre.plans.marts.staging import Staging
from cofre.runtime import stash
from cofre.sources.extract import Extract


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each segment's customer count, KPI totals and exact median net balance."""
    kpi = customer_kpis(Staging.of_extract(spark, data_dir))
    customers = stash(with_balance_and_segment(kpi).drop("user_id", "nome_completo"))
    totals = customers.groupBy("segmento_cliente").agg(
        F.count("*").alias("customers"),
        *(money_sum(column).alias(column) for column in KPI_TOTALS),
        F.count_if(F.col("saldo_liquido") < 0).alias("negative_customers"),
    )
    medians = exact_quantiles(
        customers, ["segmento_cliente"], "saldo_liquido", median_saldo=Fraction(1, 2)
    )
    return totals.join(medians, "segmento_cliente")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who joined, left, stayed in or changed a segment between the extracts."""
    extract = Extract(spark, data_dir)
    before = build_customer_segments(Staging(extract.prior.table))
    after = build_customer_segments(Staging(extract.table))
    sides = ("before", "after")
    segments = [
        F.coalesce(f"{side}.segmento_cliente", F.lit("absent")).alias(f"segment_{side}")
        for side in sides
    ]
    invested = [
        money_sum(f"{side}.total_investido").alias(f"invested_{side}") for side in sides
    ]
    transitions = join_snapshots(before, after, "user_id").groupBy(*segments)
    return transitions.agg(F.count("*").alias("customers"), *invested)


def net_balance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by net balance, overall and within their segment, breaking ties by lower id.

    One sort gives both ranks: the retail rank is the overall rank minus the running count of
    high-income customers.
    """
    customers = with_balance_and_segment(
        build_customer_holdings(Staging.of_extract(spark, data_dir))
    )
    balances = stash(customers.select("user_id", "saldo_liquido", "segmento_cliente"))
    with_sort_key = balances.withColumn("shortfall", -F.col("saldo_liquido"))
    is_high_income = F.col("segmento_cliente") == HIGH_INCOME
    ranked = OrderedGroups.of(with_sort_key, [], ["shortfall", "user_id"]).measure(
        overall_rank=RunningSum(F.lit(1)),
        high_income_so_far=RunningSum(is_high_income.cast("int")),
        customers=GroupSum(F.lit(1)),
    )
    rank = F.col("overall_rank")
    high_income_count = F.col("high_income_so_far")
    decile = F.call_function("div", (rank - 1) * 10, F.col("customers")) + 1
    return ranked.rows().select(
        *balances.columns,
        rank,
        F.when(is_high_income, high_income_count)
        .otherwise(rank - high_income_count)
        .alias("segment_rank"),
        decile.cast("int").alias("decile"),
    )
