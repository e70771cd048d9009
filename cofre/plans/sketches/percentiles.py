"""Approximate amount and balance percentiles, using mergeable sketches to avoid a sort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.plans.marts.activity import build_activity_ledger
from cofre.plans.marts.models import build_customer_holdings, with_balance_and_segment
from cofre.plans.marts.staging import Staging
from cofre.sources.extract import Extract

# Each estimate is a value from its group, with a relative rank error of at most 1 / ACCURACY.
ACCURACY = 4000

AMOUNT_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per loan status, investment type and card category."""
    estimates = F.approx_percentile(
        "amount", list(AMOUNT_PERCENTILES.values()), ACCURACY
    )
    summary = (
        build_activity_ledger(Extract(spark, data_dir).table)
        .where(F.isnotnull("amount"))
        .groupBy("table_name", "label")
        .agg(
            F.count("*").alias("row_count"),
            F.min("amount").alias("min_amount"),
            estimates.alias("estimates"),
            F.max("amount").alias("max_amount"),
        )
    )
    percentile_columns = [
        F.col("estimates")[i].alias(name) for i, name in enumerate(AMOUNT_PERCENTILES)
    ]
    return summary.select(
        "table_name",
        "label",
        "row_count",
        "min_amount",
        *percentile_columns,
        "max_amount"
    )


def approx_balance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate net balance percentiles 1 to 99, per segment and across all customers."""
    customers = with_balance_and_segment(
        build_customer_holdings(Staging.of_extract(spark, data_dir))
    )
    probabilities = [percentile / 100 for percentile in range(1, 100)]
    summary = customers.rollup("segmento_cliente").agg(
        F.count("*").alias("customers"),
        F.approx_percentile("saldo_liquido", probabilities, ACCURACY).alias(
            "estimates"
        ),
    )
    return summary.select(
        "segmento_cliente", "customers", F.posexplode("estimates")
    ).select(
        F.coalesce("segmento_cliente", F.lit("all")).alias("segmento_cliente"),
        (F.col("pos") + 1).alias("percentile_no"),
        "customers",
        F.col("col").alias("saldo_liquido"),
    )
