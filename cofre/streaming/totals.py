"""Running activity totals computed with stateful streaming aggregations.

Each micro-batch emits the cumulative totals for its updated keys, so replaying the upsert after a
restart is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.money import money_sum
from cofre.functions.times import utc_date
from cofre.plans.marts.activity import KPI_BY_TABLE, build_activity_ledger, amount_from
from cofre.plans.marts.models import with_balance_and_segment, with_totals
from cofre.plans.marts.staging import Staging, rename_to_staging_columns
from cofre.sources.extract import Extract
from cofre.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from cofre.warehouse import MicroBatch, Warehouse


def stream_kpi_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's KPI totals, net balance and segment as activity streams in."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    customers = Staging(extract.table).users.select("user_id")
    totals = (
        build_activity_ledger(
            lambda table_name: extract.stream(table_name, pace.files_per_batch)
        )
        .where(F.col("in_kpi") & F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            *(
                money_sum(amount_from(table_name)).alias(kpi_col)
                for table_name, kpi_col in KPI_BY_TABLE.items()
            )
        )
    )
    table = warehouse.table("mart.kpi_live")

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        # Materialize the batch to commit all of its state and allow a broadcast join if it is small.
        batch_df = table.stage(batch_df).rows
        if table.exists():
            table.upsert(
                with_balance_and_segment(customers.join(batch_df, "user_id")),
                ["user_id"],
            )
        else:
            table.replace(with_balance_and_segment(with_totals(customers, batch_df)))

    run_stream(warehouse, "kpi_totals", totals, process_batch, pace)
    return table.read()


def stream_daily_card_spend(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain card spend per day and category, counting late transactions on their event date."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    table = warehouse.table("mart.daily_card_spend")
    daily_spend = (
        rename_to_staging_columns(
            "card_transactions",
            extract.stream("card_transactions", pace.files_per_batch),
        )
        .where(F.isnotnull("data_transacao"))
        .groupBy(utc_date("data_transacao").alias("spend_date"), "categoria")
        .agg(
            F.count("*").alias("transactions"),
            money_sum("valor_transacao").alias("gastos"),
            F.max("valor_transacao").alias("largest_amount"),
        )
    )

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        table.upsert(batch_df, ["spend_date", "categoria"])

    run_stream(warehouse, "daily_card_spend", daily_spend, process_batch, pace)
    return table.read()
