"""Publish staging models as views and marts as fully refreshed catalog tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.money import to_money, money_sum
from cofre.operators.frames import union_all
from cofre.plans.marts.models import (
    KPI_TOTALS,
    build_credit_facts,
    build_customer_dimension,
    customer_kpis,
)
from cofre.plans.marts.staging import Staging
from cofre.runtime import concurrently
from cofre.warehouse import Warehouse, catalog

MARTS: dict[str, Callable[[Staging], DataFrame]] = {
    "dim_clientes": lambda staging: build_customer_dimension(staging.users),
    "fact_credito": lambda staging: build_credit_facts(staging.loans, staging.users),
    "kpi_performance_geral": customer_kpis,
}

_AMOUNT_COLUMNS = {
    "valor_emprestimo",
    "valor_investido",
    "valor_transacao",
    *KPI_TOTALS,
}


def materialize(warehouse: Warehouse, staging: Staging, mart: str) -> DataFrame:
    """Rebuild ``mart.NAME``, register it in the catalog and return the stored table."""
    table = warehouse.table(f"mart.{mart}")
    table.replace(MARTS[mart](staging))
    warehouse.publish_in_catalog(table.name)
    return table.read()


def publish_models(warehouse: Warehouse, staging: Staging) -> dict[str, DataFrame]:
    """Register the staging models as temp views and rebuild the marts as ``bank_mart.NAME``."""
    models = staging.views()
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    with concurrently(warehouse.spark) as submit:
        futures = {
            mart: submit(materialize, warehouse, staging, mart) for mart in MARTS
        }
    return models | {mart: future.result() for mart, future in futures.items()}


def read_stored_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the staging views over the raw layer and all existing marts, keyed by name."""
    marts = {mart: warehouse.table(f"mart.{mart}") for mart in MARTS}
    existing_marts = {
        mart: table.read() for mart, table in marts.items() if table.exists()
    }
    return Staging(warehouse.read_raw).views() | existing_marts


def build_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish all seven models and return control totals computed from each published model."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    totals = []
    for model in publish_models(warehouse, Staging.of_extract(spark, data_dir)):
        name = warehouse.catalog_name(f"mart.{model}") if model in MARTS else model
        totals.append(
            _compute_control_totals(
                model, catalog.get_table_type(spark, name), spark.table(name)
            )
        )
    return union_all(totals)


def _compute_control_totals(model: str, table_type: str, df: DataFrame) -> DataFrame:
    amounts = [money_sum(column) for column in df.columns if column in _AMOUNT_COLUMNS]
    return df.agg(
        F.lit(model).alias("model"),
        F.lit(table_type).alias("kind"),
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        to_money(sum(amounts, F.lit(0))).alias("amount_total"),
    )


def dim_clientes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension table."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    return materialize(warehouse, Staging.of_extract(spark, data_dir), "dim_clientes")


def fact_credito(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the credit fact table: every loan with its customer's name and a default flag."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    return materialize(warehouse, Staging.of_extract(spark, data_dir), "fact_credito")


def kpi_performance_geral(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the KPI table: each customer's investments, active debt and card spend."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    return materialize(
        warehouse, Staging.of_extract(spark, data_dir), "kpi_performance_geral"
    )
