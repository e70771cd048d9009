"""Top-customer report and full customer export, as JSON records for the app."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.text import mask_name
from cofre.plans.marts.build import MARTS
from cofre.plans.marts.models import (
    build_customer_holdings,
    customer_segment,
    investment_totals,
    with_balance_and_segment,
    with_totals,
)
from cofre.plans.marts.staging import Staging
from cofre.warehouse import Warehouse

REPORT_SIZE = 5


def is_pii_allowed() -> bool:
    """Return whether unmasked names are allowed, i.e. ``ALLOW_PII`` is exactly ``true``."""
    return os.environ.get("ALLOW_PII") == "true"


def rank_top_customers(kpi: DataFrame, size: int = REPORT_SIZE) -> DataFrame:
    """Return the top customers by net balance, sorted and ranked in ``rank_no``.

    Ties are broken by the lower id. Each task keeps only its top N rows, avoiding a global sort.
    """
    sort_keys = [(-F.col("saldo_liquido")).alias("shortfall"), "user_id"]
    output_columns = ["nome_completo", "saldo_liquido", "segmento_cliente"]
    top_df = with_balance_and_segment(kpi).orderBy(*sort_keys).limit(size)
    ranking = top_df.agg(
        F.sort_array(F.collect_list(F.struct(*sort_keys, *output_columns))).alias(
            "ranking"
        )
    )
    return ranking.select(F.posexplode("ranking")).select(
        (F.col("pos") + 1).alias("rank_no"),
        *(f"col.{column}" for column in output_columns),
    )


def build_app_records(
    customers: DataFrame, *extra_columns: str, allow_pii: bool = False
) -> DataFrame:
    """Select the app's ``nome``, ``saldo`` and ``categoria`` fields, masking names by default."""
    name = F.col("nome_completo") if allow_pii else mask_name("nome_completo")
    return customers.select(
        *extra_columns,
        name.alias("nome"),
        F.col("saldo_liquido").alias("saldo"),
        F.col("segmento_cliente").alias("categoria"),
    )


def publish_report(
    warehouse: Warehouse,
    kpi: DataFrame | str,
    size: int = REPORT_SIZE,
    allow_pii: bool = False,
) -> DataFrame:
    """Write the top customers to ``export/customer_report`` in rank order, and return them.

    The report is stored nowhere else, so a masked run leaves no PII from an earlier unmasked run.

    Args:
        kpi: A KPI DataFrame, or a table name in the warehouse or the session catalog. Mart names
            may be unqualified.
    """
    if isinstance(kpi, str):
        matching_tables = {kpi, f"mart.{kpi}"}.intersection(warehouse.table_names())
        kpi = (
            warehouse.read_table(*matching_tables)
            if matching_tables
            else _read_catalog_table(warehouse, kpi)
        )
    report_df = build_app_records(
        rank_top_customers(kpi, size), "rank_no", allow_pii=allow_pii
    )
    arrow_table = (
        report_df.withColumn("line", json_record()).toArrow().sort_by("rank_no")
    )
    warehouse.export_lines("customer_report", arrow_table["line"].to_pylist())
    return warehouse.spark.createDataFrame(
        arrow_table.drop_columns("line"), report_df.schema
    )


def json_record() -> Column:
    """Serialize a row from `build_app_records` as a JSON line."""
    return F.to_json(
        F.struct("nome", "saldo", "categoria"), {"ignoreNullFields": "false"}
    )


def _read_catalog_table(warehouse: Warehouse, name: str) -> DataFrame:
    is_unqualified_mart = name in MARTS and not warehouse.spark.catalog.tableExists(
        name
    )
    return warehouse.spark.table(
        warehouse.catalog_name(f"mart.{name}") if is_unqualified_mart else name
    )


def customer_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    kpi_table: str | None = None,
    size: int = REPORT_SIZE,
) -> DataFrame:
    """Report the top customers by net balance as JSON, masking names by default.

    KPIs are read from ``kpi_table`` (warehouse or catalog) if given, or computed from the extract.
    """
    kpi = kpi_table or build_customer_holdings(Staging.of_extract(spark, data_dir))
    return publish_report(
        Warehouse.open(spark, warehouse_dir), kpi, size, is_pii_allowed()
    )


def export_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export every customer's masked name, balance and segment as JSON to ``export/customers``."""
    customers = with_balance_and_segment(
        build_customer_holdings(Staging.of_extract(spark, data_dir))
    )
    return Warehouse.open(spark, warehouse_dir).export(
        "customers", build_app_records(customers)
    )


def top_customers(
    spark: SparkSession, data_dir: str, size: int = REPORT_SIZE
) -> DataFrame:
    """List the top customers by net balance with unmasked names, for internal use."""
    return rank_top_customers(
        build_customer_holdings(Staging.of_extract(spark, data_dir)), size
    )


def mask_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask every customer's name, for consumers without PII access."""
    users = Staging.of_extract(spark, data_dir).users
    return users.select("user_id", mask_name("nome_completo").alias("nome"))


def masking_anonymity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure k-anonymity by counting the customers in each segment who share a masked name.

    A customer with a ``crowd_size`` of 1 can be re-identified: anyone who knows their name and
    segment can look up their balance in the export.
    """
    staging = Staging.of_extract(spark, data_dir)
    masked_users = staging.users.select(
        "user_id", mask_name("nome_completo").alias("nome")
    )
    anonymity_sets = (
        with_totals(masked_users, investment_totals(staging.investments))
        .groupBy(customer_segment().alias("segmento_cliente"), "nome")
        .agg(F.count("*").alias("crowd_size"))
    )
    return anonymity_sets.groupBy("segmento_cliente", "crowd_size").agg(
        F.count("*").alias("masked_names"), F.sum("crowd_size").alias("customers")
    )
