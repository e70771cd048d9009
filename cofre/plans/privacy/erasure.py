"""Erase customers deleted at the source, since merge loads do not propagate deletes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.money import to_money, money_sum
from cofre.operators.frames import union_all
from cofre.plans.ingestion.loads import seed_raw
from cofre.plans.marts.build import MARTS
from cofre.plans.marts.models import KPI_TOTALS
from cofre.plans.marts.staging import Staging
from cofre.runtime import concurrently
from cofre.settings import BANK_TABLES
from cofre.sources.extract import Extract
from cofre.warehouse import Batch, Table, Warehouse, key_bounds

logger = logging.getLogger(__name__)

# Rows are deleted from customer tables. Other tables keep their rows, with PII columns set to null.
CUSTOMER_TABLES = ("users", "dim_clientes", "kpi_performance_geral")
PERSONAL_COLUMNS = ("user_id", "nome_completo")

_REPORTED_TABLES = (
    *(f"raw.{spec.name}" for spec in BANK_TABLES),
    *(f"mart.{mart}" for mart in MARTS),
)
_LANDING_TABLES = tuple(f"landing.{spec.name}" for spec in BANK_TABLES)
_AMOUNT_COLUMNS = ("amount", "valor_emprestimo", *KPI_TOTALS)


def erase_missing_customers(
    warehouse: Warehouse, source_users: DataFrame
) -> dict[str, int]:
    """Erase raw customers that are no longer in the source from landing, raw and mart tables.

    Only files containing these customers are rewritten. ``raw.users`` is processed last so that a
    retry can still identify them. Superseded files from this run are deleted. Files from earlier
    runs only trigger a warning, so erasure is not complete until the retention job has run.
    History tables, quarantine tables and streaming state are not covered.

    Returns:
        The number of deleted or unlinked rows per table.
    """
    users = warehouse.table("raw.users")
    deleted_ids = (
        users.read()
        .join(source_users, "id", "left_anti")
        .selectExpr("id", "id AS user_id")
    )
    erased = users.stage(
        deleted_ids, key_bounds(deleted_ids, "id") | key_bounds(deleted_ids, "user_id")
    )
    tables = (
        warehouse.table(name)
        for name in (*_LANDING_TABLES, *_REPORTED_TABLES)
        if name != users.name
    )
    with concurrently(warehouse.spark) as submit:
        futures = {
            table.name: submit(_erase_from_table, table, erased)
            for table in tables
            if table.exists()
        }
    counts = {name: future.result() for name, future in futures.items()}
    counts[users.name] = _erase_from_table(users, erased)
    warehouse.keep_catalog_current(*counts)
    warehouse.discard_own_leftovers(*counts)
    if stale_path_count := sum(
        not path.endswith(".json") for path in warehouse.unused_paths()
    ):
        logger.warning(
            "%d unused paths of earlier runs may still hold erased customers",
            stale_path_count,
        )
    return counts


def _erase_from_table(table: Table, erased: Batch) -> int:
    if not erased.row_count:
        return 0
    key = _get_customer_id_column(table.name)
    matched_df = table.read_matching(erased.rows.select(key))
    null_columns = {
        c: F.lit(None).cast(dtype)
        for c, dtype in matched_df.dtypes
        if c in PERSONAL_COLUMNS
    }
    retained_df = (
        matched_df.limit(0)
        if _is_customer_table(table.name)
        else matched_df.withColumns(null_columns)
    )
    change = table.prepare_upsert(retained_df, [key], removing=erased)
    change.publish()
    return change.removed_rows


def _is_customer_table(table: str) -> bool:
    return table.partition(".")[2] in CUSTOMER_TABLES


def _get_customer_id_column(table: str) -> str:
    return "id" if table.endswith(".users") else "user_id"


def erase_deleted_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Erase customers missing from the extract while retaining their financial records.

    Missing tables are first seeded from the prior extract. The result contains each table's
    deleted and unlinked row counts and its control totals after erasure.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    seed_raw(warehouse, extract.prior.table, BANK_TABLES)
    staging = Staging(warehouse.read_raw)
    existing_tables = warehouse.table_names()
    missing_marts = (mart for mart in MARTS if f"mart.{mart}" not in existing_tables)
    warehouse.replace_together(
        {f"mart.{mart}": MARTS[mart](staging) for mart in missing_marts}
    )
    counts = erase_missing_customers(warehouse, extract.table("users"))

    def summarize_table(name: str) -> DataFrame:
        df = warehouse.read_table(name)
        is_customer_table = _is_customer_table(name)
        amounts = (
            money_sum(column) for column in df.columns if column in _AMOUNT_COLUMNS
        )
        return df.agg(
            F.lit(name.partition(".")[2]).alias("table_name"),
            F.lit(counts[name] if is_customer_table else 0)
            .cast("long")
            .alias("deleted"),
            F.lit(0 if is_customer_table else counts[name])
            .cast("long")
            .alias("unlinked"),
            F.count("*").alias("row_count"),
            F.count_distinct(_get_customer_id_column(name)).alias("user_count"),
            to_money(sum(amounts, F.lit(0))).alias("amount_total"),
        )

    return union_all(map(summarize_table, _REPORTED_TABLES))
