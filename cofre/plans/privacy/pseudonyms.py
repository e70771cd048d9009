"""Build a pseudonymized copy of the source tables that preserves joins and totals."""

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.money import to_money, money_sum
from cofre.functions.text import mask_name
from cofre.operators.frames import union_all
from cofre.plans.marts.activity import build_activity_ledger
from cofre.settings import ACTIVITY_TABLES
from cofre.sources.extract import Extract, Source
from cofre.warehouse import Warehouse

_COUNT_COLUMNS = {
    "loans": "loan_count",
    "investments": "investment_count",
    "card_transactions": "card_count",
}


def pseudonym(id_column: str, secret: str) -> Column:
    """Return the ID's hex HMAC-SHA-256 (RFC 2104), keyed by the secret's digest, preserving nulls.

    The padded key appears in the query plan, so treat the application's event log as secret too.
    """
    key = sha256(secret.encode()).digest().ljust(sha256().block_size, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    message = F.col(id_column).cast("string").cast("binary")
    return F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )


def write_pseudonymized_tables(
    warehouse: Warehouse, source: Source, secret: str
) -> None:
    """Overwrite the four ``shared`` tables together: pseudonymize IDs, mask names, drop emails."""
    if not secret:
        raise ValueError(
            "A pseudonymized copy needs a secret; pass one or set PSEUDONYM_SECRET"
        )
    masked_columns = {"id": pseudonym("id", secret), "name": mask_name("name")}
    tables = {"shared.users": source("users").withColumns(masked_columns).drop("email")}
    for spec in ACTIVITY_TABLES:
        df = source(spec.name).withColumn("user_id", pseudonym("user_id", secret))
        tables[f"shared.{spec.name}"] = df
    warehouse.replace_together(tables)


def pseudonymized_copy(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write a pseudonymized copy and return a per-customer reconciliation report.

    The secret is required and defaults to ``PSEUDONYM_SECRET``. The report maps each ID to its
    pseudonym and its totals in the copy. It is intended only for the caller and is not persisted.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    secret = secret or os.environ.get("PSEUDONYM_SECRET", "")
    write_pseudonymized_tables(warehouse, extract.table, secret)

    def union_customer_records(source: Source) -> DataFrame:
        users = source("users").select(F.col("id").alias("user_id"), "name")
        return union_all([build_activity_ledger(source), users]).where(
            F.isnotnull("user_id")
        )

    counts = (
        F.count_if(F.col("table_name") == t).alias(name)
        for t, name in _COUNT_COLUMNS.items()
    )
    # Sort and shuffle on the binary digest, which is half the size of the hex string.
    shared_totals = (
        union_customer_records(lambda table: warehouse.read_table(f"shared.{table}"))
        .groupBy(F.unhex("user_id").alias("digest"))
        .agg(
            F.max("name").alias("nome"),
            *counts,
            money_sum("amount").alias("amount_total"),
        )
    )
    source_ids = union_customer_records(extract.table).select("user_id").distinct()
    id_mapping = source_ids.withColumn("digest", F.unhex(pseudonym("user_id", secret)))
    return id_mapping.join(shared_totals, "digest", "left").select(
        "user_id",
        F.lower(F.hex("digest")).alias("pseudonym"),
        "nome",
        *(F.zeroifnull(name).alias(name) for name in _COUNT_COLUMNS.values()),
        to_money("amount_total").alias("amount_total"),
    )
