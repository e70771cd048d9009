"""Marts that track change over time: incremental KPIs, SCD Type 2 and monthly snapshots."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofre.functions.money import to_money, money_sum
from cofre.functions.times import timestamp_literal, utc_date
from cofre.operators.changes import diff_snapshots, is_distinct_from
from cofre.operators.frames import union_all
from cofre.plans.marts.activity import build_activity_ledger, amount_from
from cofre.plans.marts.models import customer_kpis, customer_segment
from cofre.plans.marts.staging import Staging
from cofre.sources.extract import Extract, Source
from cofre.warehouse import Table, Warehouse

PRIOR_EXTRACT_TIME = datetime(2024, 12, 1, 5, tzinfo=UTC)
EXTRACT_TIME = datetime(2025, 1, 1, tzinfo=UTC)

_TRACKED_COLUMNS = ("nome_completo", "email", "data_cadastro")
_MONTHLY_TOTALS = {
    "total_investido": "investments",
    "total_emprestado": "loans",
    "gastos_totais_cartao": "card_transactions",
}


def compute_kpi_changes(stored_kpis: DataFrame, staging: Staging) -> DataFrame:
    """Return the KPI rows to insert, update or delete; deletes carry the previous values.

    Full extracts have no change markers. Diffing per-customer totals detects changes in one
    pre-aggregated scan, whereas a row-level diff would shuffle both extracts.
    """
    changes = diff_snapshots(stored_kpis, customer_kpis(staging), "user_id")
    changes_with_values = changes.withColumn("values", F.coalesce("after", "before"))
    return changes_with_values.select("user_id", "change_type", "values.*")


def apply_kpi_changes(table: Table, changes: DataFrame) -> DataFrame:
    """Merge only the changed customers into the KPI table. The operation is idempotent."""
    batch = table.stage(changes)
    table.upsert(
        batch.rows.where(F.col("change_type") != "delete"), ["user_id"], removing=batch
    )
    return batch.rows


def refresh_kpi_incrementally(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the KPI table and return the applied changes.

    If the table does not exist, it is first seeded from the prior extract.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    table = warehouse.table("mart.kpi_performance_geral")
    if not table.exists():
        table.replace(customer_kpis(Staging(extract.prior.table)))
    changes = apply_kpi_changes(
        table, compute_kpi_changes(table.read(), Staging(extract.table))
    )
    warehouse.keep_catalog_current(table.name)
    return changes


def merge_customer_versions(
    history: Table, users: DataFrame, extracted_at: datetime
) -> None:
    """Merge an extract of staged customers into an SCD Type 2 dimension, writing only changes.

    Changed and deleted customers have their current version closed; changed and new ones get a
    new version. Extracts must be merged in chronological order.
    """
    before = F.col("before")
    after = F.col("after")
    effective_at = timestamp_literal(extracted_at)
    attributes = F.struct(*_TRACKED_COLUMNS)
    incoming_df = users.select("user_id", attributes.alias("after"))
    new_version = _build_version_struct(
        after, valid_from=effective_at, valid_to=timestamp_literal(None)
    )
    if not history.exists():
        history.replace(incoming_df.select(F.inline(F.array(new_version))))
        return

    closed_version = _build_version_struct(
        before, valid_from=F.col("valid_from"), valid_to=effective_at
    )
    versions = F.array(
        F.when(before.isNotNull(), closed_version),
        F.when(after.isNotNull(), new_version),
    )
    changed_df = (
        history.read()
        .where("is_current")
        .select("user_id", "valid_from", attributes.alias("before"))
        .join(incoming_df, "user_id", "full")
        .where(is_distinct_from(before, after))
    )
    history.upsert(
        changed_df.select(F.inline(F.array_compact(versions))),
        ["user_id", "valid_from"],
    )


def _build_version_struct(
    attributes: Column, valid_from: Column, valid_to: Column
) -> Column:
    return F.struct(
        "user_id",
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *(attributes[column].alias(column) for column in _TRACKED_COLUMNS),
    )


def dim_clientes_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    extracted_at: datetime = EXTRACT_TIME,
    prior_extracted_at: datetime = PRIOR_EXTRACT_TIME,
) -> DataFrame:
    """Update the SCD Type 2 customer dimension, preserving previous names and emails.

    If the table does not exist, it is first seeded from the prior extract.
    """
    extract = Extract(spark, data_dir)
    history = Warehouse.open(spark, warehouse_dir).table("mart.dim_clientes_history")
    if not history.exists():
        merge_customer_versions(
            history, Staging(extract.prior.table).users, prior_extracted_at
        )
    merge_customer_versions(history, Staging(extract.table).users, extracted_at)
    return history.read()


def compute_month_end_totals(source: Source, year: int) -> DataFrame:
    """Compute each customer's cumulative totals and segment per month of ``year``, from signup.

    Activity from earlier years is rolled into January, so even a hot key sends at most twelve
    aggregated rows to the window. Inactive months are forward-filled afterwards and never shuffled.
    """

    def to_month_index(timestamp_column: str) -> Column:
        day = utc_date(timestamp_column)
        return F.greatest((F.year(day) - year) * 12 + F.month(day), F.lit(1))

    year_end = timestamp_literal(datetime(year + 1, 1, 1, tzinfo=UTC))
    monthly_totals = (
        build_activity_ledger(source)
        .where(F.col("user_id").isNotNull() & (F.col("event_time") < year_end))
        .groupBy("user_id", to_month_index("event_time").alias("month"))
        .agg(
            *(
                money_sum(amount_from(t)).alias(total)
                for total, t in _MONTHLY_TOTALS.items()
            )
        )
    )
    signups = Staging(source).users.select(
        "user_id",
        to_month_index("data_cadastro").alias("month"),
        F.lit(True).alias("signed_up"),
    )
    user_window = Window.partitionBy("user_id").orderBy("month")
    running_totals = (
        union_all([monthly_totals, signups.where(F.col("month") <= 12)])
        .withColumns(
            {
                total: to_money(F.sum(total).over(user_window))
                for total in _MONTHLY_TOTALS
            }
        )
        .withColumn("signed_up", F.max("signed_up").over(user_window))
        .withColumn("holds_until", F.lead("month", default=13).over(user_window) - 1)
    )
    return (
        running_totals.where(
            F.col("signed_up") & (F.col("holds_until") >= F.col("month"))
        )
        .withColumn("month", F.explode(F.sequence("month", "holds_until")))
        .select(
            "user_id",
            F.make_date(F.lit(year), "month", F.lit(1)).alias("month_start"),
            *_MONTHLY_TOTALS,
            customer_segment().alias("segmento_cliente"),
        )
    )


def kpi_monthly_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int = 2024,
) -> DataFrame:
    """Backfill a year's month-end snapshots of each customer's totals and segment.

    Each year has its own table, which is overwritten on rerun. Loans are included regardless of
    status because historical statuses are not available.
    """
    table = Warehouse.open(spark, warehouse_dir).table(f"mart.kpi_monthly_{year}")
    table.replace(compute_month_end_totals(Extract(spark, data_dir).table, year))
    return table.read()
