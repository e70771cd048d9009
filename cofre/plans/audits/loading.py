"""Audits of the changes between two extracts and of those that incremental loads miss."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofre.functions.money import to_money, safe_divide
from cofre.functions.text import join_labels
from cofre.functions.times import DAY, MICROSECOND
from cofre.operators.changes import diff_snapshots, is_distinct_from
from cofre.operators.frames import union_all
from cofre.plans.ingestion.previews import is_in_incremental_batch, get_prior_watermark
from cofre.settings import BANK_TABLES, TableSpec
from cofre.sources.extract import Extract


def _table_name(spec: TableSpec) -> Column:
    return F.lit(spec.name).alias("table_name")


def _diff_extracts(extract: Extract, spec: TableSpec) -> DataFrame:
    before = extract.prior.table(spec.name)
    after = extract.table(spec.name)
    return diff_snapshots(before, after, spec.primary_key)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the inserts, updates and deletes between the two extracts of each source table."""
    extract = Extract(spark, data_dir)

    def describe_changes(spec: TableSpec) -> DataFrame:
        changes = _diff_extracts(extract, spec)
        columns = changes.schema["after"].dataType.names
        changed_cols = join_labels(
            {c: is_distinct_from(f"before.{c}", f"after.{c}") for c in columns}
        )
        return changes.select(
            _table_name(spec),
            spec.primary_key,
            "change_type",
            F.when(F.col("change_type") == "update", changed_cols).alias(
                "changed_columns"
            ),
        )

    return union_all(map(describe_changes, BANK_TABLES))


def missed_changes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows an incremental load leaves missing, stale or undeleted, with their amount gap.

    These are the snapshot changes with no new row in the incremental batch, so the audit does not
    need to run the load.
    """
    extract = Extract(spark, data_dir)

    def find_missed_changes(spec: TableSpec) -> DataFrame:
        changes = _diff_extracts(extract, spec).withColumn(
            "mark", get_prior_watermark(extract, spec)
        )
        event_time = F.col("after")[spec.timestamp_column]
        watermark = F.col("mark")
        problem = (
            F.when(F.col("change_type") == "delete", "deleted")
            .when(F.col("change_type") == "update", "stale")
            .when(event_time.isNull(), "undated")
            .when(event_time == watermark, "at_mark")
            .otherwise("late")
        )
        has_amount = "amount" in spec.required_columns
        amount_gap = (
            to_money("after.amount") - to_money("before.amount")
            if has_amount
            else F.lit(0)
        )
        return changes.where(
            F.isnull("after") | ~is_in_incremental_batch(event_time, watermark)
        ).select(
            _table_name(spec),
            spec.primary_key,
            problem.alias("problem"),
            to_money(amount_gap).alias("amount_gap"),
        )

    return union_all(map(find_missed_changes, BANK_TABLES))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving rows each day of lookback would recover, to help size the window."""
    extract = Extract(spark, data_dir)

    def find_late_rows(spec: TableSpec) -> DataFrame:
        delay = F.unix_micros(get_prior_watermark(extract, spec)) - F.unix_micros(
            spec.timestamp_column
        )
        delay_days = F.call_function("div", F.col("delay"), F.lit(DAY // MICROSECOND))
        return (
            extract.table(spec.name)
            .select(spec.primary_key, delay.alias("delay"))
            .where(F.col("delay") >= 0)
            .join(extract.prior.table(spec.name), spec.primary_key, "left_anti")
            .select(
                _table_name(spec), (delay_days + 1).cast("int").alias("lookback_days")
            )
        )

    late_counts = (
        union_all(map(find_late_rows, BANK_TABLES))
        .groupBy("table_name", "lookback_days")
        .agg(F.count("*").alias("late_rows"))
    )
    table_window = Window.partitionBy("table_name")
    recovered_rows = F.sum("late_rows").over(table_window.orderBy("lookback_days"))
    share = safe_divide(recovered_rows, F.sum("late_rows").over(table_window))
    return late_counts.withColumns(
        {"recovered_rows": recovered_rows, "recovered_share": share}
    )
