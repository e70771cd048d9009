"""Change feed monitors for daily data quality failures and volume anomalies."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.times import utc_date
from cofre.operators.frames import union_all
from cofre.operators.volume import compare_with_previous_run, fill_missing_days
from cofre.plans.marts.staging import Staging
from cofre.plans.quality.quarantine import loan_failure_conditions
from cofre.settings import CARD_FEED
from cofre.sources.extract import Extract
from cofre.streaming.ledger import MessageLedger, add_to_totals
from cofre.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from cofre.warehouse import MicroBatch, Table, Warehouse

logger = logging.getLogger(__name__)


def stream_quality_counters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run the loan tests on the change feed and count failing messages per test and day.

    ``deliveries`` includes redeliveries; all other columns count each message once.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    customers = Staging(extract.table).users
    counters = warehouse.table("meta.loan_feed_quality")
    ledger = MessageLedger(warehouse, "quality_counters")

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        messages = ledger.first_deliveries(batch_df)
        delivery_counts = batch_df.groupBy("feed_date").agg(
            F.count("*").alias("deliveries")
        )
        deltas = union_all(
            [delivery_counts, _count_failures(messages.rows, customers)]
        ).fillna(0)
        add_to_totals(counters, deltas, ["feed_date"], "deliveries", micro_batch)
        ledger.record(messages)

    feed = extract.stream("loan_feed", pace.files_per_batch).select(
        "feed_seq",
        "id",
        "user_id",
        "amount",
        "status",
        utc_date("changed_at").alias("feed_date"),
    )
    run_stream(warehouse, "quality_counters", feed, process_batch, pace)
    return counters.read()


def _count_failures(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Count failures per day and account, aggregating before the customer join to avoid skew."""
    failure_conditions = loan_failure_conditions()
    account_counts = messages.groupBy("feed_date", "user_id").agg(
        F.count("*").alias("messages"),
        F.count_if(F.isnull("id")).alias("null_ids"),
        F.count_if(failure_conditions["null_amount"]).alias("null_amounts"),
        F.count_if(failure_conditions["out_of_range"]).alias("out_of_range"),
        F.count_if(failure_conditions["not_positive"]).alias("not_positive"),
        F.count_if(failure_conditions["bad_status"]).alias("bad_statuses"),
    )
    is_unknown_user = F.isnotnull("user_id") & F.isnull("known")
    return (
        account_counts.join(
            customers.select("user_id", F.lit(True).alias("known")), "user_id", "left"
        )
        .withColumn(
            "unknown_users", F.when(is_unknown_user, F.col("messages")).otherwise(0)
        )
        .drop("user_id", "known")
    )


def stream_row_count_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    threshold_pct: float = CARD_FEED.rowcount_warning_pct,
) -> DataFrame:
    """Monitor the card feed's daily row counts for anomalies, excluding redeliveries.

    Each anomalous day logs one warning, as soon as data for a later day marks it complete. Alerted
    days are stored in ``meta.card_feed_alerts``. The result includes the incomplete latest day.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    volume, alerts = (
        warehouse.table(f"meta.card_feed_{name}") for name in ("volume", "alerts")
    )
    ledger = MessageLedger(warehouse, "row_count_alerts")

    def flag_volume_anomalies() -> DataFrame:
        daily_counts = fill_missing_days(volume.read(), "feed_date", "messages")
        return compare_with_previous_run(
            daily_counts, "feed_date", "messages", threshold_pct
        ).drop("table_name")

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        messages = ledger.first_deliveries(batch_df)
        deltas = messages.rows.select(
            F.lit(CARD_FEED.name).alias("table_name"),
            "feed_date",
            F.lit(1).cast("long").alias("messages"),
        )
        add_to_totals(
            volume, deltas, ["table_name", "feed_date"], "messages", micro_batch
        )
        ledger.record(messages)
        _alert_on_completed_days(flag_volume_anomalies(), alerts)

    feed = extract.stream(CARD_FEED.name, pace.files_per_batch)
    message_dates = feed.select("feed_seq", utc_date("changed_at").alias("feed_date"))
    run_stream(warehouse, "row_count_alerts", message_dates, process_batch, pace)
    return flag_volume_anomalies()


def _alert_on_completed_days(daily_counts: DataFrame, alerts: Table) -> None:
    is_complete = F.col("feed_date") < daily_counts.agg(F.max("feed_date")).scalar()
    anomalies = daily_counts.where(F.col("is_anomaly") & is_complete)[
        "feed_date", "messages", "last_count"
    ]
    if alerts.exists():
        anomalies = anomalies.join(alerts.read(), "feed_date", "left_anti")
    new_alerts = sorted(anomalies.collect())
    for alert in new_alerts:
        logger.warning("Unusual card feed volume on %s: %d messages after %d", *alert)
    alerts.append(
        alerts.stage_records([alert.asDict() for alert in new_alerts], anomalies.schema)
    )
