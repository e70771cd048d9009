"""Streaming upserts from CDC feeds, where each message holds the new state of a row."""

import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.money import to_money
from cofre.operators.frames import union_all
from cofre.operators.timestamps import coerce_timestamps
from cofre.plans.ingestion.load_log import LOAD_LOG, LogEntry, append_metrics
from cofre.plans.ingestion.loads import seed_raw
from cofre.plans.marts.models import build_credit_facts, is_active
from cofre.plans.marts.staging import Staging, rename_to_staging_columns
from cofre.runtime import concurrently
from cofre.settings import CARD_FEED, CARD_TRANSACTIONS
from cofre.sources.extract import Extract
from cofre.streaming.ledger import MessageLedger, add_to_totals, sum_by_key
from cofre.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from cofre.warehouse import MicroBatch, Warehouse


def stream_card_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the card feed into the raw card table and return the table.

    The table is seeded from the extract. Messages with a null id are deduplicated and written to
    ``quarantine.card_feed``. Each micro-batch logs its upserted row count under the feed's name.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    feed = extract.stream(CARD_FEED.name, pace.files_per_batch)
    seed_raw(warehouse, extract.table, [CARD_TRANSACTIONS])
    raw_table = warehouse.table(f"raw.{CARD_TRANSACTIONS.name}")
    quarantine_table = warehouse.table(f"quarantine.{CARD_FEED.name}")
    log_table = warehouse.table(LOAD_LOG)
    ledger = MessageLedger(warehouse, "card_ingest")

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        started_at = time.monotonic()
        latest_changes = ledger.newest_states(
            coerce_timestamps(batch_df, CARD_FEED.date_columns)
        )
        extracted_at = time.monotonic()
        with concurrently(spark) as submit:
            submit(raw_table.upsert, latest_changes, ["id"])
            quarantine_table.upsert(
                batch_df.where(F.isnull("id")).distinct(), ["feed_seq"]
            )
        durations = extracted_at - started_at, time.monotonic() - started_at
        entry = LogEntry(
            CARD_FEED.name, latest_changes.row_count, *durations, datetime.now(UTC)
        )
        append_metrics(log_table, entry, micro_batch)
        ledger.record(latest_changes)

    run_stream(warehouse, "card_ingest", feed, process_batch, pace)
    return raw_table.read()


def stream_fact_credito(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the loan feed into the credit fact table and return the table."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    staging = Staging(extract.table)
    fact_table = warehouse.table("mart.fact_credito")
    feed = extract.stream("loan_feed", pace.files_per_batch)
    if not fact_table.exists():
        fact_table.replace(build_credit_facts(staging.loans, staging.users))
    ledger = MessageLedger(warehouse, "fact_credito")

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        latest_changes = ledger.newest_states(batch_df)
        loans = rename_to_staging_columns("loans", latest_changes.rows)
        # Pre-filter with a semi join so that a small batch does not shuffle the whole users table.
        borrowers = staging.users.join(
            loans.select("user_id").distinct(), "user_id", "left_semi"
        )
        fact_table.upsert(build_credit_facts(loans, borrowers), ["loan_id"])
        ledger.record(latest_changes)

    run_stream(warehouse, "fact_credito", feed, process_batch, pace)
    warehouse.keep_catalog_current(fact_table.name)
    return fact_table.read()


def stream_active_debt(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each borrower's active debt from the loan feed, and return it.

    A state table of active loans holds each loan's previous contribution. A change retracts that
    contribution and adds the new one, which handles repayments, defaults and ownership changes.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    state_table = warehouse.table("state.active_loans")
    debt_table = warehouse.table("mart.active_debt")
    feed = extract.stream("loan_feed", pace.files_per_batch)
    if not debt_table.exists():
        state_table.replace(_select_active_loans(extract.table("loans")))
        debt_table.replace(
            sum_by_key(_build_debt_increments(state_table.read(), +1), ["user_id"])
        )
    ledger = MessageLedger(warehouse, "active_debt")

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        latest_changes = ledger.newest_states(batch_df)
        before = state_table.read_matching(latest_changes.rows.select("id"))
        after = _select_active_loans(latest_changes.rows)
        increments = union_all(
            [_build_debt_increments(before, -1), _build_debt_increments(after, +1)]
        )
        # Update the totals first, because they depend on the state from before this micro-batch.
        add_to_totals(debt_table, increments, ["user_id"], "active_loans", micro_batch)
        state_table.upsert(after, ["id"], removing=latest_changes)
        ledger.record(latest_changes)

    changes = feed.select("feed_seq", "id", "user_id", "amount", "status")
    run_stream(warehouse, "active_debt", changes, process_batch, pace)
    return debt_table.read()


def _select_active_loans(loans: DataFrame) -> DataFrame:
    return loans.where(is_active() & F.isnotnull("user_id")).select(
        "id", "user_id", "amount"
    )


def _build_debt_increments(active_loans: DataFrame, sign: int) -> DataFrame:
    return active_loans.select(
        "user_id",
        F.lit(sign).cast("long").alias("active_loans"),
        to_money(F.col("amount") * sign).alias("total_divida"),
    )
