"""Detect bursts of card payments by sessionizing each account's transactions.

Sessions are stored per account and day, partitioned by date. A micro-batch therefore reads and
rewrites only the partitions that its payments fall in, however late those payments arrive.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofre.functions.money import money_sum
from cofre.functions.times import shift_timestamp, time_bucket, utc_date
from cofre.operators.frames import union_all
from cofre.plans.marts.staging import rename_to_staging_columns
from cofre.runtime import ScratchSpace
from cofre.sources.extract import Extract
from cofre.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from cofre.warehouse import MicroBatch, Table, Warehouse

SESSION_GAP = timedelta(minutes=10)
BURST_SIZE = 5

_ACCOUNT_DAY_KEYS = ["user_id", "day"]


def aggregate_payment_spans(cards: DataFrame) -> DataFrame:
    """Pre-aggregate payments by account and `SESSION_GAP` bucket, so each span is in one session.

    This bounds the number of spans per account and ``day``, regardless of payment volume.
    """
    event_time = F.col("data_transacao")
    bucket = time_bucket(event_time, SESSION_GAP).alias("slot")
    spans = cards.groupBy("user_id", utc_date(event_time).alias("day"), bucket).agg(
        F.min(event_time).alias("first_at"),
        F.max(event_time).alias("last_at"),
        F.count("*").alias("transactions"),
        money_sum("valor_transacao").alias("gastos"),
    )
    return spans.drop("slot")


def merge_spans_into_sessions(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's spans into sessions when they overlap or are at most `SESSION_GAP` apart."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_at") > shift_timestamp(max_previous_end, SESSION_GAP)
    return (
        spans.withColumn("follows_silence", is_new_session)
        .withColumn("session", F.count_if("follows_silence").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("transactions").alias("transactions"),
            money_sum("gastos").alias("gastos"),
        )
        .drop("session")
    )


def extend_sessions(sessions: Table, cards: DataFrame, micro_batch: MicroBatch) -> None:
    """Merge new payments into the stored sessions for the same account and day."""
    if sessions.has_applied(micro_batch):
        return
    if not sessions.exists():
        sessions.replace(
            merge_spans_into_sessions(
                aggregate_payment_spans(cards), _ACCOUNT_DAY_KEYS
            ),
            micro_batch,
        )
        return
    with ScratchSpace(cards.sparkSession) as scratch:
        spans = scratch.stash(aggregate_payment_spans(cards))
        partition_filter = F.col("day").isin(
            [day for (day,) in spans[["day"]].distinct().collect()]
        )
        existing_sessions = sessions.read_matching(
            spans.select(_ACCOUNT_DAY_KEYS)
        ).where(partition_filter)
        merged_sessions = merge_spans_into_sessions(
            union_all([existing_sessions, spans]), _ACCOUNT_DAY_KEYS
        )
        sessions.prepare_upsert(
            merged_sessions, _ACCOUNT_DAY_KEYS, within=partition_filter
        ).publish(micro_batch)


def merge_sessions_across_days(daily_sessions: DataFrame) -> DataFrame:
    """Merge sessions split at a day boundary, shuffling only those near midnight."""
    near_midnight = (
        utc_date(shift_timestamp("first_at", -SESSION_GAP)) < F.col("day")
    ) | (utc_date(shift_timestamp("last_at", SESSION_GAP)) > F.col("day"))
    merged_sessions = merge_spans_into_sessions(
        daily_sessions.where(near_midnight), ["user_id"]
    )
    return union_all(
        [merged_sessions, daily_sessions.where(~near_midnight).drop("day")]
    )


def stream_card_bursts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Detect runs of five or more payments by one account, at most ten minutes apart.

    Shorter sessions are stored too, because a late-arriving payment may merge them into a burst.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    sessions = warehouse.table("state.card_sessions", partition_by="day")
    cards = rename_to_staging_columns(
        "card_transactions", extract.stream("card_transactions", pace.files_per_batch)
    )
    valid_df = cards.dropna(subset=["user_id", "data_transacao"])
    payments = valid_df.select("user_id", "data_transacao", "valor_transacao")
    run_stream(
        warehouse, "card_bursts", payments, partial(extend_sessions, sessions), pace
    )
    return merge_sessions_across_days(sessions.read()).where(
        F.col("transactions") >= BURST_SIZE
    )
