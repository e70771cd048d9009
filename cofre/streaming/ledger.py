"""State persisted between micro-batches: processed messages and running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofre.operators.changes import get_latest_messages
from cofre.operators.frames import union_all
from cofre.warehouse import Batch, MicroBatch, Table, Warehouse, key_bounds


class MessageLedger:
    """Log of a stream's processed feed messages, used to drop duplicate and stale messages.

    A micro-batch reads only ledger rows at or above its own minimum ``feed_seq``, so Parquet
    statistics skip most of a long history. Call `record` last: until then, replaying a
    micro-batch returns the same results.
    """

    def __init__(self, warehouse: Warehouse, stream_name: str):
        self._table = warehouse.table(f"state.{stream_name}_messages")

    def newest_states(self, batch_df: DataFrame) -> Batch:
        """Stage the latest message per id, unless it or a later one was already processed."""
        latest = get_latest_messages(batch_df.where(F.isnotnull("id")))
        if self._table.exists():
            processed = self._recent(batch_df)
            is_stale = [
                latest["id"] == processed["id"],
                latest["feed_seq"] <= processed["feed_seq"],
            ]
            latest = latest.join(processed, is_stale, "left_anti")
        return self._table.stage(latest, key_bounds(latest, "id"))

    def first_deliveries(self, batch_df: DataFrame) -> Batch:
        """Deduplicate the messages and stage those not already processed."""
        messages = batch_df.distinct()
        if self._table.exists():
            messages = messages.join(self._recent(batch_df), "feed_seq", "left_anti")
        return self._table.stage(messages)

    def record(self, messages: Batch) -> None:
        """Mark the messages as processed. They are already staged, so this only commits them."""
        self._table.append(messages)

    def _recent(self, batch_df: DataFrame) -> DataFrame:
        (min_feed_seq,) = batch_df.agg(F.min("feed_seq")).collect()[0]
        return self._table.read().where(F.col("feed_seq") >= F.lit(min_feed_seq))


def sum_by_key(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by the keys and sum every other column, preserving its data type."""
    sums = (
        F.sum(name).cast(dtype).alias(name) for name, dtype in deltas.drop(*keys).dtypes
    )
    return deltas.groupBy(*keys).agg(*sums)


def add_to_totals(
    totals: Table,
    deltas: DataFrame,
    keys: Sequence[str],
    count_column: str,
    micro_batch: MicroBatch,
) -> None:
    """Apply signed deltas to the stored totals, exactly once per micro-batch.

    Only keys that have deltas are upserted. A key whose ``count_column`` drops to 0 is deleted.
    """
    if totals.has_applied(micro_batch):
        return
    updated = sum_by_key(deltas, keys)
    if totals.exists():
        updated = totals.stage(updated).rows
        existing_totals = totals.read_matching(updated.select(*keys))
        updated = sum_by_key(union_all([existing_totals, updated]), keys)
    batch = totals.stage(updated, {"emptied": F.count_if(F.col(count_column) == 0)})
    upserts = (
        batch.rows.where(F.col(count_column) != 0)
        if batch.metrics["emptied"]
        else batch
    )
    totals.upsert(upserts, keys, removing=batch, micro_batch=micro_batch)
