"""Run a streaming query that writes to the warehouse with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cofre.warehouse import MicroBatch, Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        poll_seconds: Processing-time trigger interval for a long-running query. By default the
            query processes the available files and stops; the next run resumes from the checkpoint.
    """

    files_per_batch: int = 1000
    poll_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    trigger_config: TriggerConfig,
) -> None:
    """Call ``process_batch`` on each micro-batch in update mode until the query terminates.

    Spark replays an uncommitted micro-batch after a failure, so ``process_batch`` must be
    idempotent, even if the previous attempt only partially completed.
    """
    interval_trigger = {"processingTime": f"{trigger_config.poll_seconds} seconds"}
    (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.stream_checkpoint(stream_name))
        .trigger(
            **(
                {"availableNow": True}
                if trigger_config.poll_seconds is None
                else interval_trigger
            )
        )
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, MicroBatch(stream_name, batch_id)
            )
        )
        .start()
        .awaitTermination()
    )
