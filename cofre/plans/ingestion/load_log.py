"""Ingestion metrics: one load log row per table and run, and row count anomaly detection."""

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.operators.volume import compare_with_previous_run
from cofre.settings import BANK_TABLES, TableSpec
from cofre.sources.extract import Extract
from cofre.sources.schemas import SCHEMAS
from cofre.warehouse import MicroBatch, Table

logger = logging.getLogger(__name__)

LOAD_LOG = "meta.ingestion_metrics"
# Each load also emits a log line: the marker followed by a JSON object with these keys.
LINE_MARKER = "metrics="
LINE_KEYS = (
    "table",
    "rows_extracted",
    "extraction_time_sec",
    "load_time_sec",
    "timestamp",
)


class LogEntry(NamedTuple):
    """One row of the load log. ``load_time_sec`` includes the extraction time."""

    table_name: str
    rows_extracted: int
    extraction_time_sec: float
    load_time_sec: float
    logged_at: datetime

    def as_record(self) -> dict:
        """Serialise the entry to the dict used in its JSON log line."""
        timestamp = self.logged_at.astimezone(UTC).isoformat(timespec="microseconds")
        return dict(zip(LINE_KEYS, (*self[:-1], timestamp), strict=True))

    @classmethod
    def from_record(cls, record: Mapping) -> "LogEntry":
        """Deserialise an entry from the output of `as_record`."""
        *values, timestamp = (record[key] for key in LINE_KEYS)
        return cls(*values, datetime.fromisoformat(timestamp))


def append_metrics(log_table: Table, entry: LogEntry, micro_batch: MicroBatch) -> None:
    """Append an entry to the load log and emit it as a JSON line. Idempotent per micro-batch."""
    if not log_table.has_applied(micro_batch):
        logger.info("%s%s", LINE_MARKER, json.dumps(entry.as_record()))
        log_table.append(
            log_table.stage_records([entry._asdict()], SCHEMAS["ingestion_metrics"]),
            micro_batch,
        )


def deduplicate_runs(log_df: DataFrame) -> DataFrame:
    """Deduplicate runs by table and timestamp, keeping the highest row count."""
    timestamped_df = log_df.where(F.col("logged_at").isNotNull())
    return timestamped_df.groupBy("table_name", "logged_at").agg(
        F.max("rows_extracted").alias("current_count")
    )


def get_latest_runs(log_df: DataFrame) -> DataFrame:
    """Return the latest run for each table, with its batch size as ``last_count``."""
    latest_run = F.max(
        F.struct("logged_at", F.col("rows_extracted").alias("last_count"))
    )
    timestamped_df = log_df.where(F.col("logged_at").isNotNull())
    return (
        timestamped_df.groupBy("table_name")
        .agg(latest_run.alias("run"))
        .select("table_name", "run.*")
    )


def warning_threshold(specs: Sequence[TableSpec]) -> Column:
    """Return the row count warning threshold for ``table_name``, falling back to the default."""
    thresholds = (
        F.when(F.col("table_name") == s.name, s.rowcount_warning_pct) for s in specs
    )
    return F.coalesce(*thresholds, F.lit(TableSpec.rowcount_warning_pct))


def last_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each table's most recent batch size in the load log."""
    return get_latest_runs(Extract(spark, data_dir).table("ingestion_metrics"))


def row_count_anomalies(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec] = BANK_TABLES
) -> DataFrame:
    """Return the runs whose row count change from the previous run breaches the threshold."""
    runs = deduplicate_runs(Extract(spark, data_dir).table("ingestion_metrics"))
    comparison_df = compare_with_previous_run(
        runs, "logged_at", "current_count", warning_threshold(specs)
    )
    return comparison_df.where("is_anomaly").select(
        "table_name", "logged_at", "last_count", "current_count", "change_pct"
    )
