"""Load source tables into the landing and raw layers, logging metrics for every load.

Loading has two phases. First, all tables are extracted, validated and staged concurrently, which
is safe because nothing is committed yet. The batches are then committed in the configured order,
stopping at the first failed table. Each log entry is committed with its data as the raw table's
commit metadata (``receipt``), so a retry can log a load that was interrupted just after its commit.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofre.operators.checks import violates_any_rule, check_required_columns
from cofre.operators.merge import prepare_merge
from cofre.operators.timestamps import (
    coerce_timestamps,
    high_water_mark,
    incremental_filter,
    null_time_counts,
)
from cofre.operators.volume import is_volume_anomaly
from cofre.plans.ingestion.load_log import (
    LOAD_LOG,
    LogEntry,
    append_metrics,
    get_latest_runs,
)
from cofre.runtime import concurrently
from cofre.settings import TableSpec
from cofre.sources.extract import Source
from cofre.sources.jdbc import Database
from cofre.warehouse import Batch, Change, MicroBatch, Warehouse, key_bounds

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Metrics for a single table load.

    Attributes:
        cutoff: Exclusive lower bound on extracted timestamps, or None for a full extraction.
        source_rows: Total source row count, or None if it was not computed.
        updated: Number of batch rows that replaced a raw row; the rest were inserted.
        last_count: Row count of the table's previous batch, if one was logged.
    """

    table: str
    cutoff: datetime | None
    source_rows: int | None
    rows_extracted: int
    updated: int
    last_count: int | None
    is_anomaly: bool

    @property
    def inserted(self) -> int:
        return self.rows_extracted - self.updated


class LoadError(RuntimeError):
    """Raised when ``table`` fails to load. Earlier tables, in ``loaded``, remain committed."""

    def __init__(self, table: str, loaded: list[LoadResult], cause: Exception):
        super().__init__(f"Loading {table} failed: {cause}")
        self.table = table
        self.loaded = loaded


@dataclass(frozen=True)
class _PreparedLoad:
    spec: TableSpec
    cutoff: datetime | None
    source_rows: int | None
    batch: Batch
    change: Change
    extraction_seconds: float
    preparation_seconds: float


def ingest(
    warehouse: Warehouse,
    source: Source,
    specs: Sequence[TableSpec],
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> list[LoadResult]:
    """Load the tables in order, warning about null timestamps and row count anomalies.

    Raises:
        LoadError: A table failed. It is not left partially written, and later tables are unchanged.
    """
    if not specs:
        raise ValueError("There are no tables to load")
    if len({spec.name for spec in specs}) < len(specs):
        raise ValueError("A run can load each table only once")
    for spec in specs:
        _log_last_load(warehouse, spec.name)
    results = []
    with concurrently(warehouse.spark) as submit:
        last_counts_future = submit(_get_last_row_counts, warehouse)
        load_futures = [
            submit(_prepare_load, warehouse, source, spec) for spec in specs
        ]
        try:
            for future in load_futures:
                load = future.result()
                last_count = last_counts_future.result().get(load.spec.name)
                _commit_load(warehouse, load, clock)
                results.append(_build_load_result(load, last_count))
        except Exception as error:
            raise LoadError(specs[len(results)].name, results, error) from error
    return results


def stage_batch(warehouse: Warehouse, df: DataFrame, spec: TableSpec) -> Batch:
    """Stage a batch for its landing table and warn about each business rule it violates.

    Rule violations and null timestamps are counted during the write to avoid a second scan.
    """
    violation_counts = {
        rule: F.count_if(violates_any_rule([rule])) for rule in spec.business_rules
    }
    null_counts = null_time_counts(df, spec.date_columns)
    bounds = key_bounds(df, spec.primary_key)
    batch = warehouse.table(f"landing.{spec.name}").stage(
        df, violation_counts | null_counts | bounds
    )
    for rule in spec.business_rules:
        if count := batch.metrics[rule]:
            logger.warning(
                "%d rows of the batch of %s break the rule: %s", count, spec.name, rule
            )
    return batch


def warn_about_null_times(table: str, null_counts: Mapping[str, int]) -> None:
    """Warn once for each date column with nulls, since incremental loads skip those rows."""
    for column, null_count in null_counts.items():
        if null_count:
            logger.warning(
                "%s.%s has no readable time in %d rows", table, column, null_count
            )


def _get_last_row_counts(warehouse: Warehouse) -> dict[str, int | None]:
    log_table = warehouse.table(LOAD_LOG)
    runs = get_latest_runs(log_table.read()).collect() if log_table.exists() else []
    return {run.table_name: run.last_count for run in runs}


def _prepare_load(
    warehouse: Warehouse, source: Source, spec: TableSpec
) -> _PreparedLoad:
    start_time = time.monotonic()
    raw_table = warehouse.table(f"raw.{spec.name}")
    should_merge = raw_table.exists() and not spec.replaces
    watermark = None
    if should_merge and spec.selects_new_rows:
        watermark = high_water_mark(raw_table.read(), spec.timestamp_column)
    cutoff = watermark and watermark - spec.lookback

    source_df = (
        source.since(spec, cutoff)
        if isinstance(source, Database)
        else source(spec.name)
    )
    check_required_columns(source_df, spec.required_columns, spec.name)
    source_df = coerce_timestamps(source_df, list(spec.date_layouts), spec.date_layouts)
    batch_df = incremental_filter(source_df, spec.timestamp_column, cutoff)
    if cutoff:
        # Rebalance to avoid writing one small file per source scan task.
        batch_df = batch_df.hint("rebalance")
    batch = stage_batch(warehouse, coerce_timestamps(batch_df, spec.date_columns), spec)
    extraction_seconds = time.monotonic() - start_time

    source_row_count = None if cutoff else batch.row_count
    null_counts = {column: batch.metrics.get(column) for column in spec.date_columns}
    if cutoff and spec.audit_source:
        source_row_count, null_counts = _audit_source(source, source_df, spec)
    warn_about_null_times(spec.name, null_counts)

    if should_merge:
        change = prepare_merge(
            raw_table, batch, spec.primary_key, is_snapshot=cutoff is None
        )
    else:
        change = raw_table.prepare_replace(batch)
    return _PreparedLoad(
        spec,
        cutoff,
        source_row_count,
        batch,
        change,
        extraction_seconds,
        time.monotonic() - start_time,
    )


def _audit_source(
    source: Source, df: DataFrame, spec: TableSpec
) -> tuple[int, dict[str, int]]:
    """Count source rows and null timestamps separately to preserve the batch's filter pushdown."""
    if isinstance(source, Database) and (db_counts := source.count_undated(spec)):
        return db_counts
    null_count_exprs = null_time_counts(df, spec.date_columns)
    row_count, *null_counts = df.agg(
        F.count("*"), *null_count_exprs.values()
    ).collect()[0]
    return row_count, dict(zip(null_count_exprs, null_counts, strict=True))


def _commit_load(
    warehouse: Warehouse, load: _PreparedLoad, clock: Callable[[], datetime]
) -> None:
    """Commit a batch to landing and raw, which share its files so data is written only once."""
    start_time = time.monotonic()
    name = load.spec.name
    warehouse.table(f"landing.{name}").replace(load.batch)
    load_seconds = load.preparation_seconds + time.monotonic() - start_time
    entry = LogEntry(
        name, load.batch.row_count, load.extraction_seconds, load_seconds, clock()
    )
    load.change.publish(
        receipt=entry.as_record() | {"number": load.change.before.number}
    )
    _log_last_load(warehouse, name)


def _log_last_load(warehouse: Warehouse, table: str) -> None:
    """Append the raw table's commit metadata to the load log, unless it is already logged."""
    if commit_metadata := warehouse.table(f"raw.{table}").receipt():
        micro_batch = MicroBatch(f"load of {table}", commit_metadata["number"])
        append_metrics(
            warehouse.table(LOAD_LOG),
            LogEntry.from_record(commit_metadata),
            micro_batch,
        )


def _build_load_result(load: _PreparedLoad, last_count: int | None) -> LoadResult:
    name, count = load.spec.name, load.batch.row_count
    is_anomaly = is_volume_anomaly(count, last_count, load.spec.rowcount_warning_pct)
    if is_anomaly:
        logger.warning(
            "Unusual batch size for %s: %d rows after %d", name, count, last_count
        )
    updated = load.change.removed_rows
    return LoadResult(
        name, load.cutoff, load.source_rows, count, updated, last_count, is_anomaly
    )
