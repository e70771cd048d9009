"""Load strategies for an extract, each returning results that can be used to verify the load.

Except for the initial load, missing raw tables are seeded from the prior extract.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.money import to_money, money_sum
from cofre.functions.times import timestamp_literal
from cofre.operators import merge
from cofre.operators.changes import diff_snapshots, get_latest_messages
from cofre.operators.checks import MissingColumnsError
from cofre.operators.frames import union_all
from cofre.plans.ingestion.load_log import LOAD_LOG, get_latest_runs
from cofre.plans.ingestion.loader import LoadError, LoadResult, ingest
from cofre.runtime import concurrently
from cofre.settings import (
    BANK_TABLES,
    CARD_FEED_ARCHIVE,
    CARD_TRANSACTIONS,
    INVESTMENTS,
    LOANS,
    TableSpec,
)
from cofre.sources.extract import Extract, Source
from cofre.warehouse import Warehouse


def seed_raw(
    warehouse: Warehouse, snapshot: Source, specs: Sequence[TableSpec]
) -> None:
    """Create any missing raw tables from a snapshot, without logging a load."""
    with concurrently(warehouse.spark) as submit:
        for spec in specs:
            raw_table = warehouse.table(f"raw.{spec.name}")
            if not raw_table.exists():
                submit(raw_table.replace, snapshot(spec.name))


def load_extract(
    warehouse: Warehouse, extract: Extract, specs: Sequence[TableSpec]
) -> list[LoadResult]:
    """Load an extract, first seeding any missing raw tables from the prior extract."""
    seed_raw(warehouse, extract.prior.table, specs)
    return ingest(warehouse, extract.as_delivered, specs)


def attempt_load(
    warehouse: Warehouse, source: Source, specs: Sequence[TableSpec]
) -> DataFrame:
    """Run a load and report each table's status instead of raising on missing columns.

    ``outcome`` is ``loaded``, ``failed`` or ``not_reached``. Row counts reflect the stored tables
    after the attempt.
    """
    missing_columns = {}
    try:
        results = ingest(warehouse, source, specs)
    except LoadError as error:
        if not isinstance(error.__cause__, MissingColumnsError):
            raise
        results, missing_columns = error.loaded, {
            error.table: ",".join(error.__cause__.columns)
        }
    extracted_counts = {result.table: result.rows_extracted for result in results}

    def count_stored_rows(name: str, condition: Column) -> Column:
        table = warehouse.table(name)
        return _row_count(table.read().where(condition)) if table.exists() else F.lit(0)

    def build_report(name: str) -> DataFrame:
        outcome = (
            "loaded"
            if name in extracted_counts
            else "failed" if name in missing_columns else "not_reached"
        )
        return warehouse.spark.range(1, numPartitions=1).select(
            F.lit(name).alias("table_name"),
            F.lit(outcome).alias("outcome"),
            F.lit(missing_columns.get(name)).cast("string").alias("missing_columns"),
            F.lit(extracted_counts.get(name)).cast("long").alias("rows_extracted"),
            count_stored_rows(f"raw.{name}", F.lit(True))
            .cast("long")
            .alias("raw_rows"),
            count_stored_rows(LOAD_LOG, F.col("table_name") == name)
            .cast("long")
            .alias("metrics_rows"),
        )

    return union_all(build_report(spec.name) for spec in specs)


def summarise_loads(
    warehouse: Warehouse, specs: Sequence[TableSpec], results: Sequence[LoadResult]
) -> DataFrame:
    """Return one row per loaded table with its load metrics and raw table statistics."""
    return union_all(
        _summarise_table_load(warehouse, spec, result)
        for spec, result in zip(specs, results, strict=True)
    )


def _summarise_table_load(
    warehouse: Warehouse, spec: TableSpec, result: LoadResult
) -> DataFrame:
    raw_df = warehouse.read_raw(spec.name)
    counts = {
        "source_rows": result.source_rows,
        "rows_extracted": result.rows_extracted,
        "inserted": result.inserted,
        "updated": result.updated,
        "last_count": result.last_count,
    }
    timestamp = (
        F.col(spec.timestamp_column)
        if spec.timestamp_column in raw_df.columns
        else timestamp_literal(None)
    )
    return raw_df.agg(
        F.lit(spec.name).alias("table_name"),
        timestamp_literal(result.cutoff).alias("cutoff"),
        *(F.lit(count).cast("long").alias(name) for name, count in counts.items()),
        F.lit(result.is_anomaly).alias("is_anomaly"),
        F.count("*").alias("raw_rows"),
        F.count_if(timestamp.isNull()).alias("null_times"),
        F.max(timestamp).alias("max_ts"),
        (
            money_sum("amount") if "amount" in raw_df.columns else to_money(F.lit(0))
        ).alias("amount_total"),
    )


def ingest_first_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    specs: Sequence[TableSpec] = BANK_TABLES,
) -> DataFrame:
    """Run a full load into an empty warehouse, creating the landing, raw and log tables."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    results = ingest(warehouse, Extract(spark, data_dir).as_delivered, specs)
    logged_counts = get_latest_runs(warehouse.read_table(LOAD_LOG)).select(
        "table_name", F.col("last_count").alias("rows_extracted")
    )
    return (
        summarise_loads(warehouse, specs, results)
        .drop("rows_extracted")
        .join(logged_counts, "table_name")
        .select(
            "table_name",
            "rows_extracted",
            "raw_rows",
            "null_times",
            "max_ts",
            "amount_total",
        )
    )


def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    specs: Sequence[TableSpec] = BANK_TABLES,
) -> DataFrame:
    """Upsert rows newer than each raw table's watermark and flag volume anomalies.

    This is the cheapest strategy, but it misses late-arriving rows, rows with null timestamps and
    updates to older rows. If the warehouse has no load log, it is seeded from the extract.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    log_table = warehouse.table(LOAD_LOG)
    if not log_table.exists():
        log_table.replace(extract.table("ingestion_metrics"))
    return summarise_loads(
        warehouse, specs, load_extract(warehouse, extract, specs)
    ).select(
        "table_name",
        F.col("cutoff").alias("mark"),
        "source_rows",
        "rows_extracted",
        "inserted",
        "updated",
        "raw_rows",
        "amount_total",
        "last_count",
        "is_anomaly",
    )


def ingest_full_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    specs: Sequence[TableSpec] = BANK_TABLES,
) -> DataFrame:
    """Upsert every source row, capturing late-arriving rows and updates to older rows."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    specs = [replace(spec, incremental=False) for spec in specs]
    results = load_extract(warehouse, Extract(spark, data_dir), specs)
    return summarise_loads(warehouse, specs, results).select(
        "table_name",
        "inserted",
        "updated",
        (F.col("raw_rows") - F.col("rows_extracted")).alias("kept"),
        "raw_rows",
        "null_times",
        "amount_total",
    )


def ingest_with_lookback(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    specs: Sequence[TableSpec] = BANK_TABLES,
    lookback_days: int = 7,
) -> DataFrame:
    """Load with a lookback window before the watermark to catch late rows without a full merge.

    ``changed`` counts re-read rows whose values changed. ``still_missing`` counts source rows that
    are still absent from the raw table despite the lookback.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    specs = [replace(spec, lookback=timedelta(days=lookback_days)) for spec in specs]
    seed_raw(warehouse, extract.prior.table, specs)
    raw_before = {spec.name: warehouse.read_raw(spec.name) for spec in specs}
    results = ingest(warehouse, extract.as_delivered, specs)

    def build_summary(spec: TableSpec, result: LoadResult) -> DataFrame:
        primary_key = spec.primary_key
        before_df = raw_before[spec.name]
        batch_df = warehouse.read_table(f"landing.{spec.name}").select(
            before_df.columns
        )
        is_update = F.isnotnull("before") & F.isnotnull("after")
        changed_df = diff_snapshots(before_df, batch_df, primary_key).where(is_update)
        missing_df = extract.as_delivered(spec.name).join(
            warehouse.read_raw(spec.name), primary_key, "anti"
        )
        return _summarise_table_load(warehouse, spec, result).select(
            "table_name",
            "cutoff",
            "rows_extracted",
            "inserted",
            _row_count(changed_df).alias("changed"),
            "raw_rows",
            _row_count(missing_df).alias("still_missing"),
            "amount_total",
        )

    return union_all(map(build_summary, specs, results))


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def ingest_replace(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw investments table's data and schema so that source deletes propagate."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    spec = replace(INVESTMENTS, merge_strategy="replace")
    load_extract(warehouse, Extract(spark, data_dir), [spec])
    return warehouse.read_raw(spec.name)


def ingest_date_layouts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    spec: TableSpec = CARD_FEED_ARCHIVE,
) -> DataFrame:
    """Load a table, parsing date strings with its configured formats, and return the raw table."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    ingest(warehouse, Extract(spark, data_dir).as_delivered, [spec])
    return warehouse.read_raw(spec.name)


def incremental_card_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert new card transactions, rewriting only affected files, and return the raw table."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    load_extract(warehouse, Extract(spark, data_dir), [CARD_TRANSACTIONS])
    return warehouse.read_raw(CARD_TRANSACTIONS.name)


def merge_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each loan's latest change feed record into the raw table and return the table.

    The raw table is seeded from the current extract, because the feed starts after that snapshot.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    seed_raw(warehouse, extract.table, [LOANS])
    raw_table = warehouse.table(f"raw.{LOANS.name}")
    merge.merge_upsert(
        raw_table,
        get_latest_messages(extract.as_delivered("loan_feed")),
        LOANS.primary_key,
    )
    return raw_table.read()
