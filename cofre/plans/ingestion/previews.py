"""Dry-run previews of each ingestion step for an extract."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.times import utc_date
from cofre.operators import timestamps
from cofre.operators.frames import union_all
from cofre.plans.ingestion.loader import warn_about_null_times
from cofre.runtime import stash
from cofre.settings import BANK_TABLES, CARD_FEED, CARD_TRANSACTIONS, TableSpec
from cofre.sources.extract import Extract


def get_prior_watermark(extract: Extract, spec: TableSpec) -> Column:
    """Return the prior extract's maximum timestamp as a scalar subquery, null if there is none."""
    return extract.prior.table(spec.name).agg(F.max(spec.timestamp_column)).scalar()


def is_in_incremental_batch(timestamp: Column, watermark: Column) -> Column:
    """Return true if the timestamp is after the watermark or there is no watermark; never null."""
    return F.coalesce(timestamp > watermark, watermark.isNull())


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the card feed's date strings as UTC timestamps and flag unparseable values."""
    feed = Extract(spark, data_dir).table(CARD_FEED.name)
    feed = feed.withColumn("had_text", F.col("transaction_date").isNotNull())
    is_unparseable = F.col("had_text") & F.col("transaction_date").isNull()
    return timestamps.coerce_timestamps(feed, CARD_FEED.date_columns).select(
        "feed_seq", "id", "transaction_date", is_unparseable.alias("unreadable")
    )


def coercion_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per date column before and after parsing; incremental loads skip these rows."""
    extract = Extract(spark, data_dir)

    def count_nulls(table: str, column: str) -> DataFrame:
        df = extract.table(table)
        nulls_after = timestamps.null_time_counts(df, [column])[column]
        return df.agg(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(F.isnull(column)).alias("nulls_before"),
            nulls_after.alias("nulls_after"),
            (nulls_after > 0).alias("warned"),
        )

    specs = (*BANK_TABLES, CARD_FEED)
    counts = stash(
        union_all(count_nulls(s.name, c) for s in specs for c in s.date_columns)
    )
    for row in counts.collect():
        warn_about_null_times(row.table_name, {row.column_name: row.nulls_after})
    return counts


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's maximum timestamp in the prior extract, the next load's watermark."""
    prior_extract = Extract(spark, data_dir).prior
    return union_all(
        prior_extract.table(spec.name).agg(
            F.lit(spec.name).alias("table_name"),
            F.max(spec.timestamp_column).alias("max_ts"),
        )
        for spec in BANK_TABLES
    )


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card transactions that the next incremental load would extract."""
    extract = Extract(spark, data_dir)
    spec = CARD_TRANSACTIONS
    watermark = timestamps.high_water_mark(
        extract.prior.table(spec.name), spec.timestamp_column
    )
    return timestamps.incremental_filter(
        extract.table(spec.name), spec.timestamp_column, watermark
    )


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's source rows and the rows the next incremental load would extract."""
    extract = Extract(spark, data_dir)

    def count_rows(spec: TableSpec) -> DataFrame:
        is_in_batch = is_in_incremental_batch(
            F.col(spec.timestamp_column), get_prior_watermark(extract, spec)
        )
        df = extract.table(spec.name).select(is_in_batch.alias("taken"))
        return df.agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("source_rows"),
            F.count_if("taken").alias("rows_extracted"),
        )

    return union_all(map(count_rows, BANK_TABLES))


def duplicate_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within each daily card feed batch, which would make its merge fail.

    ``conflicting`` distinguishes payload changes from redeliveries. Pre-aggregating by message
    spreads a hot key across many tasks.
    """
    feed = Extract(spark, data_dir).table(CARD_FEED.name)
    payload = F.struct("user_id", "amount", "category", "transaction_date")
    messages = (
        feed.where(F.isnotnull("id"))
        .withColumn("batch_date", utc_date("changed_at"))
        .drop("changed_at")
    )
    return (
        messages.groupBy(messages.columns)
        .count()
        .groupBy("batch_date", "id")
        .agg(
            F.sum("count").alias("n_records"),
            F.count("*").alias("n_messages"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
        )
        .where(F.col("n_records") > 1)
    )
