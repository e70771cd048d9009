"""Detect volume anomalies and distribution drift in incoming data."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofre.functions.times import DAY, MICROSECOND, shift_timestamp, utc_date
from cofre.operators.frames import union_all
from cofre.operators.volume import (
    change_pct,
    compare_with_previous_run,
    fill_missing_days,
)
from cofre.plans.ingestion.load_log import warning_threshold
from cofre.plans.ingestion.previews import is_in_incremental_batch, get_prior_watermark
from cofre.plans.marts.activity import build_activity_ledger
from cofre.settings import ACTIVITY_TABLES, BANK_TABLES, LOANS, TableSpec
from cofre.sources.extract import Extract

# Time of day of the daily run, in UTC.
RUN_TIME = timedelta(hours=5)
# A weekday's baseline is its median over this many prior weeks, once the minimum history exists.
BASELINE_WEEKS = 8
MIN_BASELINE_WEEKS = 3
# Differences within this many Poisson standard deviations are treated as noise.
NOISE_STDDEVS = 3
# The conventional population stability index (PSI) threshold for a distribution shift.
DRIFT_INDEX_THRESHOLD = 0.25
# Accepted probability of flagging a batch drawn from the same distribution as the loaded rows.
FALSE_POSITIVE_RATE = 0.001


def count_rows_per_run(extract: Extract, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the ``row_count`` for each table and non-empty daily run."""

    def count_table_rows(spec: TableSpec) -> DataFrame:
        # A row timestamped exactly at the run time belongs to that run.
        run_date = utc_date(
            shift_timestamp(spec.timestamp_column, DAY - RUN_TIME - MICROSECOND)
        )
        dated_df = extract.table(spec.name).where(F.isnotnull(spec.timestamp_column))
        runs_df = dated_df.groupBy(run_date.alias("run_date")).agg(
            F.count("*").alias("row_count")
        )
        return runs_df.withColumn("table_name", F.lit(spec.name))

    return union_all(map(count_table_rows, specs))


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec] = BANK_TABLES
) -> DataFrame:
    """Replay the volume anomaly check for each daily run over the full history."""
    runs_df = fill_missing_days(
        count_rows_per_run(Extract(spark, data_dir), specs), "run_date", "row_count"
    )
    return compare_with_previous_run(
        runs_df, "run_date", "row_count", warning_threshold(specs)
    )


def weekday_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec] = BANK_TABLES,
    as_of: date | None = None,
) -> DataFrame:
    """Detect outages and spikes by comparing each run with the same weekday in prior weeks.

    A day-over-day comparison also alerts on weekly seasonality, recovery after an outage, and
    noise in small tables. Every table is evaluated through ``as_of`` (by default, the latest run
    of any table), so ongoing outages are reported. ``change_pct`` is null when the baseline is 0.
    """
    runs_df = count_rows_per_run(Extract(spark, data_dir), specs)
    last_run_date = F.lit(as_of) if as_of else runs_df.agg(F.max("run_date")).scalar()
    runs_df = runs_df.where(F.col("run_date") <= last_run_date)
    runs_df = fill_missing_days(runs_df, "run_date", "row_count", last_run_date)
    weekday_window = Window.partitionBy("table_name", F.dayofweek("run_date")).orderBy(
        "run_date"
    )
    prior_counts = F.collect_list("row_count").over(
        weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    )
    lower_median = F.get("earlier", ((F.size("earlier") - 1) / 2).cast("int"))
    count = F.col("row_count")
    baseline = F.col("usual_count")
    return (
        runs_df.withColumn("earlier", F.sort_array(prior_counts))
        .where(F.size("earlier") >= MIN_BASELINE_WEEKS)
        .withColumn("usual_count", lower_median)
        .withColumn("change_pct", change_pct(count, baseline))
        .where((baseline == 0) | (F.col("change_pct") >= warning_threshold(specs)))
        .where(
            F.abs(count - baseline)
            > NOISE_STDDEVS * F.sqrt(F.greatest(baseline, F.lit(1)))
        )
        .drop("earlier")
    )


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label and amount distributions in the next incremental batch with the loaded data.

    This catches issues that row counts miss, such as a renamed category or a change of unit.
    Amounts are bucketed by sign and number of digits. ``stability_index`` is the population
    stability index (PSI), smoothed by adding 0.5 to each count so that new values keep it finite.
    To count as drift, the PSI must also exceed sampling noise for that many rows and buckets.
    Loan statuses are excluded: they change as loans age, so new loans always differ from old ones.
    """
    extract = Extract(spark, data_dir)
    specs = {spec.name: spec for spec in ACTIVITY_TABLES}

    def read_next_batch(table: str) -> DataFrame:
        timestamp = F.col(specs[table].timestamp_column)
        return extract.table(table).where(
            is_in_incremental_batch(
                timestamp, get_prior_watermark(extract, specs[table])
            )
        )

    amount_bucket = F.signum("amount").cast("int") * F.length(
        F.floor(F.abs("amount")).cast("string")
    )
    batch_df = build_activity_ledger(read_next_batch).withColumn(
        "in_batch", F.lit(True)
    )
    value_counts_df = (
        union_all([build_activity_ledger(extract.prior.table), batch_df])
        .withColumn("amount", amount_bucket.cast("string"))
        .unpivot(["table_name", "in_batch"], ["label", "amount"], "feature", "value")
        .where((F.col("table_name") != LOANS.name) | (F.col("feature") != "label"))
        .groupBy("table_name", "feature", "value")
        .agg(
            F.count_if(F.isnull("in_batch")).alias("old"),
            F.count("in_batch").alias("new"),
        )
    )
    old, new = F.col("old") + 0.5, F.col("new") + 0.5
    # The sum of (p - q) * ln(p / q), rearranged to avoid a separate pass for the two totals.
    psi = F.sum(new * F.log(new / old)) / F.sum(new) - F.sum(
        old * F.log(new / old)
    ) / F.sum(old)
    # Under the null hypothesis, the PSI follows a scaled chi-squared distribution. Use the
    # Laurent-Massart bound on its tail.
    dof = F.count("*") - 1
    neg_log_alpha = -math.log(FALSE_POSITIVE_RATE)
    scale = F.try_divide(
        F.sum("old") + F.sum("new"), F.sum("old").cast("double") * F.sum("new")
    )
    critical_value = scale * (dof + 2 * F.sqrt(dof * neg_log_alpha) + 2 * neg_log_alpha)
    return (
        value_counts_df.groupBy("table_name", "feature")
        .agg(
            F.sum("old").alias("loaded_rows"),
            F.sum("new").alias("batch_rows"),
            psi.alias("stability_index"),
            ((psi >= DRIFT_INDEX_THRESHOLD) & (psi > critical_value)).alias(
                "has_drifted"
            ),
        )
        .where((F.col("loaded_rows") > 0) & (F.col("batch_rows") > 0))
    )
