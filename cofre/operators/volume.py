"""Volume anomaly checks: flag batches whose row count deviates too far from the previous one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cofre.functions.money import safe_divide


def is_volume_anomaly(count: int, last_count: int | None, threshold_pct: float) -> bool:
    """Check one batch for a volume anomaly; False if the previous batch is missing or empty."""
    return (
        bool(last_count)
        and abs(count - last_count) / last_count * 100.0 >= threshold_pct
    )


def change_pct(count: Column, expected: Column) -> Column:
    """Return the absolute percentage change from ``expected``, or null if that is null or 0."""
    return safe_divide(F.abs(count - expected), expected) * 100.0


def compare_with_previous_run(
    runs_df: DataFrame, time_col: str, count_col: str, threshold_pct: Column | float
) -> DataFrame:
    """Check a run history for anomalies, adding ``last_count``, ``change_pct`` and ``is_anomaly``.

    ``runs_df`` has one row per ``table_name`` and run, so its size is independent of data volume.
    """
    last_count = F.lag(count_col).over(
        Window.partitionBy("table_name").orderBy(time_col)
    )
    return (
        runs_df.withColumn("last_count", last_count)
        .withColumn("change_pct", change_pct(F.col(count_col), F.col("last_count")))
        .withColumn(
            "is_anomaly", F.coalesce(F.col("change_pct") >= threshold_pct, F.lit(False))
        )
    )


def fill_missing_days(
    daily_df: DataFrame, date_col: str, count_col: str, end_date: Column | None = None
) -> DataFrame:
    """Fill missing days with a count of 0 per ``table_name``, to its last date or ``end_date``."""
    next_date = F.lead(date_col).over(
        Window.partitionBy("table_name").orderBy(date_col)
    )
    gap_end = F.coalesce(
        F.date_sub(next_date, 1), F.col(date_col) if end_date is None else end_date
    )
    gaps_df = daily_df.withColumn("_gap", F.datediff(gap_end, date_col))
    days_df = gaps_df.withColumn("_offset", F.explode(F.sequence(F.lit(0), "_gap")))
    return days_df.select(
        "table_name",
        F.date_add(date_col, "_offset").alias(date_col),
        F.when(F.col("_offset") == 0, F.col(count_col)).otherwise(0).alias(count_col),
    )
