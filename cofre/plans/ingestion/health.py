"""Load health metrics derived solely from the JSON log lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofre.functions.times import parse_timestamp, utc_date
from cofre.operators.frames import union_all
from cofre.operators.volume import fill_missing_days
from cofre.plans.ingestion.load_log import LINE_KEYS, LINE_MARKER
from cofre.runtime import stash

_LINE_TYPES = ("string", "long", "double", "double", "string")
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse load log records from the text lines in the ``value`` column.

    Unrelated lines, malformed JSON and records without a table or timestamp are skipped. Records
    are deduplicated by table and timestamp, keeping the maximum of each metric.
    """
    fields = [
        f"`{key}` {data_type}"
        for key, data_type in zip(LINE_KEYS, _LINE_TYPES, strict=True)
    ]
    payload = F.regexp_extract("value", rf"(?s){LINE_MARKER}(\{{.*\}})\s*\z", 1)
    record = F.from_json(
        payload, ", ".join([*fields, "unreadable string"]), _STRICT_JSON
    )
    return (
        lines.where(F.col("value").contains(LINE_MARKER))
        .select(F.inline(F.array(record)))
        .withColumns(
            {"table_name": F.col("table"), "logged_at": parse_timestamp("timestamp")}
        )
        .where(
            F.isnull("unreadable")
            & F.isnotnull("table_name")
            & F.isnotnull("logged_at")
        )
        .groupBy("table_name", "logged_at")
        .agg(*(F.max(metric).alias(metric) for metric in LINE_KEYS[1:-1]))
    )


def summarise_load_health(lines: DataFrame) -> DataFrame:
    """Summarise each table's runs, rows, durations and missed days for every month with a run.

    A missed day is a day with no run between the table's first and last run.
    """
    runs = stash(parse_log_lines(lines).withColumn("day", utc_date("logged_at")))
    daily_counts = fill_missing_days(
        runs.groupBy("table_name", "day").count(), "day", "count"
    )
    missed_days = daily_counts.where(F.col("count") == 0).drop("count")
    return (
        union_all([runs, missed_days])
        .groupBy("table_name", F.trunc("day", "month").alias("month_start"))
        .agg(
            F.count("logged_at").alias("runs"),
            F.count_if(F.col("rows_extracted") == 0).alias("empty_runs"),
            F.zeroifnull(F.sum("rows_extracted")).alias("rows_loaded"),
            F.count_if(F.isnull("logged_at")).cast("int").alias("missed_days"),
            F.avg("extraction_time_sec").alias("mean_extract_sec"),
            F.avg("load_time_sec").alias("mean_load_sec"),
            F.max("load_time_sec").alias("max_load_sec"),
        )
        .where(F.col("runs") > 0)
    )
