"""Column profiling for the source tables: nulls, duplicate values and inconsistent labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructField, TimestampType

from cofre.functions.money import money_sum
from cofre.functions.text import fold_text
from cofre.operators.frames import union_all
from cofre.plans.marts.activity import build_activity_ledger
from cofre.settings import BANK_TABLES
from cofre.sources.extract import Extract


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of exact counts per table and column, scanning each table once.

    All columns are unpivoted into one aggregation. Partial aggregation reduces a frequent value
    to a single count per task.
    """
    columns = [(name, field) for name, df in tables.items() for field in df.schema]

    def unpivot_table(table: str) -> DataFrame:
        cells = [
            _encode_cell(i, field)
            for i, (name, field) in enumerate(columns)
            if name == table
        ]
        return tables[table].select(F.inline(F.array(*cells)))

    non_null_frequency = F.when(
        F.isnotnull("number") | F.isnotnull("text"), F.col("count")
    )
    metrics = {
        "row_count": F.sum("count"),
        "null_count": F.sum(F.when(non_null_frequency.isNull(), F.col("count"))),
        "distinct_count": F.count(non_null_frequency),
        "repeated_values": F.count_if(non_null_frequency > 1),
        "top_count": F.zeroifnull(F.max(non_null_frequency)),
        "max_length": F.max(F.length("text")),
    }
    # Add a zero-count null placeholder per column so that empty tables are profiled too.
    spark = next(iter(tables.values())).sparkSession
    placeholders = (
        spark.range(len(columns), numPartitions=1)
        .toDF("column")
        .withColumn("count", F.lit(0))
    )
    frequencies = (
        union_all(map(unpivot_table, tables))
        .groupBy("column", "number", "text")
        .count()
    )
    return (
        union_all([frequencies, placeholders])
        .groupBy(
            F.lit([name for name, _ in columns])[F.col("column")].alias("table_name"),
            F.lit([field.name for _, field in columns])[F.col("column")].alias(
                "column_name"
            ),
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


def _encode_cell(column_index: int, field: StructField) -> Column:
    """Encode a value losslessly as a long, which is cheap to group by, or else as a string."""
    value = F.col(field.name)
    data_type = field.dataType
    number = text = F.lit(None)
    if isinstance(data_type, IntegralType):
        number = value
    elif isinstance(data_type, TimestampType):
        number = F.unix_micros(value)
    elif isinstance(data_type, DecimalType) and data_type.precision <= 18:
        number = value * 10**data_type.scale
    else:
        text = value
    return F.struct(
        F.lit(column_index).alias("column"),
        number.cast("long").alias("number"),
        text.cast("string").alias("text"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, distinct and repeated values in every column of the four source tables."""
    extract = Extract(spark, data_dir)
    return profile_columns(
        {spec.name: extract.table(spec.name) for spec in BANK_TABLES}
    )


def label_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case or padding variants of the most common spelling of a status, type or category.

    The marts match labels exactly, so the reported amounts are not counted under the usual label.
    """
    spellings = (
        build_activity_ledger(Extract(spark, data_dir).table)
        .where(F.isnotnull("label"))
        .groupBy("table_name", F.col("label").alias("spelling"))
        .agg(F.count("*").alias("row_count"), money_sum("amount").alias("amount_total"))
    )
    label_window = Window.partitionBy("table_name", fold_text("spelling"))
    most_common = F.first("spelling").over(
        label_window.orderBy(F.desc("row_count"), "spelling")
    )
    return spellings.select(
        "table_name",
        "spelling",
        most_common.alias("usual_spelling"),
        "row_count",
        "amount_total",
    ).where(F.col("spelling") != F.col("usual_spelling"))
