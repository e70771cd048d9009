"""Corpus table readers and conventions shared by all document operators.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty, and
neither column has to be unique. Reports read only the columns they specify; filters pass all input
columns through unchanged, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.runtime import estimate_input_bytes

# Typical size of a Parquet row group, the smallest unit that a task can read.
ROW_GROUP_BYTES = 2**27


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the file or directory ``NAME.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned for compute-heavy processing.

    A table with so few row groups that half of the cores would be idle is repartitioned across all
    cores. Otherwise the input partitioning is kept, without a shuffle.
    """
    docs_df = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = 2 * estimate_input_bytes(docs_df) <= num_cores * ROW_GROUP_BYTES
    return (
        docs_df.repartition(num_cores)
        if is_small and 2 * len(docs_df.inputFiles()) <= num_cores
        else docs_df
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return docs_df.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def wrap_in_struct(docs_df: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct to avoid name collisions with temporary columns."""
    return docs_df.select(F.struct("*").alias("doc"))


def unwrap_struct(rows: DataFrame) -> DataFrame:
    """Restore the original columns from the ``doc`` struct created by `wrap_in_struct`."""
    return rows.select("doc.*")


def select_retained_documents(
    docs_df: DataFrame, retained_keys_df: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Return one document for each ``doc_id`` and text ``digest`` in ``retained_keys_df``.

    Rows with the same key are deduplicated, keeping an arbitrary one. Duplicates are combined
    before the shuffle and the join reuses its partitioning, so the texts are shuffled only once
    and there are no hot keys.
    """
    join_keys = ["doc_id", "digest"]
    keyed_df = wrap_in_struct(docs_df).select(
        F.col("doc.doc_id").cast("long").alias("doc_id"),
        digest(text_or_empty("doc.text")).alias("digest"),
        "doc",
    )
    # Wrap the keys in a struct to make the join null-safe.
    deduplicated_df = keyed_df.select(
        F.struct(*join_keys).alias("key"), "doc"
    ).dropDuplicates(["key"])
    return unwrap_struct(
        deduplicated_df.join(
            retained_keys_df.select(F.struct(*join_keys).alias("key")),
            "key",
            "left_semi",
        )
    )
