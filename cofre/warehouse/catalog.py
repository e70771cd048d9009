"""Session catalog helpers that let other tools query tables without this library."""

from itertools import takewhile

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def register_external_table(
    spark: SparkSession, name: str, schema: StructType, uri: str
) -> None:
    """Register ``schema.table`` as an external table over a Parquet folder.

    If the table exists with the same columns, its location is updated atomically. The catalog
    never manages the files, and an existing managed table raises instead of being replaced.
    """
    location = quote_sql_string(uri)
    columns, metadata = _describe(spark, name)
    if metadata and metadata["Type"] != "EXTERNAL":
        raise ValueError(f"{name} exists in the catalog and is not an external table")
    if columns == [(column.name, column.dataType.simpleString()) for column in schema]:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        return
    if metadata:
        spark.sql(f"DROP TABLE {name}")
    _ensure_schema_exists(spark, name)
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet LOCATION {location}"
    )


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace the permanent view ``schema.view``."""
    _ensure_schema_exists(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def get_table_type(spark: SparkSession, name: str) -> str:
    """Return ``table`` or ``view``, according to the catalog."""
    return (
        "view"
        if spark.catalog.getTable(name).tableType in ("VIEW", "TEMPORARY")
        else "table"
    )


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the location of a catalog table, or None if there is no such table."""
    return _describe(spark, name)[1].get("Location")


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def _describe(
    spark: SparkSession, name: str
) -> tuple[list[tuple[str, str]], dict[str, str]]:
    """Return a table's (column, type) pairs and metadata; both are empty if it does not exist."""
    exists = spark.catalog.tableExists(name)
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if exists else []
    pairs = [(row.col_name, row.data_type) for row in rows]
    columns = list(takewhile(any, pairs))
    return columns, dict(pairs[len(columns) :])


def _ensure_schema_exists(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.partition('.')[0]}")
