"""Publish the warehouse under stable catalog names and build its data dictionary."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.operators.frames import aggregate_to_rows, union_all
from cofre.plans.marts.build import publish_models
from cofre.plans.marts.staging import STAGING_COLUMN_MAPPINGS, VIEW_NAMES, Staging
from cofre.sources.extract import Extract
from cofre.warehouse import Warehouse, catalog


def publish_all(warehouse: Warehouse) -> list[str]:
    """Publish raw tables, persistent staging views and rebuilt marts; return their catalog names.

    A catalog table maps to a single directory, so upserted raw tables are compacted first.
    """
    for table, view in VIEW_NAMES.items():
        warehouse.publish_in_catalog(f"raw.{table}")
        columns = ", ".join(
            f"`{raw}` AS {alias}"
            for raw, alias in STAGING_COLUMN_MAPPINGS[table].items()
        )
        query = f"SELECT {columns} FROM {warehouse.catalog_name(f'raw.{table}')}"
        catalog.create_view(
            warehouse.spark, warehouse.catalog_name(f"mart.{view}"), query
        )
    models = publish_models(warehouse, Staging(warehouse.read_raw))
    names = (
        *(f"raw.{table}" for table in VIEW_NAMES),
        *(f"mart.{model}" for model in models),
    )
    return [warehouse.catalog_name(name) for name in names]


def build_data_dictionary(
    spark: SparkSession, catalog_names: Iterable[str]
) -> DataFrame:
    """List every column of the given ``schema.relation`` names, with row and null counts."""

    def profile_relation(name: str) -> DataFrame:
        df = spark.table(name)
        table_type = catalog.get_table_type(spark, name)
        # With positional column names, a view that only renames columns has the same query plan
        # as its base table, so Spark computes the counts for both in one scan.
        positional_df = df.toDF(
            *(f"_{ordinal}" for ordinal, _ in enumerate(df.columns, 1))
        )
        labels = ("schema_name", "relation_name", "column_name", "kind", "column_no")
        column_stats = (
            dict(
                zip(
                    labels,
                    map(F.lit, (*name.split("."), column, table_type, ordinal)),
                    strict=True,
                )
            )
            | {
                "row_count": F.count("*"),
                "null_count": F.count("*") - F.count(f"_{ordinal}"),
            }
            for ordinal, column in enumerate(df.columns, 1)
        )
        return aggregate_to_rows(positional_df, column_stats)

    return union_all(map(profile_relation, catalog_names))


def publish_catalog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish an extract and its models, and return the data dictionary read from a new session.

    The extract overwrites the raw tables. An empty warehouse is seeded from the prior extract.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    for source in [extract] if warehouse.table_names() else [extract.prior, extract]:
        warehouse.replace_together(
            {f"raw.{table}": source.table(table) for table in VIEW_NAMES}
        )
        catalog_names = publish_all(warehouse)
    dictionary_df = build_data_dictionary(spark.newSession(), catalog_names)
    return spark.createDataFrame(dictionary_df.toArrow(), dictionary_df.schema)
