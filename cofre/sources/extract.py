"""Read Parquet extracts stored as one ``NAME.parquet`` file or directory per table."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cofre.functions.times import utc_midnight
from cofre.operators.checks import check_required_columns
from cofre.sources.schemas import SCHEMAS

# A callable that reads a table by name from an extract, a database or the warehouse's raw layer.
Source = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Extract:
    """Reader for an extract directory. Stored timestamps are timezone-naive and represent UTC."""

    spark: SparkSession
    folder: str
    suffix: str = ""

    @property
    def prior(self) -> "Extract":
        """The previous extract, whose tables are named ``NAME_prior``."""
        return replace(self, suffix="_prior")

    def table(self, name: str) -> DataFrame:
        """Read a known table in raw-layer format: declared schema, dates as UTC timestamps."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        return _cast_dates_to_timestamps(df, name)

    def as_delivered(self, name: str) -> DataFrame:
        """Read any table with the schema inferred from its files, for the loader to validate."""
        file_schema = self.spark.read.parquet(self._path(name)).schema
        # Reading TIMESTAMP_NTZ microseconds as TIMESTAMP gives UTC without a per-row conversion.
        type_overrides = {TimestampNTZType(): TimestampType()}
        fields = [
            StructField(f.name, type_overrides.get(f.dataType, f.dataType))
            for f in file_schema
        ]
        return self.spark.read.schema(StructType(fields)).parquet(self._path(name))

    def stream(self, name: str, max_files_per_batch: int) -> DataFrame:
        """Stream a table's existing and newly added files, with the same schema as `table`.

        Raises:
            MissingColumnsError: The files lack a column, which a stream would read as nulls.
        """
        source_df = self.spark.read.parquet(self._path(name))
        check_required_columns(source_df, SCHEMAS[name].names, name)
        # The braces make the path a glob, which lets the stream read a single file as well.
        path_glob = f"{self.folder}/{{{name}{self.suffix}.parquet}}"
        # The default maxFileAge would skip files more than a week older than the newest one.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
        )
        return _cast_dates_to_timestamps(
            reader.schema(SCHEMAS[name]).parquet(path_glob), name
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}{self.suffix}.parquet"


def _cast_dates_to_timestamps(df: DataFrame, table_name: str) -> DataFrame:
    for field in SCHEMAS[table_name]:
        if field.dataType == DateType():
            df = df.withColumn(field.name, utc_midnight(field.name))
    return df
