"""Helpers for building small inputs and comparing results."""

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StructType, TimestampType
from pyspark.sql.pandas.types import to_arrow_schema

from cofre.folders import Folder
from cofre.jobs import Job, get_equivalent_sql
from cofre.sources.schemas import SCHEMAS

PRIOR_TABLES = (
    "users_prior",
    "loans_prior",
    "investments_prior",
    "card_transactions_prior",
)
TABLE_NAMES = (*SCHEMAS, *PRIOR_TABLES)

# Settings that make Spark join and partition small inputs as it would large ones.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def utc(text: str) -> datetime:
    """Parse an ISO string as a timezone-aware UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _build_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table, accepting ISO strings for dates/timestamps and numbers for decimals."""

    def coerce(value, dtype: DataType):
        if isinstance(dtype, DecimalType) and value is not None:
            return Decimal(str(value))
        parsers = {TimestampType(): utc, DateType(): date.fromisoformat}
        return (
            parsers[dtype](value)
            if isinstance(value, str) and dtype in parsers
            else value
        )

    records = [
        {
            field.name: coerce(value, field.dataType)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _with_time_zone(table: pa.Table, time_zone: str | None) -> pa.Table:
    timestamp_type = pa.timestamp("us", time_zone)
    types = (
        timestamp_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.schema.names, types, strict=True)))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame; `schema` is either a known table name or a DDL string."""
    struct_type = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_build_arrow_table(struct_type, rows), struct_type)


def write_rows(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write one Parquet file for a known table, with timezone-naive timestamps to match extracts."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = SCHEMAS[table_name.removesuffix("_prior")]
    pq.write_table(_with_time_zone(_build_arrow_table(schema, rows), None), path)


def write_extract(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a complete extract, leaving unspecified tables empty."""
    for name in TABLE_NAMES:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (column.to_pylist() for column in _with_time_zone(table, "UTC").columns)
    return sort_rows(zip(*columns, strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query_extract(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables of an extract."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir: str | Path) -> None:
    """Assert that a job's schema and rows match its SQL; only doubles are compared approximately."""
    actual = _with_time_zone(result_df.toArrow(), None)
    expected = _with_time_zone(query_extract(data_dir, get_equivalent_sql(job)), None)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows, data_dir
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values), data_dir


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet or JSON write inside the context."""
    plans = []

    def with_plan_capture(write):
        def record_and_write(writer: DataFrameWriter, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return record_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "json"):
            patch.setattr(
                DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
            )
        yield plans


@contextmanager
def failing_pointer_write(number: int) -> Iterator[None]:
    """Fail the pointer or switch file write at zero-based index `number` inside the context."""
    create_file = Folder.create_file
    write_counter = itertools.count()

    def create_or_fail(folder: Folder, name: str, content: bytes) -> None:
        if next(write_counter) == number:
            raise OSError("made-up crash")
        create_file(folder, name, content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_file", create_or_fail)
        yield


@contextmanager
def another_run() -> Iterator[None]:
    """Simulate a different application run by temporarily overriding the run ID."""
    with pytest.MonkeyPatch.context() as patch:
        for module in ("cofre.folders", "cofre.warehouse.layers"):
            patch.setattr(f"{module}.THIS_RUN", "anotherrun")
        yield


def max_task_row_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    row_counts = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(row_counts.values()) / row_counts.total()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
