"""Data quality checks. Each returns its violations, so an empty result means the check passed.

As with SQL ``CHECK`` constraints, nulls pass; only `check_not_null` rejects them.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, columns: Sequence[str]):
        super().__init__(
            f"Table {table} lacks the required columns {', '.join(columns)}"
        )
        self.table = table
        self.columns = list(columns)


def check_required_columns(df: DataFrame, columns: Sequence[str], table: str) -> None:
    """Raise `MissingColumnsError` listing any missing columns. Names must match exactly."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnsError(table, missing)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values, with their counts as ``n_records``."""
    grouped = df.where(F.col(column).isNotNull()).groupBy(column)
    return grouped.agg(F.count("*").alias("n_records")).where(F.col("n_records") > 1)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.where(F.isnull(column))


def check_range(
    df: DataFrame, column: str, min_value: float, max_value: float
) -> DataFrame:
    """Return rows where ``column`` is outside the inclusive range."""
    return df.where(is_out_of_range(column, min_value, max_value))


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is zero or negative."""
    return df.where(is_not_positive(column))


def check_business_rules(df: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Return rows for which any of the SQL conditions is false."""
    return df.where(violates_any_rule(rules))


def is_out_of_range(
    column: str, min_value: float | None, max_value: float | None
) -> Column:
    """Return the `check_range` predicate, so checks can share a scan. None means unbounded."""
    return (F.col(column) < F.lit(min_value)) | (F.col(column) > F.lit(max_value))


def is_not_positive(column: str) -> Column:
    """Return the `check_positive` predicate."""
    return F.col(column) <= 0


def violates_any_rule(rules: Sequence[str]) -> Column:
    """Return the `check_business_rules` predicate."""
    return reduce(or_, (~F.expr(rule) for rule in rules), F.lit(False))
