"""Exact quantiles computed without collecting a group's values into a single task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofre.operators.ordered import GroupSum, OrderedGroups, RunningSum
from cofre.runtime import stash


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **quantiles: Fraction
) -> DataFrame:
    """Return one row per group, with a column for each named quantile of the non-null values.

    Quantile ``q`` of ``n`` values is the value at rank ``ceil(q * n)`` in ascending order.
    Spark's ``percentile`` would hold all distinct values of a group in one task's memory.
    """
    histogram_df = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).count()
    cumulative_df = (
        OrderedGroups.of(stash(histogram_df), keys, [value])
        .measure(up_to_here=RunningSum("count"), total=GroupSum("count"))
        .rows()
    )

    def build_quantile_expr(q: Fraction):
        reaches_rank = (
            F.col("up_to_here") * q.denominator >= F.col("total") * q.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value)))

    columns = [build_quantile_expr(q).alias(name) for name, q in quantiles.items()]
    return cumulative_df.groupBy(*keys).agg(*columns)
