"""Per-row sums over a trailing time window."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofre.functions.times import shift_timestamp
from cofre.operators.ordered import OrderedGroups, RunningSum


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period: timedelta,
    **values: Column
) -> DataFrame:
    """Add each named value's group sum over ``(t - period, t]``, where ``t`` is the row's time.

    Each row is added to a running sum at its timestamp and subtracted one period later. The cost
    is therefore independent of the number of rows per period, whereas Spark's sliding frame
    recomputes the whole sum for every row. Timestamps must not be null.
    """
    is_entry = F.col("_enters")
    events_df = df.withColumn("_enters", F.explode(F.lit([True, False]))).withColumn(
        time_col,
        F.when(is_entry, F.col(time_col)).otherwise(shift_timestamp(time_col, period)),
    )
    sums = {
        name: RunningSum(F.when(is_entry, v).otherwise(-v))
        for name, v in values.items()
    }
    groups = OrderedGroups.of(events_df, keys, [time_col]).measure(**sums)
    return groups.rows().where(is_entry).drop("_enters")
