"""Skew-resistant running aggregates and lag/lead over ordered groups of any size.

A window function sends each group to one task, which fails when one account holds a third of
all rows, or when the whole table is one group. This module samples the rows to range-partition
large groups into slices of similar size. The window runs within each slice, and contributions
from other slices come from a summary table with one row per slice. The rows are shuffled once,
and sampling affects only task balance: results are exact.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cofre.operators.skew import (
    HOT_KEY_SAMPLE_THRESHOLD,
    join_null_safe,
    sample_for_partitioning,
)

# Hash of the group keys, used to look up slice boundaries; null for groups that are not split.
_GROUP = "_group"
# Slice index: the number of the group's boundaries that sort before the row.
_SLICE = "_slice"
# Whether the row ties with a boundary. Such rows form their own slice and all get the same
# result, so they need no window and can be spread across tasks, however many there are.
_AT_BOUNDARY = "_at_cut"
# Partition key within a group: the slice index, or a negative hash for rows on a boundary.
_SHARD = "_shard"

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window function over ``value``, decomposed so that it can be computed per slice."""

    value: Column | str

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Compute a row's partial result within its own slice."""

    @abstractmethod
    def summarise(self, sort_key: Column) -> Column:
        """Aggregate a slice into the summary that other slices need."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from its group's slice summaries."""

    @abstractmethod
    def combine(self, partial: Column, carried: Column) -> Column:
        """Compute a row's final result. ``carried`` is null for groups that are not split."""


class RunningSum(WindowMeasure):
    """The sum over the current row, its ties and all preceding rows; 0 if all are null."""

    def within(self, row_window):
        return F.sum(self.value).over(row_window)

    def summarise(self, sort_key):
        return F.zeroifnull(F.sum(self.value))

    def carry(self, summary, slice_window):
        return F.sum(summary).over(slice_window) - F.when(
            F.col(_AT_BOUNDARY), 0
        ).otherwise(summary)

    def combine(self, partial, carried):
        total = F.coalesce(carried + partial, carried, partial, F.lit(0))
        return F.when(F.col(_AT_BOUNDARY), carried).otherwise(total)


class GroupSum(WindowMeasure):
    """The sum over all rows of the group."""

    def within(self, row_window):
        return F.sum(self.value).over(row_window.rowsBetween(*_UNBOUNDED_FRAME))

    def summarise(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(slice_window.rowsBetween(*_UNBOUNDED_FRAME))

    def combine(self, partial, carried):
        return F.coalesce(carried, partial)


class RunningMax(WindowMeasure):
    """The maximum over the current row, its ties and all preceding rows."""

    def within(self, row_window):
        return F.max(self.value).over(row_window)

    def summarise(self, sort_key):
        return F.max(self.value)

    def carry(self, summary, slice_window):
        preceding_max = F.max(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.greatest(preceding_max, F.when(F.col(_AT_BOUNDARY), summary))

    def combine(self, partial, carried):
        return F.greatest(carried, partial)


class _OffsetMeasure(WindowMeasure):
    """The value at row offset ``step``. An array wrapper distinguishes nulls from missing rows."""

    step: int

    def within(self, row_window):
        return F.lead(F.array(self.value), self.step).over(row_window)

    def summarise(self, sort_key):
        agg_func = F.min_by if self.step > 0 else F.max_by
        return agg_func(self.value, sort_key)

    def carry(self, summary, slice_window):
        return F.lead(summary, self.step).over(slice_window)

    def combine(self, partial, carried):
        return F.when(partial.isNull(), carried).otherwise(partial[0])


class Lag(_OffsetMeasure):
    """The previous row's value, or null for a group's first row. The order must have no ties."""

    step = -1


class Next(_OffsetMeasure):
    """The next row's value, or null for a group's last row. The order must have no ties."""

    step = 1


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by keys and ordered within each group, for computing `WindowMeasure` columns.

    Example::

        OrderedGroups.of(payments_df, ["user_id"], ["paid_at", "id"]).measure(
            spent=RunningSum("amount"), paid_before=Lag("paid_at")
        ).rows()
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Group by ``keys``, if any, and sort by ``order`` ascending, with nulls first.

        The input is scanned several times, so `stash` it first if it is expensive to compute.
        """
        group_hash = F.xxhash64(F.lit(0), *keys)
        sort_key = F.struct(*order)
        boundaries_df, max_boundaries = _sample_slice_boundaries(
            df, group_hash, sort_key
        )
        if keys:
            sliced_df = df.join(
                F.broadcast(boundaries_df), group_hash == F.col(_GROUP), "left"
            )
        else:
            sliced_df = df.withColumns(
                {
                    name: boundaries_df.select(name).scalar()
                    for name in boundaries_df.columns
                }
            )
        sliced_df = _assign_slices(sliced_df, sort_key, max_boundaries)
        shard = F.when(F.col(_AT_BOUNDARY), F.xxhash64(*df.columns).bitwiseOR(-(2**63)))
        return cls(
            sliced_df.withColumn(_SHARD, shard.otherwise(F.col(_SLICE))), keys, order
        )

    def measure(self, **measures: WindowMeasure) -> "OrderedGroups":
        """Add a column for each measure."""
        row_window = Window.partitionBy(*self.keys, _SHARD).orderBy(*self.order)
        partial_df = self.sliced.withColumns(
            {name: m.within(row_window) for name, m in measures.items()}
        )
        carried_df = F.broadcast(self._carried(measures))
        results = {
            name: m.combine(F.col(name), F.col(f"_{name}"))
            for name, m in measures.items()
        }
        joined_df = join_null_safe(
            partial_df, carried_df, [*self.keys, _SLICE, _AT_BOUNDARY], "left"
        )
        return replace(
            self, sliced=joined_df.withColumns(results).select(partial_df.columns)
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows for subsequent measures, reusing the existing slices."""
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the rows with all measures added so far."""
        return self.sliced.drop(_GROUP, _SLICE, _AT_BOUNDARY, _SHARD)

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Return each slice's carried values as ``_NAME``; at most three rows per sampled row."""
        sort_key = F.struct(*self.order)
        slice_window = Window.partitionBy(_GROUP, *self.keys).orderBy(
            _SLICE, _AT_BOUNDARY
        )
        carry_exprs = (
            measure.carry(measure.summarise(sort_key), slice_window).alias(f"_{name}")
            for name, measure in measures.items()
        )
        split_groups_df = self.sliced.where(F.isnotnull(_GROUP))
        return (
            split_groups_df.groupBy(_GROUP, *self.keys, _SLICE, _AT_BOUNDARY)
            .agg(*carry_exprs)
            .drop(_GROUP)
        )


def _sample_slice_boundaries(
    df: DataFrame, group_hash: Column, sort_key: Column
) -> tuple[DataFrame, int]:
    """Return the sampled boundaries of each hot group and the maximum boundary count per group.

    Boundaries are collected to the driver so that every scan and task retry uses the same ones.
    """
    boundaries_df = (
        sample_for_partitioning(df)
        .groupBy(group_hash.alias(_GROUP))
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
        .where(F.size("_cuts") >= HOT_KEY_SAMPLE_THRESHOLD)
    )
    collected = boundaries_df.toArrow()
    max_boundaries = max(map(len, collected["_cuts"]), default=0)
    return (
        df.sparkSession.createDataFrame(collected, boundaries_df.schema),
        max_boundaries,
    )


def _assign_slices(df: DataFrame, sort_key: Column, max_boundaries: int) -> DataFrame:
    """Replace each row's ``_cuts`` with its slice assignment, using an unrolled binary search."""
    df = df.withColumns({"_position": sort_key, "_passed": F.lit(0)})
    for bit in reversed(range(max_boundaries.bit_length())):
        step = f"if(get(_cuts, _passed + {2**bit - 1}) < _position, {2**bit}, 0)"
        df = df.withColumn("_passed", F.expr(f"_passed + {step}"))
    at_boundary = F.expr("get(_cuts, _passed) <=> _position")
    # Passing the result through a generator keeps the optimizer from inlining the steps into one
    # another, which would double its work with every step.
    slice_cols = F.inline(
        F.array(
            F.struct(F.col("_passed").alias(_SLICE), at_boundary.alias(_AT_BOUNDARY))
        )
    )
    return df.select("*", slice_cols).drop("_cuts", "_position", "_passed")
