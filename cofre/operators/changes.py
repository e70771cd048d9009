"""Changes to keyed rows: the latest message of a feed, and the difference between snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_messages(
    feed: DataFrame, key: str = "id", sequence: str = "feed_seq"
) -> DataFrame:
    """For each key its message with the highest sequence number, and each keyless message once.

    As an aggregation, it reduces a much-changed key within every task before the shuffle.
    """
    keyless = F.when(F.col(key).isNull(), F.col(sequence))
    latest = F.max_by(F.struct(*feed.columns), sequence).alias("_latest")
    return feed.groupBy(key, keyless).agg(latest).select("_latest.*")


def join_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per key of either snapshot, with its other columns as ``before`` and ``after``.

    These are structs, null where the snapshot lacks the key. Keys must be unique and not null.
    """
    values = F.struct(*(column for column in after.columns if column != key))
    old = before.select(key, values.alias("before"))
    new = after.select(key, values.alias("after"))
    return old.join(new, key, "full")


def diff_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The rows of `pair_snapshots` that differ, with ``change_type`` insert, update or delete."""
    change_type = (
        F.when(F.col("before").isNull(), "insert")
        .when(F.col("after").isNull(), "delete")
        .otherwise("update")
    )
    changed = join_snapshots(before, after, key).where(
        is_distinct_from("before", "after")
    )
    return changed.withColumn("change_type", change_type)


def is_distinct_from(one: Column | str, other: Column | str) -> Column:
    """Whether two values differ, where null equals null and differs from everything else."""
    return ~F.equal_null(one, other)
