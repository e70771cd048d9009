"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofre.runtime import can_broadcast, estimate_input_bytes, get_shuffle_partitions

# Slices are hash-partitioned, so each partition needs many of them for sizes to even out.
SAMPLES_PER_PARTITION = 64
MAX_SAMPLE_ROWS = 200_000
# Rows larger than this on disk yield a smaller sample, and therefore fewer, larger slices.
MAX_ROW_BYTES = 128
# A key is hot if it would fill a quarter of a shuffle partition.
HOT_KEY_SAMPLE_THRESHOLD = SAMPLES_PER_PARTITION // 4


def sample_for_partitioning(df: DataFrame) -> DataFrame:
    """Sample up to ``MAX_SAMPLE_ROWS`` rows uniformly, in one pass, to plan partitioning.

    To avoid a count, this oversamples based on the estimated input size and trims the excess with
    a random top-k. The sample affects only how rows are distributed across tasks, never results.
    """
    sample_size = min(
        get_shuffle_partitions(df.sparkSession) * SAMPLES_PER_PARTITION, MAX_SAMPLE_ROWS
    )
    input_bytes = estimate_input_bytes(df)
    min_rows = df.count() if input_bytes is None else input_bytes / MAX_ROW_BYTES
    oversampled_df = df.sample(
        fraction=sample_size / max(min_rows, sample_size), seed=0
    )
    return oversampled_df.orderBy(F.rand(seed=2**40)).limit(sample_size)


def join_skew_aware(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a fact table to a dimension table without sending a hot key's rows to a single task.

    A dimension within the session's broadcast threshold is joined directly, so the fact table is
    not shuffled. Otherwise, hot keys are detected by sampling and salted. Unlike Spark's adaptive
    skew join, this also works when the dimension is an aggregate.

    Args:
        spread_by: A fact column to derive the salt from. It should vary within a key, e.g. an ID.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        match_nulls: Whether to compare join keys with null-safe equality.
    """
    if not can_broadcast(dim_df):
        fact_df, dim_df = _salt_hot_keys(fact_df, dim_df, join_keys, spread_by)
    join_keys = [*join_keys, "_salt"] if "_salt" in fact_df.columns else list(join_keys)
    if match_nulls:
        return join_null_safe(fact_df, dim_df, join_keys, how).drop("_salt")
    return fact_df.join(dim_df, join_keys, how).drop("_salt")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` with null-safe equality, keeping the left side's key columns."""
    renamed = {key: f"_right_{key}" for key in join_keys}
    conditions = [F.equal_null(key, right_key) for key, right_key in renamed.items()]
    return left_df.join(right_df.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def _salt_hot_keys(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Assign a ``_salt`` to each fact row of a hot key and replicate its dimension rows per salt.

    A key's salt count is roughly its sample count, so the sample size also bounds replication.
    """
    key_hash = F.xxhash64(*join_keys)
    sample_counts_df = sample_for_partitioning(fact_df).groupBy(key_hash).count()
    keys_by_salt_count = defaultdict(list)
    for hot_key, count in sample_counts_df.where(
        F.col("count") >= HOT_KEY_SAMPLE_THRESHOLD
    ).collect():
        keys_by_salt_count[2 ** count.bit_length()].append(hot_key)
    if not keys_by_salt_count:
        return fact_df, dim_df
    tiers = (
        F.when(key_hash.isin(hot_keys), n) for n, hot_keys in keys_by_salt_count.items()
    )
    salt_count = F.coalesce(*tiers, F.lit(1))
    # Equal keys produce the same hash only if their data types match.
    key_casts = {
        key: F.col(key).cast(fact_df.schema[key].dataType) for key in join_keys
    }
    exploded_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    return (
        fact_df.withColumn("_salt", F.pmod(F.hash(spread_by), salt_count)),
        dim_df.withColumns(key_casts).withColumn("_salt", exploded_salts),
    )
