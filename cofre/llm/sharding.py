"""Sharding by Maglev consistent hashing, using only DataFrame functions.

See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Each shard
has its own preference list over a prime number of slots, and the shards claim their next preferred
free slot in round-robin order. Slot counts per shard differ by at most one, and adding or removing
a shard remaps few keys between the other shards.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.llm.corpus import read_table

DEFAULT_SLOTS = 65_537
# Caps the broadcast lookup table at a few tens of MB. Its size does not depend on the data.
MAX_SLOTS = 2**21


def assign_slots(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard assigned to each slot, independent of the order of ``shards``.

    About 100 slots per shard keep the shards balanced to within one percent.
    """
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % d == 0 for d in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError(f"There must be 1 to {slots} shards with different names")
    slot_to_shard = {}
    round_robin = cycle(
        [(shard, _iter_slot_preferences(shard, slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, slots):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def _iter_slot_preferences(shard: str, slots: int) -> Iterator[int]:
    """Yield slots in the shard's preference order; any step visits all, as ``slots`` is prime."""
    quotient, offset = divmod(int.from_bytes(sha256(shard.encode()).digest()), slots)
    step = quotient % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], slots: int
) -> DataFrame:
    """Return `assign_slots` as ``slot`` and ``shard`` rows, expanded by Spark from two literals."""
    shard_to_index = {shard: index for index, shard in enumerate(shards)}
    indices_csv = ",".join(
        str(shard_to_index[shard]) for shard in assign_slots(shards, slots)
    )
    lookup = spark.sql(
        "SELECT posexplode(split(:owners, ',')) AS (slot, owner)",
        {"owners": indices_csv},
    )
    return lookup.select(
        "slot", F.lit(list(shards))[F.col("owner").cast("int")].alias("shard")
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key_cols: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns using a key hash and a broadcast join, without a shuffle.

    Keys are hashed as strings, so widening an id's type does not change its shard. Rows with equal
    keys, including nulls, go to the same shard. Empty input yields empty output. Existing ``slot``
    and ``shard`` columns are overwritten; all other columns pass through unchanged.
    """
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in key_cols))
    with_slot = df.withColumn("slot", F.pmod(key_hash, F.lit(slots)).cast("int")).drop(
        "shard"
    )
    lookup = build_lookup_table(df.sparkSession, shards, slots)
    return with_slot.join(
        F.broadcast(lookup), with_slot["slot"] == lookup["slot"]
    ).drop(lookup["slot"])


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned by ``shard``.

    Spark splits shards that are too large for one task into multiple files.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def document_shards(
    spark: SparkSession, data_dir: str, shard_count: int = 64
) -> DataFrame:
    """Assign each document to a shard, so that few move when shards are added or removed."""
    shards = [f"shard-{index:05d}" for index in range(shard_count)]
    return assign_shards(read_table(spark, data_dir, "documents"), shards)
