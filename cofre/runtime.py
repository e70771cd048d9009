"""Cluster runtime helpers: session setup, intermediate tables and concurrent Spark actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cofre.folders import create_scratch_folder

CONCURRENT_ACTIONS = 8

# Recommended settings for the jobs; results never depend on them.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, which prevents file skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state holds a row per customer, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session() -> SparkSession:
    """Get or create the session. Master, memory and partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("cofre").config(map=SESSION_SETTINGS).getOrCreate()
    )


class ScratchSpace(AbstractContextManager):
    """A group of intermediate tables in the shared scratch directory, cleaned up together.

    Exiting a ``with`` block deletes them. Otherwise they persist until the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark, "stash")

    def stash(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as a temporary Parquet table and read it back.

        This truncates the lineage and survives executor loss. Unlike a cache or a checkpoint, it
        also allows column pruning in later scans and gives the planner accurate size statistics.
        """
        path = f"{self._folder.path}/{uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete the tables, invalidating any DataFrames that read them."""
        self._folder.remove()

    def __exit__(self, *exc_info) -> None:
        self.release()


def stash(df: DataFrame) -> DataFrame:
    """Materialize data that a job's result reads after the job returns; see `ScratchSpace.stash`."""
    return ScratchSpace(df.sparkSession).stash(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's planner puts the rows within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the planner's size estimate for all of the DataFrame's inputs, or None if unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    default_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return total_bytes if total_bytes < default_bytes else None


@contextmanager
def concurrently(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(func, *args)``, which runs an independent Spark action in a thread pool.

    This lets jobs on small tables use executors that a large job leaves idle. Exiting the block
    waits for all submitted actions and raises the first error in submission order.
    """
    futures = []
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:

        def submit(func: Callable, *args) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
