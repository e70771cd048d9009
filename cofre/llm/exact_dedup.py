"""Exact deduplication against a persistent digest index, using only DataFrame functions.

The index is a Parquet table bucketed and sorted by digest. Each batch is aggregated to one row per
digest and shuffled to match the buckets; a sort-merge anti join then finds the new digests, which
are appended. The index is never shuffled or rewritten, however large it grows.
"""

import json
from contextlib import closing, nullcontext
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.folders import Folder, create_scratch_folder
from cofre.llm.corpus import select_id_and_text, select_retained_documents, read_table
from cofre.runtime import ScratchSpace, get_shuffle_partitions, stash
from cofre.warehouse.catalog import quote_sql_string

_LAYOUT_FILE = "layout.json"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest after collapsing ASCII whitespace runs to one space."""
    # Most runs are already a single space, so the pattern skips them to avoid no-op replacements.
    normalized = F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return F.unhex(F.sha2(normalized, 256))


class DigestIndex:
    """Persistent index from each text's ``digest`` to the ``keep_id`` of its retained document.

    All state is stored in the index directory, so any later session can open it. Concurrent
    writers are not supported.

    Args:
        folder: Index directory. If omitted, a temporary index is created for the lifetime of the
            application.
        buckets: Number of buckets, fixed at creation. Choose it for the final index size, at about
            ten million digests per bucket. Defaults to the session's shuffle partition count.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ):
        index_folder = (
            Folder(spark, folder) if folder else create_scratch_folder(spark, "digests")
        )
        if not index_folder.find(_LAYOUT_FILE):
            layout = {"buckets": buckets or get_shuffle_partitions(spark)}
            index_folder.create_file(_LAYOUT_FILE, json.dumps(layout).encode())
        self.spark = spark
        self.buckets = json.loads(index_folder.read_text(_LAYOUT_FILE))["buckets"]
        digests_folder = Folder(spark, f"{index_folder.path}/digests")
        digests_folder.create()
        location = digests_folder.uri()
        # Spark only uses bucketing for tables registered in its catalog.
        self.table = f"digest_index_{sha256(location.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id long) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION {quote_sql_string(location)}"
        )

    def close(self) -> None:
        """Drop the index table from the session catalog, leaving its files in place."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current entries."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, groups: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        return groups.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and return a deduplication result per row.

        For each text, the smallest ``doc_id`` in the first batch containing it is retained, with
        null ids ordered last. Texts are hashed without truncation, and null is treated as empty.
        The operation is idempotent: replaying a batch, including after a failure, appends only
        missing digests and returns the same results. Rows with the same id and text get the same
        result, an empty batch is a no-op, and other columns are ignored.

        Returns:
            A DataFrame with ``doc_id``, ``keep_id`` (the retained document), ``group_size`` (the
            number of rows in the batch with that text), ``kept`` and ``digest``.
        """
        digest = text_digest(F.col("text")).alias("digest")
        doc_digests = stash(select_id_and_text(docs).select("doc_id", digest))
        # Materializing the groups stops the optimizer from pushing the anti join below the
        # aggregation, and lets Spark split skewed digest partitions when they are joined back.
        with ScratchSpace(self.spark) as scratch:
            agg_exprs = F.min("doc_id").alias("keep_id"), F.count("*").alias(
                "group_size"
            )
            groups = scratch.stash(doc_digests.groupBy("digest").agg(*agg_exprs))
            self.unseen(groups.drop("group_size")).write.insertInto(self.table)
            resolved = stash(
                groups.drop("keep_id").join(self.entries().hint("merge"), "digest")
            )
        results = doc_digests.join(resolved, "digest")
        is_kept = F.equal_null("doc_id", "keep_id").alias("kept")
        return results.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return one row per text retained by `DigestIndex.add`, using an empty index by default."""
    with (
        nullcontext(index) if index else closing(DigestIndex(docs.sparkSession))
    ) as active_index:
        return select_retained_documents(
            docs, active_index.add(docs).where("kept"), text_digest
        )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to its retained copy, including across runs that share ``index_dir``."""
    with closing(DigestIndex(spark, index_dir)) as index:
        results = index.add(read_table(spark, data_dir, "documents"))
    return results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
