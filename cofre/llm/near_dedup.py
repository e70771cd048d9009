"""Near-duplicate detection using MinHash LSH, with candidates checked by odd sketches.

Texts that share a band fall into the same bucket. Only the connected components are needed, so the
pairs within a bucket are never materialized:

1. Each text is compared with one pivot per bucket: first by sketch, then, for pairs that pass, by
   fetching the texts and comparing full shingle sets. This takes linear time and connects nearly
   all members of a group, regardless of its size.
2. Buckets that still contain several components are compared exhaustively. Their texts are
   partitioned into blocks of bounded size, and each task compares two blocks, skipping pairs that
   are already connected. When there are many blocks, the bounds from `boilerplate` first prune as
   many comparisons as possible.

As a result, every edge within a bucket is accounted for, and bucket size is never capped.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.llm.boilerplate import ShingleFrequencyIndex
from cofre.llm.corpus import (
    select_id_and_text,
    select_retained_documents,
    read_documents,
)
from cofre.llm.odd_sketch import SimilarityConfig
from cofre.llm.workers import BATCH_BYTES, rebatch_by_bytes, ship_library, slice_by_size
from cofre.operators.components import connected_components
from cofre.operators.frames import union_all
from cofre.operators.skew import join_null_safe
from cofre.runtime import ScratchSpace, stash

BLOCK_BYTES = 2**20
BLOCK_TEXTS = 512
# Above this many blocks, counting shingles shuffles less than replicating texts to all block pairs.
CROWDED_BLOCKS = 12

# _GUEST texts are compared with all others; the other roles need no comparisons within the role.
_ROLES = _GUEST, _HOST, _DISTINCTIVE = range(3)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each connected component is identified by its smallest ``doc_id``, with null ids ordered last,
    and that document is retained. Texts are compared without truncation, and the similarity
    threshold is inclusive. A text shorter than the shingle size has one shingle. A null, empty or
    blank text has none and never matches. Rows with duplicate ids are each evaluated on their own
    text, empty input produces empty output, and other columns are ignored.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, even if its id is not unique."""
    retained = _assign_duplicate_groups(docs, similarity).where(
        F.col("kept") & F.col("is_first_text")
    )
    return select_retained_documents(docs, retained, _digest)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute components with one ``node`` per distinct text, then join them back to the rows."""
    ship_library(docs.sparkSession)
    texts = select_id_and_text(docs).withColumn("digest", _digest(F.col("text")))
    # Materialize the inputs of joins on potentially skewed keys so Spark can split the partitions.
    with ScratchSpace(docs.sparkSession) as scratch:
        nodes = scratch.stash(_build_sketched_nodes(texts, similarity))
        members = scratch.stash(_get_bucket_members(nodes, scratch))
        candidates = scratch.stash(_get_candidate_texts(texts, nodes, members))
        roots = connected_components(_find_pivot_edges(members, candidates, similarity))
        remaining_edges = _find_remaining_edges(
            _with_root(members, roots), candidates, similarity, scratch
        )
        roots = connected_components(roots.unionByName(remaining_edges))
        components = stash(_label_components(nodes, roots, scratch))
    component_id = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(
        F.col("doc_id")
    )
    labeled = (
        texts.drop("text")
        .join(components, "digest")
        .withColumn("component_id", component_id)
    )
    return labeled.withColumn("kept", F.equal_null("doc_id", "component_id"))


def _build_sketched_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one node per distinct text, with its smallest ``doc_id``, sketch and buckets."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            keys = {"doc_id": batch["doc_id"], "digest": batch["digest"]}
            yield pa.record_batch(keys | similarity.summarise(batch["text"]))

    schema = "doc_id long, digest binary, n_shingles long, sketch array<long>, buckets array<long>"
    agg_exprs = (
        F.first(name).alias(name) for name in ("n_shingles", "sketch", "buckets")
    )
    by_digest = texts.mapInArrow(sketch_batches, schema).groupBy("digest")
    nodes = by_digest.agg(F.min("doc_id").alias("doc_id"), *agg_exprs)
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _get_bucket_members(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair the smallest node in each ``bucket`` (the ``pivot``) with every other ``node`` in it."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    pivots = scratch.stash(buckets.where(F.col("n") > 1).drop("n"))
    return entries.join(pivots, "bucket").where(F.col("node") != F.col("pivot"))


def _get_candidate_texts(
    texts: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the sketch and text of every node that shares a bucket with another node."""
    candidate_ids = members.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidates = nodes.join(candidate_ids, "node", "left_semi").select(
        "digest", "doc_id", "node", "sketch"
    )
    candidate_texts = join_null_safe(texts, candidates, ["digest", "doc_id"], "inner")
    return candidate_texts.select("node", "sketch", "text").dropDuplicates(["node"])


def _find_pivot_edges(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``(node, pivot)`` pairs that pass the sketch filter and the exact comparison."""

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        lookup = candidates.select("node", column)
        return pairs.join(lookup, "node").join(
            lookup.toDF("pivot", f"pivot_{column}"), "pivot"
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.add(
                pc.binary_length(batch["text"]), pc.binary_length(batch["pivot_text"])
            )
            for pairs in (
                batch[chunk] for chunk in slice_by_size(sizes.to_numpy(), BATCH_BYTES)
            ):
                is_match = similarity.confirm(pairs["text"], pairs["pivot_text"])
                yield pairs.select(["node", "pivot"]).filter(is_match)

    distance = sum(
        F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("pivot_sketch")[i]))
        for i in range(similarity.sketch_longs)
    )
    sketched = join_both_sides(members.select("node", "pivot").distinct(), "sketch")
    prefiltered = sketched.where(distance <= similarity.max_sketch_distance).select(
        "node", "pivot"
    )
    return join_both_sides(prefiltered, "text").mapInArrow(
        verify_batches, "node long, pivot long"
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_remaining_edges(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find edges between components that share a bucket but were not connected by a pivot.

    A bucket's ``host`` is the component with the most members in it; all other members get the
    ``_GUEST`` role. Buckets with the same host are processed together to avoid shuffling a text
    once per band.
    """

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        sketches = block_pair["sketch"].combine_chunks().flatten().to_numpy()
        edges = similarity.merge_groups(
            block_pair["root"].to_numpy(), sketches, block_pair["text"].combine_chunks()
        )
        node, root = np.array(list(edges), np.int64).reshape(-1, 2).T
        return pa.table({"node": node, "root": root})

    host = F.max_by("root", F.struct("count", -F.col("root"))).alias("host")
    buckets = members.groupBy("bucket", "root").count().groupBy("bucket")
    unresolved = scratch.stash(
        buckets.agg(host, F.count("*").alias("groups")).where("groups > 1")
    )
    host_members = (
        members.join(unresolved, "bucket").select("host", "node", "root").distinct()
    )
    block_fraction = F.least(
        F.octet_length("text") / BLOCK_BYTES + 1 / BLOCK_TEXTS, F.lit(1)
    ).alias("share")
    role = F.when(F.col("root") == F.col("host"), _HOST).otherwise(_GUEST)
    sized_members = host_members.join(candidates.select("node", block_fraction), "node")
    assignments = scratch.stash(sized_members.withColumn("role", role))
    edge_dfs = []
    by_host = assignments.where(F.col("role") == _GUEST).groupBy("host")
    hot_keys = by_host.agg(F.sum("share").alias("blocks")).where(
        F.col("blocks") > CROWDED_BLOCKS
    )
    if not hot_keys.isEmpty():
        assignments, pairs = _prune_hot_buckets(
            assignments, scratch.stash(hot_keys), candidates, similarity, scratch
        )
        edge_dfs.append(
            _find_pivot_edges(pairs, candidates, similarity).toDF("node", "root")
        )
    block_pairs = _replicate_to_block_pairs(assignments, candidates, scratch).groupBy(
        "host", "low", "high"
    )
    return union_all(
        [*edge_dfs, block_pairs.applyInArrow(compare_blocks, "node long, root long")]
    )


def _prune_hot_buckets(
    assignments: DataFrame,
    hot_keys: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Replace most assignments for hot ``host`` keys with a small set of candidate pairs."""
    hot_rows = assignments.join(hot_keys, "host", "left_semi")
    texts = (
        hot_rows.select("node", "root")
        .distinct()
        .join(candidates.drop("sketch"), "node")
    )
    frequency_index = ShingleFrequencyIndex(texts, similarity, scratch)
    is_distinctive = (F.col("role") == _GUEST) & F.col("is_distinctive")
    role = F.when(is_distinctive, _DISTINCTIVE).otherwise(F.col("role"))
    retained = hot_rows.join(frequency_index.mostly_common(), "node").withColumn(
        "role", role
    )
    pruned = assignments.join(hot_keys, "host", "left_anti").unionByName(
        retained.select(assignments.columns)
    )
    return scratch.stash(pruned), frequency_index.likely_pairs()


def _replicate_to_block_pairs(
    assignments: DataFrame, candidates: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Replicate texts to block pairs ``(low, high)`` so that every required comparison is covered.

    The blocks of each ``host`` form a ring ordered by role. Each text is replicated around the
    ring, starting after the blocks it can skip. This avoids comparing a large component with
    itself.
    """
    role, total = F.col("role"), F.col("total")
    role_sizes = (
        F.sum(F.when(role == role_id, F.col("share")).otherwise(0))
        for role_id in _ROLES
    )
    offsets = [*accumulate(map(F.ceil, role_sizes), initial=F.lit(0))]
    rings = assignments.groupBy("host").agg(
        F.array(*offsets).alias("edges"), offsets[-1].alias("total")
    )
    start = F.col("edges")[role]
    stop = F.col("edges")[role + 1]
    block = start + F.pmod(F.xxhash64("node"), stop - start)
    # Block pairs also compare within each block, so self-pairing is only needed for a single block.
    n_other_blocks = F.greatest(total - 1, F.lit(1))
    first = F.when(role == _GUEST, block + 1).otherwise(stop)
    last = F.when(role == _GUEST, block + n_other_blocks).otherwise(start + total - 1)
    routes = assignments.join(scratch.stash(rings), "host").where(first <= last)
    replicated = routes.join(candidates, "node").withColumn(
        "step", F.explode(F.sequence(first, last))
    )
    other_block = F.col("step") % total
    return replicated.select(
        "host",
        F.least(block, other_block).alias("low"),
        F.greatest(block, other_block).alias("high"),
        "root",
        "sketch",
        "text",
    )


def _label_components(
    nodes: DataFrame, roots: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Label each distinct text with its component's smallest ``doc_id`` and flag that id's text."""
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "digest")
    nodes_with_root = _with_root(
        nodes.select("node", "digest", "doc_id", "n_shingles"), roots
    )
    canonical = scratch.stash(
        nodes_with_root.groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    return nodes_with_root.join(canonical, "root").select(
        "digest",
        "n_shingles",
        F.col("first.doc_id").alias("first_id"),
        (F.col("first.digest") == F.col("digest")).alias("is_first_text"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Assign documents to near-duplicate groups and mark the smallest id in each as ``kept``."""
    docs = read_documents(spark, data_dir)
    return group_near_duplicates(docs, SimilarityConfig(shingle_words))
