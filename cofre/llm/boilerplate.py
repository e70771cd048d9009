"""Exact overlap bounds that avoid all-pairs comparison of boilerplate-heavy texts.

Pages generated from one template land in the same MinHash buckets, though few are near duplicates.
Rare shingles distinguish them: the overlap of two texts is at most the number of rare shingles they
share plus the smaller of their common shingle counts. A near-duplicate pair therefore either shares
a rare shingle, which narrows the search to a few candidates, or includes a text that is almost
entirely boilerplate.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofre.llm.odd_sketch import SimilarityConfig
from cofre.llm.workers import rebatch_by_bytes, ship_library
from cofre.operators.skew import join_skew_aware
from cofre.runtime import ScratchSpace

# Maximum document frequency of a rare shingle. The value does not affect which pairs match.
RARE_TEXTS = 16


class ShingleFrequencyIndex:
    """Index of rare and common shingles, built from rows of ``node``, ``root`` and ``text``."""

    def __init__(
        self, texts_df: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
    ):
        shingle_sets_df = scratch.stash(_shingle_sets(texts_df, similarity))
        shingles_df = shingle_sets_df.select(
            "node", F.explode("shingles").alias("shingle")
        )
        frequencies_df = shingles_df.groupBy("shingle").count()
        common_df = scratch.stash(
            frequencies_df.where(F.col("count") > RARE_TEXTS).drop("count")
        )
        rare_df = join_skew_aware(
            shingles_df, common_df, ["shingle"], spread_by="node", how="left_anti"
        )
        postings_df = rare_df.groupBy("shingle").agg(
            F.sort_array(F.collect_list("node")).alias("nodes")
        )
        # Group identical posting lists so a shared passage is one row, regardless of its length.
        passages_df = scratch.stash(
            postings_df.groupBy("nodes").agg(F.count("*").alias("rare"))
        )
        self._held = passages_df.withColumn("node", F.explode("nodes"))
        rare_counts_df = self._held.groupBy("node").agg(F.sum("rare").alias("rare"))
        common_count = (F.col("size") - F.zeroifnull("rare")).alias("common")
        profiles_df = shingle_sets_df.join(rare_counts_df, "node", "left").select(
            "node", "root", "size", common_count
        )
        self._profiles = scratch.stash(profiles_df)
        self._similarity = similarity

    def likely_pairs(self) -> DataFrame:
        """Return ``(node, pivot)`` pairs from different clusters that share enough rare shingles."""
        pivot = F.explode(F.filter("nodes", lambda other: other < F.col("node"))).alias(
            "pivot"
        )
        cooccurrences_df = self._held.select("node", pivot, "rare")
        pairs_df = cooccurrences_df.groupBy("node", "pivot").agg(
            F.sum("rare").alias("rare")
        )
        pivots_df = self._profiles.toDF(
            "pivot", "pivot_root", "pivot_size", "pivot_common"
        )
        max_overlap = F.col("rare") + F.least("common", "pivot_common")
        return (
            pairs_df.join(self._profiles, "node")
            .join(pivots_df, "pivot")
            .where(F.col("root") != F.col("pivot_root"))
            .where(
                self._similarity.suffices(
                    max_overlap, F.col("size"), F.col("pivot_size")
                )
            )
            .select("node", "pivot")
        )

    def mostly_common(self) -> DataFrame:
        """Return each ``node`` that could match another on common shingles alone.

        Nodes flagged ``is_distinctive`` have too many rare shingles to match each other that way.
        """
        common_count = F.col("common")
        size = F.col("size")
        meets_threshold = self._similarity.suffices
        is_distinctive = (~meets_threshold(common_count, size, size)).alias(
            "is_distinctive"
        )
        return self._profiles.where(
            meets_threshold(common_count, size, common_count)
        ).select("node", is_distinctive)


def _shingle_sets(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    ship_library(texts_df.sparkSession)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            shingle_sets = [
                hashes.view("int64") for hashes in similarity.hashed_sets(batch["text"])
            ]
            yield batch.select(["node", "root"]).append_column(
                "shingles", pa.array(shingle_sets)
            )

    shingle_sets_df = texts_df.mapInArrow(
        shingle_batches, "node long, root long, shingles array<long>"
    )
    return shingle_sets_df.withColumn("size", F.size("shingles").cast("long"))
