"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in few iterations even for long chains, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofre.operators.frames import union_all
from cofre.operators.skew import join_skew_aware
from cofre.runtime import ScratchSpace


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest ID in its component.

    That ID is returned as ``root``. Root nodes have no row of their own.
    """
    src_col, dst_col = pairs_df.columns
    scratch = ScratchSpace(pairs_df.sparkSession)
    edges_df = scratch.stash(
        pairs_df.select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .where(F.col("node") != F.col("root"))
        .distinct()
    )
    while not _is_star_forest(edges_df):
        with scratch as previous_scratch:
            scratch = ScratchSpace(pairs_df.sparkSession)
            edges_df = scratch.stash(
                _small_star(previous_scratch.stash(_large_star(edges_df)))
            )
    return edges_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the smallest neighbour of each node that has a neighbour with a lower ID."""
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if lower."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = join_skew_aware(edges_df, min_neighbours_df, ["root"], spread_by="node")
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbours to the smallest of them."""
    joined_df = join_skew_aware(
        edges_df, _find_min_neighbours(edges_df), ["node"], spread_by="root"
    )
    upper_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        upper_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a lower ID has degree 1."""
    endpoints_df = union_all(
        [
            edges_df.select("node", F.lit(True).alias("down")),
            edges_df.select(F.col("root").alias("node")),
        ]
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"), F.count("down").alias("down")
    )
    return degrees_df.where((F.col("down") > 0) & (F.col("edges") > 1)).isEmpty()
