"""Behavioural customer segmentation based on card payment categories."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofre.operators.ordered import OrderedGroups, RunningSum
from cofre.operators.skew import join_skew_aware
from cofre.plans.learning.features import sparse_vector
from cofre.plans.marts.staging import Staging
from cofre.runtime import concurrently, stash

MIN_TRANSACTIONS = 10
RESTARTS = 4


def build_category_profiles(staging: Staging) -> DataFrame:
    """Compute the ``share`` of payments per category for customers meeting ``MIN_TRANSACTIONS``."""
    return (
        staging.cards.where(F.isnotnull("categoria"))
        .groupBy("user_id", "categoria")
        .count()
        .join(staging.users, "user_id", "left_semi")
        .withColumn("transactions", F.sum("count").over(Window.partitionBy("user_id")))
        .where(F.col("transactions") >= MIN_TRANSACTIONS)
        .withColumn("share", F.col("count") / F.col("transactions"))
        .drop("count")
    )


def assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Assign each customer a ``cluster_id`` using k-means on sparse vectors of category shares."""
    categories = stash(profiles.select("categoria").distinct())
    num_categories = categories.count()
    if not num_categories:
        return profiles.select("user_id", F.lit(0).alias("cluster_id"))
    numbered = OrderedGroups.of(categories, [], ["categoria"]).measure(
        number=RunningSum(F.lit(1))
    )
    category_indices = stash(
        numbered.rows().select("categoria", (F.col("number") - 1).alias("axis"))
    )
    entries = F.sort_array(F.collect_list(F.struct("axis", "share")))
    features_df = stash(
        join_skew_aware(profiles, category_indices, ["categoria"], spread_by="user_id")
        .groupBy("user_id")
        .agg(
            sparse_vector(num_categories, entries["axis"], entries["share"]).alias(
                "features"
            )
        )
    )
    return (
        fit_best_k_means(features_df, clusters).transform(features_df).drop("features")
    )


def fit_best_k_means(features_df: DataFrame, clusters: int) -> KMeansModel:
    """Return the lowest-cost model across seeds, as one fit often ends in a poor local optimum."""
    estimators = [
        KMeans(k=clusters, maxIter=30, seed=seed, predictionCol="cluster_id")
        for seed in range(RESTARTS)
    ]
    with concurrently(features_df.sparkSession) as submit:
        futures = [submit(estimator.fit, features_df) for estimator in estimators]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )


def compute_centroid_distances(clustered_profiles: DataFrame) -> DataFrame:
    """Compute each customer's squared distance to their cluster centroid over all categories.

    The expansion ``|p|^2 - 2 p.m + |m|^2`` only needs rows for the categories the customer uses.
    """
    share = F.col("share")
    mean = F.col("mean")
    cluster_window = Window.partitionBy("cluster_id")
    # Each profile sums to 1, so the sum of a cluster's shares equals the cluster size.
    centroids = stash(
        clustered_profiles.groupBy("cluster_id", "categoria")
        .agg((F.sum(share) / F.sum(F.sum(share)).over(cluster_window)).alias("mean"))
        .withColumn("norm", F.sum(mean * mean).over(cluster_window))
    )
    distance_sq = F.sum(share * (share - 2 * mean)) + F.max("norm")
    return (
        join_skew_aware(
            clustered_profiles,
            centroids,
            ["cluster_id", "categoria"],
            spread_by="user_id",
        )
        .groupBy("user_id", "transactions", "cluster_id")
        .agg(F.greatest(distance_sq, F.lit(0.0)).alias("distance_sq"))
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster customers by card category shares and compute their squared centroid distances."""
    profiles = stash(build_category_profiles(Staging.of_extract(spark, data_dir)))
    return compute_centroid_distances(
        profiles.join(assign_clusters(profiles, clusters), "user_id")
    )
