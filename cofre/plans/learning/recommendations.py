"""Next-product investment recommendations based on peer group portfolios.

Holders of each investment type form a peer group, and all investors form a global group. A type's
score is its average portfolio share in each of the investor's groups, weighted by the investor's
affinity for that group. All holdings contribute and all candidates are scored. Investments are
pre-aggregated by investor and type, so the work per investor is bounded by the number of types.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofre.functions.times import timestamp_literal
from cofre.operators.frames import union_all
from cofre.operators.skew import join_skew_aware
from cofre.plans.marts.staging import Staging
from cofre.runtime import stash

HISTORY_END = datetime(2024, 7, 1, tzinfo=UTC)
# Store shares as integer millionths so that sums and ties do not depend on summation order.
SHARE_SCALE = 1_000_000
# Weight of the global group (all investors), identified by a null ``peer_group``.
GLOBAL_GROUP_WEIGHT = SHARE_SCALE // 20
# Smoothing pseudo-count added to each group's size to down-weight very small groups.
PRIOR_MEMBERS = 5


def build_portfolios(investments: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each type's ``share`` of a customer's investments, by count."""
    share = F.floor(
        SHARE_SCALE
        * F.col("count")
        / F.sum("count").over(Window.partitionBy("user_id"))
    )
    return (
        investments.groupBy("user_id", "tipo_investimento")
        .count()
        .join(users, "user_id", "left_semi")
        .select("user_id", "tipo_investimento", share.alias("share"))
    )


def assign_peer_groups(holdings: DataFrame) -> DataFrame:
    """Return one row per investor and ``peer_group``, with the membership ``weight``."""
    type_groups = holdings.toDF("user_id", "peer_group", "weight")
    global_group = holdings.select(
        "user_id", F.lit(GLOBAL_GROUP_WEIGHT).alias("weight")
    ).distinct()
    return union_all([type_groups, global_group])


def compute_peer_shares(holdings: DataFrame) -> DataFrame:
    """Compute the smoothed ``average_share`` of each investment type held in each peer group."""
    smoothed_total = (
        F.sum("shares").over(Window.partitionBy("peer_group"))
        + PRIOR_MEMBERS * SHARE_SCALE
    )
    return (
        holdings.join(assign_peer_groups(holdings), "user_id")
        .groupBy("peer_group", "tipo_investimento")
        .agg(F.sum("share").alias("shares"))
        .withColumn("average_share", F.col("shares") / smoothed_total)
    )


def recommend_types(
    holdings: DataFrame, peer_shares: DataFrame, offers: int
) -> DataFrame:
    """Return the top-scoring investment types that each investor does not already hold.

    The global group covers every type, so every candidate gets a score.
    """
    members = assign_peer_groups(holdings)
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("score"), "tipo_investimento"
    )
    return (
        join_skew_aware(
            members,
            peer_shares,
            ["peer_group"],
            spread_by="user_id",
            how="inner",
            match_nulls=True,
        )
        .groupBy("user_id", "tipo_investimento")
        .agg(F.sum(F.floor(F.col("weight") * F.col("average_share"))).alias("score"))
        .join(holdings, ["user_id", "tipo_investimento"], "left_anti")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= offers)
        .select("user_id", "rank_no", "tipo_investimento")
    )


def investment_recommendations(
    spark: SparkSession,
    data_dir: str,
    history_end: datetime = HISTORY_END,
    offers: int = 3,
) -> DataFrame:
    """Recommend product types to each investor based on the holdings of similar investors."""
    staging = Staging.of_extract(spark, data_dir)
    history = staging.investments.where(
        F.isnotnull("tipo_investimento")
        & (F.col("data_investimento") < timestamp_literal(history_end))
    )
    holdings = stash(build_portfolios(history, staging.users))
    return recommend_types(holdings, stash(compute_peer_shares(holdings)), offers)
