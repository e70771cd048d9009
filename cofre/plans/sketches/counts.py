"""Distinct account counts and heavy hitters, computed with fixed-size sketches."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.times import utc_date
from cofre.plans.marts.staging import Staging
from cofre.runtime import stash
from cofre.warehouse import Warehouse

# 2**14 HyperLogLog registers take 16 KB and give a standard error of about 0.8%.
SKETCH_PRECISION = 14
TRAILING_DAYS = 30
# At most about one in this many accounts collides with a heavy hitter and needs an exact count.
BUCKETS_PER_HEAVY_ACCOUNT = 64


def build_daily_sketches(cards: DataFrame) -> DataFrame:
    """Compute each day's transaction count and a HyperLogLog ``sketch`` of its active accounts."""
    return (
        cards.dropna(subset=["user_id", "data_transacao"])
        .groupBy(utc_date("data_transacao").alias("activity_date"))
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_active_accounts(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate distinct accounts in an inclusive date range without rescanning transactions."""
    sketches_in_range = sketches.where(
        F.col("activity_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).collect()[0][0]


def approx_active_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate daily and trailing 30-day counts of card users from stored daily sketches."""
    table = Warehouse.open(spark, warehouse_dir).table("mart.daily_card_users")
    table.replace(build_daily_sketches(Staging.of_extract(spark, data_dir).cards))
    day = F.col("activity_date")
    period_ends = F.explode(F.sequence(day, F.date_add(day, TRAILING_DAYS - 1)))
    is_period_end = F.col("period_end") == day
    return (
        table.read()
        .withColumn("period_end", period_ends)
        .groupBy("period_end")
        .agg(
            F.max(F.when(is_period_end, F.col("transactions"))).alias("transactions"),
            F.max(F.when(is_period_end, F.hll_sketch_estimate("sketch"))).alias(
                "customers_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers_30d"),
        )
        .where(F.isnotnull("transactions"))
        .withColumnRenamed("period_end", "activity_date")
    )


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: accounts with more than the given share of all card transactions.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must also
    exceed the threshold, so the second pass counts only the accounts in those few buckets. There
    are no false negatives, the counts are exact, and neither pass shuffles a row per account.
    """
    bucket = F.pmod(F.xxhash64("user_id"), math.ceil(BUCKETS_PER_HEAVY_ACCOUNT / share))
    cards = Staging.of_extract(spark, data_dir).cards
    accounts = cards.where(F.isnotnull("user_id")).select(
        "user_id", bucket.alias("bucket")
    )
    bucket_counts = stash(accounts.groupBy("bucket").count())
    total_rows = bucket_counts.agg(F.sum("count")).scalar()
    exceeds_threshold = F.col("count") > total_rows * share
    # Safe to broadcast: fewer than 1 / share buckets can exceed the threshold.
    return (
        accounts.join(
            F.broadcast(bucket_counts.where(exceeds_threshold)), "bucket", "left_semi"
        )
        .groupBy("user_id")
        .count()
        .where(exceeds_threshold)
        .select(
            "user_id",
            F.col("count").alias("estimated_rows"),
            total_rows.alias("total_rows"),
        )
    )
