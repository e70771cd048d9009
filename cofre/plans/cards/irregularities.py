"""Card payment anomalies that the key tests do not catch: duplicate charges and outliers."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.money import to_money
from cofre.functions.times import MICROSECOND
from cofre.operators.ordered import OrderedGroups, Lag
from cofre.operators.quantiles import exact_quantiles
from cofre.operators.skew import join_skew_aware
from cofre.plans.marts.staging import Staging
from cofre.runtime import stash

DOUBLE_CHARGE_GAP = timedelta(seconds=60)
# An amount more than this many interquartile ranges above the third quartile is an outlier.
OUTLIER_IQR_MULTIPLIER = 3


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = Staging.of_extract(spark, data_dir).cards.withColumnRenamed(
        "valor_transacao", "amount"
    )
    return cards.where(F.col("amount") > 0)


def duplicate_card_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat purchases with the same account, amount and category within a minute."""
    purchases = (
        _read_purchases(spark, data_dir)
        .dropna(subset=["user_id", "data_transacao"])
        .withColumn("micros", F.unix_micros("data_transacao"))
        .drop("data_transacao")
    )
    with_previous = OrderedGroups.of(
        purchases, ["user_id", "amount", "categoria"], ["micros", "transaction_id"]
    ).measure(previous_id=Lag("transaction_id"), previous_micros=Lag("micros"))
    gap = F.col("micros") - F.col("previous_micros")
    return (
        with_previous.rows()
        .where(gap <= DOUBLE_CHARGE_GAP // MICROSECOND)
        .select(
            "transaction_id",
            "previous_id",
            "user_id",
            "amount",
            gap.alias("gap_micros"),
        )
    )


def card_spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases above their category's IQR outlier threshold, using exact quartiles."""
    purchases = _read_purchases(spark, data_dir)
    quartiles = exact_quantiles(
        purchases, ["categoria"], "amount", q1=Fraction(1, 4), q3=Fraction(3, 4)
    )
    upper_bound = to_money(
        F.col("q3") + OUTLIER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    )
    # Materialise the bounds so their size is known; if small, the join does not shuffle purchases.
    bounds = stash(quartiles.select("categoria", upper_bound.alias("upper_bound")))
    return (
        join_skew_aware(
            purchases,
            bounds,
            ["categoria"],
            spread_by="transaction_id",
            match_nulls=True,
        )
        .where(F.col("amount") > F.col("upper_bound"))
        .select("transaction_id", "user_id", "categoria", "amount", "upper_bound")
    )
