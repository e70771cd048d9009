"""Impute card payment categories from the amount and the account's payment history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofre.functions.times import timestamp_literal
from cofre.operators.skew import join_skew_aware
from cofre.plans.marts.staging import Staging
from cofre.runtime import stash

TRAINED_BEFORE = datetime(2024, 10, 1, tzinfo=UTC)
# Amounts are binned into log-scale bands of this width; a decimal(10,2) spans fewer than 80 bands.
BAND_WIDTH = 0.25
# Pseudo-count of the bank-wide category distribution, used to smooth each account's counts.
PRIOR_PAYMENTS = 2.0


def predict_categories(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to staged payments using a naive Bayes model.

    A category's score is (account's payment count in it + prior) * P(amount band | category).
    For categories the account has never used, the count is 0 and none can outscore the band's most
    frequent category. Comparing that with the account's own categories gives the overall argmax.
    """
    band = F.coalesce(
        F.floor(F.log1p(F.abs("valor_transacao")) / BAND_WIDTH), F.lit(-1)
    )
    training_df = training_df.withColumn("band", band)
    scoring_df = scoring_df.withColumn("band", band)

    counts = stash(training_df.groupBy("categoria", "band").count())
    category_total = F.sum("count").over(Window.partitionBy("categoria"))
    band_stats = counts.withColumns(
        {
            "likelihood": F.col("count") / category_total,
            "prior": PRIOR_PAYMENTS
            * F.col("count")
            / counts.agg(F.sum("count")).scalar(),
        }
    )

    def get_top_category(score):
        return F.max(F.struct(score.alias("score"), "categoria"))

    account_counts = training_df.groupBy("user_id", "categoria").agg(
        F.count("*").alias("uses")
    )
    candidates = (
        scoring_df.select("user_id", "band").distinct().join(account_counts, "user_id")
    )
    account_predictions = (
        join_skew_aware(
            candidates,
            band_stats,
            ["categoria", "band"],
            spread_by="user_id",
            how="inner",
        )
        .groupBy("user_id", "band")
        .agg(
            get_top_category(
                F.col("uses") * F.col("likelihood") + F.col("prior")
            ).alias("own")
        )
    )
    # One row per band, so this is always small enough to broadcast.
    band_modes = band_stats.groupBy("band").agg(
        get_top_category(F.col("prior")).alias("favourite")
    )
    category_counts = counts.groupBy("categoria").agg(F.sum("count").alias("size"))
    global_mode = category_counts.agg(
        get_top_category(F.col("size"))["categoria"]
    ).scalar()
    prediction = F.coalesce(F.greatest("own", "favourite")["categoria"], global_mode)
    return (
        join_skew_aware(
            scoring_df,
            account_predictions,
            ["user_id", "band"],
            spread_by="transaction_id",
        )
        .join(F.broadcast(band_modes), "band", "left")
        .withColumn("predicted_category", prediction)
        .drop("band", "own", "favourite")
    )


def card_category_imputation(
    spark: SparkSession, data_dir: str, trained_before: datetime = TRAINED_BEFORE
) -> DataFrame:
    """Impute missing card categories and predict recent payments' categories as a holdout test."""
    cards = Staging.of_extract(spark, data_dir).cards
    is_training = F.isnotnull("categoria") & (
        F.col("data_transacao") < timestamp_literal(trained_before)
    )
    scoring_df = cards.where(~is_training.eqNullSafe(True))
    predictions = predict_categories(cards.where(is_training), scoring_df)
    return predictions.select("transaction_id", "categoria", "predicted_category")
