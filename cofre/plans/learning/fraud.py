"""Card payment anomaly scores based on each account's amount, category and velocity baselines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofre.functions.text import fold_text
from cofre.operators.ordered import OrderedGroups, Lag
from cofre.operators.skew import join_skew_aware
from cofre.plans.marts.staging import Staging
from cofre.runtime import stash

# The velocity signal is 0 for gaps of at least this many minutes and increases for shorter gaps.
VELOCITY_WINDOW_MINUTES = 60
# Pseudo-count of the bank-wide prior in each account's profile, so that accounts with little
# history are scored against the bank-wide baseline.
PRIOR_PAYMENTS = 5.0
# Standard deviation floors for log amounts within a category and for a signal within an account.
MIN_AMOUNT_SPREAD = 0.25
MIN_ACCOUNT_SPREAD = 0.5
# Total surprisal at which the fraud score equals 0.5.
HALF_SCORE_SURPRISAL = 8.0

_SIGNALS = ("size", "pace")


def with_signals(cards: DataFrame) -> DataFrame:
    """Compute payment signals, scaled so 0 is the bank-wide baseline and 1 a typical deviation.

    ``size`` is the z-score of the log amount within its category. ``pace`` is a velocity signal
    that increases as the gap since the account's previous payment shrinks. Each is null if its
    inputs are missing. Categories are normalised so spelling variants are not scored as rare.
    """
    cards = cards.withColumn("categoria", F.nullif(fold_text("categoria"), F.lit("")))
    log_amount = F.log1p(F.abs("valor_transacao"))
    category_stats = stash(
        cards.groupBy("categoria").agg(
            F.count("*").alias("category_payments"),
            F.avg(log_amount).alias("usual"),
            F.greatest(F.stddev(log_amount), F.lit(MIN_AMOUNT_SPREAD)).alias("spread"),
        )
    )
    epoch_seconds = F.unix_seconds("data_transacao")
    ordered_groups = OrderedGroups.of(
        cards, ["user_id"], ["data_transacao", "transaction_id"]
    )
    lagged_df = ordered_groups.measure(previous=Lag(epoch_seconds)).rows()
    gap_minutes = (epoch_seconds - F.col("previous")) / 60
    velocity = F.greatest(
        F.log((VELOCITY_WINDOW_MINUTES + 1) / (gap_minutes + 1)), F.lit(0.0)
    )
    total_payments = category_stats.agg(F.sum("category_payments")).scalar()
    return join_skew_aware(
        lagged_df,
        category_stats,
        ["categoria"],
        spread_by="transaction_id",
        match_nulls=True,
    ).select(
        "transaction_id",
        "user_id",
        "categoria",
        ((log_amount - F.col("usual")) / F.col("spread")).alias("size"),
        F.when(F.isnotnull("user_id") & gap_minutes.isNotNull(), velocity).alias(
            "pace"
        ),
        (F.col("category_payments") / total_payments).alias("category_share"),
    )


def _moment_terms(signal: str) -> dict[str, Column]:
    """Return a payment's contribution to a signal's count, sum and sum of squares."""
    value = F.col(signal)
    return {
        f"{signal}_count": value.isNotNull().cast("int"),
        f"{signal}_sum": value,
        f"{signal}_squares": value * value,
    }


def build_account_profiles(payments: DataFrame) -> DataFrame:
    """Count payments per account and category, and add account-level counts and signal moments."""
    moments = {"account_payments": F.count("*")}
    for signal in _SIGNALS:
        moments |= {name: F.sum(term) for name, term in _moment_terms(signal).items()}
    per_category_df = payments.groupBy("user_id", "categoria").agg(
        F.count("*").alias("same_category"),
        *(expr.alias(name) for name, expr in moments.items()),
    )
    account_window = Window.partitionBy("user_id")
    profiles = per_category_df.where(F.isnotnull("user_id"))
    return profiles.withColumns(
        {name: F.sum(name).over(account_window) for name in moments}
    )


def _surprise(signal: str) -> Column:
    """Return half the signal's squared z-score within its account, or 0 if not above the mean.

    Uses leave-one-out statistics so that an outlier cannot inflate its own baseline.
    """
    count, total, sum_squares = (
        F.zeroifnull(F.col(name) - term) for name, term in _moment_terms(signal).items()
    )
    smoothed_count = count + PRIOR_PAYMENTS
    mean = total / smoothed_count
    variance = (sum_squares + PRIOR_PAYMENTS) / smoothed_count - mean * mean
    excess = F.greatest(F.col(signal) - mean, F.lit(0.0))
    return excess * excess / F.greatest(variance, F.lit(MIN_ACCOUNT_SPREAD**2)) / 2


def _category_surprisal() -> Column:
    """Return the negative log of the category's smoothed share of the account's other payments.

    The result is 0 if the category is null.
    """
    category_count = F.zeroifnull(F.col("same_category") - 1) + PRIOR_PAYMENTS * F.col(
        "category_share"
    )
    total_count = F.zeroifnull(F.col("account_payments") - 1) + PRIOR_PAYMENTS
    return F.when(F.isnull("categoria"), 0.0).otherwise(
        F.log(total_count / category_count)
    )


def card_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every card payment for fraud review, from 0 (typical) towards 1 (anomalous).

    The score increases with the sum of three surprisal components, also returned for
    explainability: high amount, rare category and high velocity.
    ``main_reason`` names the largest component and is null when the score is 0.
    """
    payments = stash(with_signals(Staging.of_extract(spark, data_dir).cards))
    profiles = build_account_profiles(payments)
    join_keys = ["user_id", "categoria"]
    surprisals = {
        "amount": _surprise("size"),
        "category": _category_surprisal(),
        "pace": _surprise("pace"),
    }
    columns = {reason: f"{reason}_surprise" for reason in surprisals}
    total = sum(map(F.col, columns.values()))
    reason_structs = (
        F.struct(F.col(c).alias("by"), F.lit(r).alias("reason"))
        for r, c in columns.items()
    )
    return (
        join_skew_aware(
            payments, profiles, join_keys, spread_by="transaction_id", match_nulls=True
        )
        .withColumns(
            {columns[reason]: surprisal for reason, surprisal in surprisals.items()}
        )
        .select(
            "transaction_id",
            "user_id",
            (total / (total + HALF_SCORE_SURPRISAL)).alias("fraud_score"),
            F.when(total > 0, F.greatest(*reason_structs)["reason"]).alias(
                "main_reason"
            ),
            *columns.values(),
        )
    )
