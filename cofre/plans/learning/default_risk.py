"""Loan default probability, predicted from features available at application time."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.times import timestamp_literal, utc_date
from cofre.operators.skew import join_skew_aware
from cofre.plans.credit.applications import build_application_features
from cofre.plans.learning.features import feature_array, fit_linear_score, log_size
from cofre.plans.marts.models import is_defaulted
from cofre.plans.marts.staging import Staging
from cofre.runtime import stash

SCORED_FROM = datetime(2024, 1, 1, tzinfo=UTC)
# Rates of 0 or above this percentage are placeholders and are treated as missing.
MAX_VALID_INTEREST_RATE = 100


def build_application_vectors(staging: Staging) -> DataFrame:
    """Return each loan's application time, ``features`` and ``outcome`` (null unless closed)."""
    signups = staging.users.select("user_id", "data_cadastro")
    loans = join_skew_aware(staging.loans, signups, ["user_id"], spread_by="loan_id")
    loans = loans.join(build_application_features(staging), "loan_id")
    amount = F.when(F.col("valor_emprestimo") > 0, F.col("valor_emprestimo"))
    rate = F.col("taxa_juros")
    rate = F.when((rate > 0) & (rate <= MAX_VALID_INTEREST_RATE), rate)
    tenure = F.datediff(utc_date("data_solicitacao"), utc_date("data_cadastro"))
    invested_amount = F.when(F.col("invested_before") > 0, F.col("invested_before"))
    nullable_features = (amount, rate, tenure, invested_amount)
    features = feature_array(
        *map(log_size, (*nullable_features, "card_count_90d", "card_spend_90d")),
        *map(F.isnull, nullable_features),
    )
    outcome = F.when(F.col("status").isin("defaulted", "paid"), is_defaulted())
    return loans.select(
        "loan_id", "data_solicitacao", features, outcome.alias("outcome")
    )


def default_risk_scores(
    spark: SparkSession, data_dir: str, scored_from: datetime = SCORED_FROM
) -> DataFrame:
    """Train a default model on closed loans requested before ``scored_from`` and score newer loans.

    The model is a logistic regression. If the training set does not contain both classes, every
    loan is assigned the Laplace-smoothed default rate instead.
    """
    loans = stash(build_application_vectors(Staging.of_extract(spark, data_dir)))
    in_scoring_period = F.col("data_solicitacao") >= timestamp_literal(scored_from)
    training_df = loans.where(~in_scoring_period & F.isnotnull("outcome"))
    num_examples, num_defaults = training_df.agg(
        F.count("*"), F.count_if("outcome")
    ).collect()[0]
    if 0 < num_defaults < num_examples:
        estimator = LogisticRegression(regParam=1 / num_examples, tol=1e-4)
        probability = 1 / (
            1 + F.exp(-fit_linear_score(estimator, training_df, F.col("outcome")))
        )
    else:
        probability = F.lit((num_defaults + 1) / (num_examples + 2))
    scoring_df = loans.where(in_scoring_period)
    return scoring_df.select(
        "loan_id", probability.alias("default_probability"), "outcome"
    )
