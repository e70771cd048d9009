"""Forecast each customer's card spend for the next quarter."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.money import to_money
from cofre.functions.times import utc_date, utc_midnight
from cofre.plans.learning.features import feature_array, fit_linear_score, log_size
from cofre.plans.marts.staging import Staging
from cofre.runtime import stash

QUARTER_START = date(2024, 10, 1)
HISTORY_DAYS = (30, 91, 182, 365)
# Cap forecasts so that they fit in a money column.
_LOG_MAX_FORECAST = math.log(1e18)


def build_spend_examples(staging: Staging, quarter_start: date) -> DataFrame:
    """Build each customer's ``features`` and ``actual_spend`` for the given and previous quarters.

    Features cover the year preceding each quarter. ``is_past`` flags the previous quarter.
    """
    is_past = F.explode(F.lit([True, False]))
    period_start = F.add_months(
        F.lit(quarter_start), F.when(F.col("is_past"), -3).otherwise(0)
    )
    txn_date = utc_date("data_transacao")
    amount = F.col("valor_transacao")
    lookback_days = max(HISTORY_DAYS)
    age_days = F.datediff(period_start, txn_date)
    history_aggs = {
        f"{agg_func.__name__}_{days}d": agg_func(
            F.when(age_days.between(1, days), amount)
        )
        for days in HISTORY_DAYS
        for agg_func in (F.sum, F.count)
    }
    history_start = utc_midnight(
        F.date_sub(F.add_months(F.lit(quarter_start), -3), lookback_days)
    )
    purchases = (
        staging.cards.where((amount > 0) & (F.col("data_transacao") >= history_start))
        .withColumn("is_past", is_past)
        .where((age_days <= lookback_days) & (txn_date < F.add_months(period_start, 3)))
        .groupBy("user_id", "is_past")
        .agg(
            *(expr.alias(name) for name, expr in history_aggs.items()),
            F.min(F.when(age_days > 0, age_days)).alias("quiet_days"),
            F.sum(F.when(age_days <= 0, amount)).alias("actual_spend"),
        )
    )
    tenure = F.datediff(period_start, utc_date("data_cadastro"))
    customers = staging.users.withColumn("is_past", is_past).where(tenure > 0)
    capped_durations = [
        F.least(days, F.lit(lookback_days)) for days in (F.col("quiet_days"), tenure)
    ]
    return customers.join(purchases, ["user_id", "is_past"], "left").select(
        "user_id",
        "is_past",
        feature_array(*map(log_size, [*history_aggs, *capped_durations])),
        to_money("actual_spend").alias("actual_spend"),
    )


def card_spend_forecast(
    spark: SparkSession, data_dir: str, quarter_start: date = QUARTER_START
) -> DataFrame:
    """Return each customer's predicted and actual card spend for a quarter.

    A ridge regression on log-transformed values is trained to predict the previous quarter's spend
    from its preceding history. No data from the forecast quarter or later leaks into the model.
    """
    examples = stash(
        build_spend_examples(Staging.of_extract(spark, data_dir), quarter_start)
    )
    training_df = examples.where("is_past")
    scoring_df = examples.where(~F.col("is_past"))
    log_spend = F.lit(0.0)
    if not training_df.isEmpty():
        estimator = LinearRegression(solver="normal", regParam=0.01)
        score = fit_linear_score(estimator, training_df, log_size("actual_spend"))
        log_spend = F.least(F.greatest(score, F.lit(0.0)), F.lit(_LOG_MAX_FORECAST))
    return scoring_df.select(
        "user_id", F.expm1(log_spend).alias("predicted_spend"), "actual_spend"
    )
