"""Point-in-time applicant features for loan applications."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.money import to_money
from cofre.functions.times import (
    DAY,
    MICROSECOND,
    shift_timestamp,
    utc_date,
    utc_midnight,
)
from cofre.operators.frames import union_all
from cofre.operators.ordered import OrderedGroups, RunningMax, RunningSum
from cofre.plans.marts.staging import Staging

CARD_LOOKBACK = timedelta(days=90)

# Timeline event kinds: three update an account's running totals, and two markers sample them.
_INVESTMENT, _LOAN, _PAYMENT, _PERIOD_START, _APPLICATION = range(5)


def build_application_features(staging: Staging) -> DataFrame:
    """Build features per ``loan_id`` using only activity dated strictly before the application.

    Joining loans to their account's history would fan out for high-volume accounts. Instead, each
    loan samples the account's running totals at application time and at the start of the card
    lookback window. The difference between the two is the activity within the window.
    """

    def when_kind(kind: int, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    def get_application_value(column: str) -> Column:
        return F.max(when_kind(_APPLICATION, F.col(column)))

    def get_lookback_total(column: str) -> Column:
        return get_application_value(column) - F.max(
            when_kind(_PERIOD_START, F.col(column))
        )

    running_totals = OrderedGroups.of(
        _build_timeline(staging), ["user_id"], ["at"]
    ).measure(
        invested=RunningSum(when_kind(_INVESTMENT, F.col("amount"))),
        loans=RunningSum(when_kind(_LOAN, F.lit(1))),
        payments=RunningSum(when_kind(_PAYMENT, F.lit(1))),
        spend=RunningSum(when_kind(_PAYMENT, F.col("amount"))),
        last_payment=RunningMax(
            when_kind(_PAYMENT, shift_timestamp("at", -MICROSECOND))
        ),
    )
    markers = running_totals.rows().where(
        F.col("kind").isin(_PERIOD_START, _APPLICATION)
    )
    return markers.groupBy(F.col("id").alias("loan_id")).agg(
        to_money(get_application_value("invested")).alias("invested_before"),
        get_application_value("loans").alias("earlier_loans"),
        get_lookback_total("payments").alias("card_count_90d"),
        to_money(get_lookback_total("spend")).alias("card_spend_90d"),
        get_application_value("last_payment").alias("last_card_at"),
    )


def _build_timeline(staging: Staging) -> DataFrame:
    """Union all activity events, at their effective timestamps, with each loan's marker events."""

    def to_events(
        df: DataFrame, kind: int, id_col: str, ts: Column, amount_col: str
    ) -> DataFrame:
        columns = {
            "kind": F.lit(kind),
            "id": F.col(id_col),
            "at": ts,
            "amount": F.col(amount_col),
        }
        return df.select(
            "user_id", *(value.alias(name) for name, value in columns.items())
        )

    def build_loan_events(kind: int, offset: timedelta) -> DataFrame:
        ts = shift_timestamp("data_solicitacao", offset)
        return to_events(staging.loans, kind, "loan_id", ts, "valor_emprestimo")

    next_day = shift_timestamp(utc_midnight(utc_date("data_investimento")), DAY)
    after_payment = shift_timestamp("data_transacao", MICROSECOND)
    activity = [
        to_events(
            staging.investments,
            _INVESTMENT,
            "investment_id",
            next_day,
            "valor_investido",
        ),
        to_events(
            staging.cards, _PAYMENT, "transaction_id", after_payment, "valor_transacao"
        ),
        build_loan_events(_LOAN, MICROSECOND),
    ]
    markers = [
        build_loan_events(_PERIOD_START, -CARD_LOOKBACK),
        build_loan_events(_APPLICATION, timedelta(0)),
    ]
    return union_all([union_all(activity).dropna(subset=["user_id", "at"]), *markers])


def loan_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each loan with its applicant's investments, loans and card use at application time."""
    return build_application_features(Staging.of_extract(spark, data_dir))
