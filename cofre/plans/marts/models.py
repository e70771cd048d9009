"""Business logic for the marts, implemented as DataFrame transformations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofre.functions.money import to_money, money_sum
from cofre.operators.skew import join_skew_aware
from cofre.plans.marts.staging import Staging

# Customers who have invested more than this are in the high-income segment.
HIGH_INCOME_THRESHOLD = 50_000
HIGH_INCOME = "Alta Renda"
RETAIL = "Varejo"

KPI_TOTALS = ("total_investido", "total_divida_ativa", "gastos_totais_cartao")


def is_active() -> Column:
    """Return whether a loan counts as debt, by exact status match. Defaulted loans are excluded."""
    return F.col("status") == "active"


def is_defaulted() -> Column:
    """Return whether a loan is in default. A null status evaluates to false."""
    return F.col("status").eqNullSafe("defaulted")


def net_balance() -> Column:
    """Return total investments minus active debt. Card spend is excluded."""
    return to_money(F.col("total_investido") - F.col("total_divida_ativa"))


def customer_segment(threshold: int = HIGH_INCOME_THRESHOLD) -> Column:
    """Derive a customer's segment from their total investments."""
    return F.when(F.col("total_investido") > threshold, HIGH_INCOME).otherwise(RETAIL)


def with_balance_and_segment(kpi_df: DataFrame) -> DataFrame:
    """Add ``saldo_liquido`` and ``segmento_cliente`` to the KPI rows."""
    return kpi_df.withColumns(
        {"saldo_liquido": net_balance(), "segmento_cliente": customer_segment()}
    )


def investment_totals(investments: DataFrame) -> DataFrame:
    """Compute ``total_investido`` per ``user_id`` with investments."""
    return _sum_by_user(investments, "valor_investido", "total_investido")


def active_debt_totals(loans: DataFrame) -> DataFrame:
    """Compute ``total_divida_ativa``, excluding interest, per ``user_id`` with active loans."""
    return _sum_by_user(
        loans.where(is_active()), "valor_emprestimo", "total_divida_ativa"
    )


def card_spend_totals(cards: DataFrame) -> DataFrame:
    """Compute ``gastos_totais_cartao``, net of refunds, per ``user_id`` with card transactions."""
    return _sum_by_user(cards, "valor_transacao", "gastos_totais_cartao")


def _sum_by_user(df: DataFrame, amount_column: str, total_column: str) -> DataFrame:
    non_null_df = df.where(F.col("user_id").isNotNull())
    return non_null_df.groupBy("user_id").agg(
        money_sum(amount_column).alias(total_column)
    )


def with_totals(customers: DataFrame, *totals: DataFrame) -> DataFrame:
    """Left join per-user totals to customers, filling missing amounts with 0.

    Totals are aggregated before the join, so hot keys are reduced to one row per task and all
    joins reuse the same partitioning by ``user_id``.
    """
    for totals_df in totals:
        amounts = {
            column: to_money(column)
            for column in totals_df.columns
            if column != "user_id"
        }
        customers = customers.join(totals_df, "user_id", "left").withColumns(amounts)
    return customers


def build_customer_segments(staging: Staging) -> DataFrame:
    """Compute ``total_investido`` and ``segmento_cliente`` for every customer."""
    totals_df = with_totals(
        staging.users.select("user_id"), investment_totals(staging.investments)
    )
    return totals_df.withColumn("segmento_cliente", customer_segment())


def build_customer_holdings(staging: Staging) -> DataFrame:
    """Build the KPI table without card spend, so jobs can avoid scanning the largest table."""
    return with_totals(
        staging.users.select("user_id", "nome_completo"),
        investment_totals(staging.investments),
        active_debt_totals(staging.loans),
    )


def customer_kpis(staging: Staging) -> DataFrame:
    """Compute the three KPI totals for every customer, excluding activity of unknown customers."""
    return with_totals(
        build_customer_holdings(staging), card_spend_totals(staging.cards)
    )


def build_customer_dimension(users: DataFrame) -> DataFrame:
    """Return one row per staged customer, without history or deduplication."""
    return users.select("user_id", "nome_completo", "email", "data_cadastro")


def build_credit_facts(loans: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich every loan with a default flag and the customer's name (null if unmatched)."""
    customer_names = users.select("user_id", "nome_completo")
    return join_skew_aware(
        loans, customer_names, ["user_id"], spread_by="loan_id"
    ).select(
        "loan_id",
        "user_id",
        "nome_completo",
        "valor_emprestimo",
        "taxa_juros",
        "status",
        is_defaulted().alias("is_inadimplente"),
        "data_solicitacao",
    )
