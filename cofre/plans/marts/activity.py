"""A unified customer activity ledger of loans, investments and card transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofre.operators.frames import union_all
from cofre.plans.marts.models import is_active
from cofre.settings import ACTIVITY_TABLES, LOANS
from cofre.sources.extract import Source

# The KPI total to which each activity table contributes.
KPI_BY_TABLE = {
    "investments": "total_investido",
    "loans": "total_divida_ativa",
    "card_transactions": "gastos_totais_cartao",
}

# The free-text column that classifies the rows of each activity table.
LABEL_COLUMNS = {
    "loans": "status",
    "investments": "type",
    "card_transactions": "category",
}


def build_activity_ledger(source: Source) -> DataFrame:
    """Union the activity tables into a common schema.

    The columns are ``table_name``, ``id``, ``user_id``, ``amount``, ``event_time``, ``label`` (the
    status, type or category) and ``in_kpi``, which is true for active loans and all non-loan rows.
    """
    return union_all(
        source(spec.name).select(
            F.lit(spec.name).alias("table_name"),
            "id",
            "user_id",
            "amount",
            F.col(spec.timestamp_column).alias("event_time"),
            F.col(LABEL_COLUMNS[spec.name]).alias("label"),
            (is_active() if spec.name == LOANS.name else F.lit(True)).alias("in_kpi"),
        )
        for spec in ACTIVITY_TABLES
    )


def amount_from(table_name: str) -> Column:
    """Return the amount for ledger rows from the given table, and null for all other rows."""
    return F.when(F.col("table_name") == table_name, F.col("amount"))
