"""The staging layer: raw tables with columns renamed to their business names."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.sources.extract import Extract, Source

VIEW_NAMES = {
    "users": "stg_users",
    "loans": "stg_loans",
    "investments": "stg_investments",
    "card_transactions": "stg_cards",
}
# Raw-to-staging column name mapping for each table.
STAGING_COLUMN_MAPPINGS = {
    "users": {
        "id": "user_id",
        "name": "nome_completo",
        "email": "email",
        "created_at": "data_cadastro",
    },
    "loans": {
        "id": "loan_id",
        "user_id": "user_id",
        "amount": "valor_emprestimo",
        "status": "status",
        "interest_rate": "taxa_juros",
        "created_at": "data_solicitacao",
    },
    "investments": {
        "id": "investment_id",
        "user_id": "user_id",
        "type": "tipo_investimento",
        "amount": "valor_investido",
        "date_invested": "data_investimento",
    },
    "card_transactions": {
        "id": "transaction_id",
        "user_id": "user_id",
        "amount": "valor_transacao",
        "category": "categoria",
        "transaction_date": "data_transacao",
    },
}


def rename_to_staging_columns(table: str, df: DataFrame) -> DataFrame:
    """Rename a raw table's columns to their staging names, leaving rows and values unchanged."""
    return df.select(
        [
            F.col(raw).alias(alias)
            for raw, alias in STAGING_COLUMN_MAPPINGS[table].items()
        ]
    )


@dataclass(frozen=True)
class Staging:
    """The four staging views over a source of raw tables, each loaded lazily on first access."""

    raw: Source

    @classmethod
    def of_extract(cls, spark: SparkSession, data_dir: str) -> "Staging":
        """Create staging views that use an extract directory as the raw layer."""
        return cls(Extract(spark, data_dir).table)

    @cached_property
    def users(self) -> DataFrame:
        return rename_to_staging_columns("users", self.raw("users"))

    @cached_property
    def loans(self) -> DataFrame:
        return rename_to_staging_columns("loans", self.raw("loans"))

    @cached_property
    def investments(self) -> DataFrame:
        return rename_to_staging_columns("investments", self.raw("investments"))

    @cached_property
    def cards(self) -> DataFrame:
        return rename_to_staging_columns(
            "card_transactions", self.raw("card_transactions")
        )

    def views(self) -> dict[str, DataFrame]:
        """Return all four staging views, keyed by published view name."""
        return {
            view: rename_to_staging_columns(table, self.raw(table))
            for table, view in VIEW_NAMES.items()
        }


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged customers."""
    return Staging.of_extract(spark, data_dir).users


def stg_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged loans."""
    return Staging.of_extract(spark, data_dir).loans


def stg_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged investments."""
    return Staging.of_extract(spark, data_dir).investments


def stg_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged card transactions."""
    return Staging.of_extract(spark, data_dir).cards
