"""The loan book by segment, status, vintage and defaulting customer."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofre.functions.money import to_money, money_sum, safe_divide
from cofre.functions.times import utc_date, utc_month
from cofre.plans.marts.models import (
    build_customer_segments,
    investment_totals,
    is_active,
    is_defaulted,
    with_totals,
)
from cofre.plans.marts.staging import Staging

# Maps each cube dimension to the grouping flag that marks rows where it is rolled up.
_CUBE_DIMENSIONS = {
    "segmento_cliente": "all_segments",
    "status": "all_statuses",
    "loan_year": "all_years",
}


def credit_portfolio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the loan book by customer segment, status and year, with every subtotal."""
    all_statuses = F.grouping("status") == 1
    all_years = F.grouping("loan_year") == 1
    borrower_count = (
        F.when(all_statuses & all_years, F.sum("first_overall"))
        .when(all_statuses, F.sum("first_in_year"))
        .when(all_years, F.sum("first_in_status"))
        .otherwise(F.sum("in_cell"))
    )
    measures = {
        "loan_count": F.sum("loans"),
        "borrowers": borrower_count,
        "principal": money_sum("amount"),
        "weighted_rate": safe_divide(F.sum("weighted_rates"), F.sum("weight")),
    }
    base_aggregates = _aggregate_base_grain(Staging.of_extract(spark, data_dir))
    cube = base_aggregates.cube(*_CUBE_DIMENSIONS).agg(
        *(
            (F.grouping(column) == 1).alias(flag)
            for column, flag in _CUBE_DIMENSIONS.items()
        ),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return cube.select(*_CUBE_DIMENSIONS.values(), *_CUBE_DIMENSIONS, *measures)


def _aggregate_base_grain(staging: Staging) -> DataFrame:
    """Pre-aggregate loans into additive measures per segment, status and year.

    Distinct borrower counts become additive by flagging one cell per borrower: the first overall,
    per year or per status. This avoids shuffling all borrowers once per subtotal. Loans are
    aggregated per borrower first, so a borrower with many loans does not skew the windows.
    """

    def is_first_for_borrower(*partition_cols: str) -> Column:
        window = Window.partitionBy("user_id", *partition_cols).orderBy(
            "status", "loan_year"
        )
        return F.isnotnull("user_id") & (F.row_number().over(window) == 1)

    amount = F.col("valor_emprestimo")
    rate = F.col("taxa_juros")
    weight = F.when(rate.isNotNull() & (amount > 0), amount)
    sums = {
        "loans": F.lit(1),
        "amount": amount,
        "weight": weight,
        "weighted_rates": weight * rate,
    }
    flags = {
        "in_cell": F.isnotnull("user_id"),
        "first_overall": is_first_for_borrower(),
        "first_in_status": is_first_for_borrower("status"),
        "first_in_year": is_first_for_borrower("loan_year"),
    }
    loan_year = F.year(utc_date("data_solicitacao")).alias("loan_year")
    return (
        staging.loans.groupBy("user_id", "status", loan_year)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .join(build_customer_segments(staging), "user_id", "left")
        .fillna({"segmento_cliente": "unknown"})
        .withColumns(flags)
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(F.count_if(f).alias(f) for f in flags),
        )
    )


def default_rate_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default rates across application months and whole-percent interest-rate bands."""
    loans = Staging.of_extract(spark, data_dir).loans
    amount = F.col("valor_emprestimo")
    defaulted = is_defaulted()
    return loans.groupBy(
        utc_month("data_solicitacao").alias("vintage"),
        F.floor("taxa_juros").cast("int").alias("rate_band"),
    ).agg(
        F.count("*").alias("loan_count"),
        F.count_if(defaulted).alias("defaulted_loans"),
        safe_divide(F.count_if(defaulted), F.count("*")).alias("default_rate"),
        money_sum(amount).alias("principal"),
        money_sum(F.when(defaulted, amount)).alias("defaulted_principal"),
    )


def defaulter_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each defaulting customer's debt and the exposure not covered by their investments."""
    staging = Staging.of_extract(spark, data_dir)
    amount = F.col("valor_emprestimo")
    defaulters = (
        staging.loans.where(is_defaulted() | is_active())
        .groupBy("user_id")
        .agg(
            F.count_if(is_defaulted()).alias("defaulted_loans"),
            money_sum(F.when(is_defaulted(), amount)).alias("defaulted_principal"),
            money_sum(F.when(is_active(), amount)).alias("total_divida_ativa"),
        )
        .where(F.col("defaulted_loans") > 0)
        .join(staging.users.select("user_id"), "user_id")
    )
    total_debt = F.col("defaulted_principal") + F.col("total_divida_ativa")
    uncovered = to_money(F.greatest(total_debt - F.col("total_investido"), F.lit(0)))
    exposures = with_totals(defaulters, investment_totals(staging.investments))
    return exposures.withColumn("uncovered", uncovered)
