"""Exact money arithmetic: amounts remain decimals from ingestion through reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for all totals, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return to_money(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0.

    The operands are cast to double because decimal division would keep only a few digits.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
