"""End-of-day snapshots of the loan book."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofre.functions.money import to_money
from cofre.functions.times import utc_date
from cofre.operators.changes import is_distinct_from
from cofre.operators.frames import union_all
from cofre.sources.extract import Extract


def compute_daily_movements(loans: DataFrame, feed: DataFrame) -> DataFrame:
    """Return daily ``loans`` and ``amount`` deltas by status; a null ``day`` is the opening book.

    Only loans in the change feed are tracked, reduced to their latest state per loan and day.
    """
    state = F.struct("feed_seq", "status", "amount").alias("state")
    changes = feed.where(F.isnotnull("id"))
    latest = changes.groupBy("id", "day").agg(F.max(state).alias("state"))
    opening = loans.join(changes.select("id").distinct(), "id", "left_semi")
    opening = opening.withColumn("feed_seq", F.lit(None).cast("long")).select(
        "id", state
    )
    loan_window = Window.partitionBy("id").orderBy("day")
    before = F.max("state").over(loan_window.rowsBetween(Window.unboundedPreceding, -1))
    eod_states = (
        union_all([latest, opening])
        .withColumn("before", before)
        .where(F.isnotnull("day"))
    )
    eod_states = eod_states.withColumn("after", F.greatest("state", "before"))
    status_changed = (
        F.isnull("before") | is_distinct_from("before.status", "after.status")
    ).alias("moved")

    def build_delta(side: str, sign: int) -> Column:
        amount = (sign * F.col(f"{side}.amount")).alias("amount")
        fields = F.struct(
            f"{side}.status", F.lit(sign).alias("loans"), amount, status_changed
        )
        return F.when(F.isnotnull(side), fields)

    deltas = F.array_compact(
        F.array(build_delta("before", -1), build_delta("after", 1))
    )
    opening_book = loans.select("status", F.lit(1).alias("loans"), "amount")
    return union_all([eod_states.select("day", F.inline(deltas)), opening_book])


def daily_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the end-of-day loan count and principal per status, with entries and exits.

    Only days with a change feed message are reported. A loan's end-of-day state is its message
    with the highest sequence number to date, so intraday statuses are not captured.
    """
    extract = Extract(spark, data_dir)
    feed = extract.table("loan_feed").withColumn("day", utc_date("changed_at"))
    status_window = Window.partitionBy("status").orderBy("day")
    status_changed = F.col("moved")
    balances = (
        compute_daily_movements(extract.table("loans"), feed)
        .groupBy("status", "day")
        .agg(
            F.sum(F.sum("loans")).over(status_window).alias("loan_count"),
            to_money(F.sum(F.sum("amount")).over(status_window)).alias("principal"),
            F.count_if(status_changed & (F.col("loans") > 0)).alias("entered"),
            F.count_if(status_changed & (F.col("loans") < 0)).alias("exited"),
            F.lead("day").over(status_window).alias("next_day"),
        )
        .withColumn("book_dates", feed.agg(F.collect_set("day")).scalar())
    )
    effective_dates = F.filter(
        "book_dates",
        lambda date: ~((date < F.col("day")) | (date >= F.col("next_day"))).eqNullSafe(
            True
        ),
    )
    is_movement_day = F.col("book_date") == F.col("day")
    flows = (
        F.when(is_movement_day, F.col(c)).otherwise(0).alias(c)
        for c in ("entered", "exited")
    )
    return (
        balances.withColumn("book_date", F.explode(effective_dates))
        .select("book_date", "status", "loan_count", "principal", *flows)
        .where((F.col("loan_count") > 0) | (F.col("exited") > 0))
    )
