"""Loan status transitions, history and projections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofre.functions.money import money_sum, safe_divide
from cofre.operators.changes import is_distinct_from, join_snapshots
from cofre.operators.frames import union_all
from cofre.operators.ordered import Next, OrderedGroups, Lag, RunningSum
from cofre.runtime import stash
from cofre.settings import LOAN_STATUSES
from cofre.sources.extract import Extract

LOAN_STATES = (*LOAN_STATUSES, "other")


def _join_loan_snapshots(extract: Extract) -> DataFrame:
    before, after = (
        source.table("loans").select("id", "status", "amount")
        for source in (extract.prior, extract)
    )
    return join_snapshots(before, after, "id")


def loan_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise loan counts and principal by status transition between the two extracts."""
    presence = (
        F.when(F.isnull("before"), "new")
        .when(F.isnull("after"), "deleted")
        .otherwise("both")
    )
    transitions = (
        _join_loan_snapshots(Extract(spark, data_dir))
        .groupBy(
            presence.alias("presence"),
            F.col("before.status").alias("status_before"),
            F.col("after.status").alias("status_after"),
        )
        .agg(
            F.count("*").alias("loan_count"),
            money_sum("before.amount").alias("principal_before"),
            money_sum("after.amount").alias("principal_after"),
        )
    )
    prior_count = F.when(F.col("presence") != "new", F.col("loan_count"))
    share = safe_divide(
        prior_count, F.sum(prior_count).over(Window.partitionBy("status_before"))
    )
    return transitions.withColumn("transition_share", share)


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each loan's SCD Type 2 status history from the change feed.

    A loan's initial state is its row in the extract. That row has no sequence number, so it sorts
    first, and no change timestamp, so its ``valid_from`` is null.
    """
    extract = Extract(spark, data_dir)
    feed = extract.table("loan_feed").where(F.isnotnull("id"))
    messages = stash(feed.select("id", "status", "feed_seq", "changed_at").distinct())
    states = union_all([extract.table("loans").select("id", "status"), messages])
    # Wrap the status in a struct to distinguish a null status from a missing previous row.
    state = F.struct("status")
    periods = (
        OrderedGroups.of(states, ["id"], ["feed_seq"])
        .measure(state_before=Lag(state))
        .where(is_distinct_from(state, "state_before"))
        .measure(period_no=RunningSum(F.lit(1)), valid_to=Next("changed_at"))
    )
    return periods.rows().select(
        F.col("id").alias("loan_id"),
        F.col("period_no").cast("int"),
        "status",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def loan_status_projection(
    spark: SparkSession, data_dir: str, steps: int = 12
) -> DataFrame:
    """Project the loan status distribution with a Markov chain fitted to the two extracts.

    One step is the interval between the extracts. One pass aggregates the loans into a single row
    holding the current distribution and the transition matrix, from which each step is computed.
    """

    def get_state(side: str) -> Column:
        status = F.col(f"{side}.status")
        return F.when(status.isin(*LOAN_STATUSES), status).when(
            F.isnotnull(side), "other"
        )

    def build_state_vector(value_fn) -> Column:
        return F.array(*(value_fn(state).cast("double") for state in LOAN_STATES))

    def sum_if(column: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(column))))

    def estimate_probability(source: str, target: str) -> Column:
        from_source = (from_state == source) & to_state.isNotNull()
        observed = safe_divide(
            sum_if("loans", from_source & (to_state == target)),
            sum_if("loans", from_source),
        )
        return F.coalesce(observed, F.lit(float(source == target)))

    from_state = F.col("was")
    to_state = F.col("now")
    amount = F.col("after.amount")
    transitions = (
        _join_loan_snapshots(Extract(spark, data_dir))
        .groupBy(get_state("before").alias("was"), get_state("after").alias("now"))
        .agg(
            F.count("*").alias("loans"),
            F.sum(F.when(amount > 0, amount)).alias("principal"),
        )
    )
    matrix_rows = [
        F.array(*(estimate_probability(a, b) for a in LOAN_STATES)) for b in LOAN_STATES
    ]
    chain = transitions.agg(
        build_state_vector(lambda state: sum_if("loans", to_state == state)).alias(
            "loans"
        ),
        build_state_vector(lambda state: sum_if("principal", to_state == state)).alias(
            "principal"
        ),
        F.array(*matrix_rows).alias("inflows"),
    )
    projected = F.arrays_zip(
        F.lit(list(LOAN_STATES)).alias("loan_state"),
        _advance_markov_chain("loans", "inflows", "step").alias("expected_loans"),
        _advance_markov_chain("principal", "inflows", "step").alias(
            "expected_principal"
        ),
    )
    chain_steps = chain.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(steps)))
    )
    return chain_steps.select("step", F.inline(projected))


def _advance_markov_chain(vector_col: str, matrix_col: str, steps_col: str) -> Column:
    """Advance a state vector by ``steps_col`` steps; matrix entry ``[b][a]`` is P(a -> b)."""

    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda x, y: x * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return F.aggregate(
        F.array_repeat(matrix_col, F.col(steps_col)),
        vector_col,
        lambda vector, matrix: F.transform(matrix, lambda row: dot(vector, row)),
    )
