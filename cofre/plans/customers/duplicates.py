"""Entity resolution for duplicate customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.functions.money import to_money
from cofre.functions.text import fold_text
from cofre.functions.times import utc_date
from cofre.operators.components import connected_components
from cofre.operators.skew import join_skew_aware
from cofre.plans.marts.models import active_debt_totals, with_totals
from cofre.plans.marts.staging import Staging
from cofre.runtime import stash


def link_customers(users: DataFrame) -> DataFrame:
    """Map each record that matches another to the smallest id in its connected component.

    Records match on email, or on name and signup date. Each is linked to the smallest id with the
    same match key, which avoids generating all pairs. Only a record with matches on both keys adds
    an edge between two such groups, so the graph is far smaller than the table.
    """
    email = fold_text("email")
    name = fold_text("nome_completo")
    signup_key = F.concat(utc_date("data_cadastro").cast("string"), F.lit(" "), name)
    match_keys = users.select(
        "user_id",
        F.when(email.contains("@"), email).alias("by_email"),
        F.when(name != "", signup_key).alias("by_signup"),
    )
    key_cols = match_keys.columns[1:]
    user_keys = match_keys.unpivot("user_id", key_cols, "kind", "value").where(
        F.isnotnull("value")
    )
    shared_keys = stash(
        user_keys.groupBy("kind", "value")
        .agg(F.min("user_id").alias("first_holder"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    matched = stash(
        join_skew_aware(
            user_keys, shared_keys, ["kind", "value"], spread_by="user_id", how="inner"
        )
        .groupBy("user_id")
        .agg(
            *(
                F.min(F.when(F.col("kind") == k, F.col("first_holder"))).alias(k)
                for k in key_cols
            )
        )
    )
    components = connected_components(matched.select(key_cols).dropna())
    nodes = matched.select("user_id", F.coalesce(*key_cols).alias("node"))
    grouped = join_skew_aware(nodes, components, ["node"], spread_by="user_id")
    return grouped.select("user_id", F.coalesce("root", "node").alias("group_id"))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customer records and sum each group's active debt."""
    staging = Staging.of_extract(spark, data_dir)
    debts = with_totals(
        staging.users.select("user_id"), active_debt_totals(staging.loans)
    )
    members = stash(debts.join(link_customers(staging.users), "user_id", "left"))
    group_totals = (
        members.where(F.isnotnull("group_id"))
        .groupBy("group_id")
        .agg(F.count("*").alias("size"), F.sum("total_divida_ativa").alias("debt"))
    )
    return join_skew_aware(
        members, group_totals, ["group_id"], spread_by="user_id"
    ).select(
        "user_id",
        F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        to_money(F.coalesce("debt", "total_divida_ativa")).alias("group_active_debt"),
    )
