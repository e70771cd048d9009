"""Test ML jobs for holdout accuracy, data leakage and edge-case handling."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from cofre.plans.learning.clusters import customer_clusters
from cofre.plans.learning.default_risk import default_risk_scores
from cofre.plans.learning.forecast import card_spend_forecast
from cofre.plans.learning.fraud import card_fraud_scores
from cofre.plans.learning.imputation import card_category_imputation
from cofre.plans.learning.recommendations import investment_recommendations
from tests.awkward import generate_edge_case_tables
from tests.support import query_extract, collect_sorted_rows, utc, write_extract

JOBS = [
    default_risk_scores,
    customer_clusters,
    card_spend_forecast,
    card_category_imputation,
    investment_recommendations,
    card_fraud_scores,
]
OCTOBER = utc("2024-10-01")


@pytest.fixture(scope="module")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


def compute_roc_auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def write_original_and_modified_extracts(tmp_path, table: str, transform) -> list[str]:
    """Write the edge-case extract and a copy with ``transform`` applied to rows of ``table``."""
    tables = generate_edge_case_tables(seed=3)
    modified = tables | {table: [transform(*row) for row in tables[table]]}
    assert modified != tables
    return [
        write_extract(tmp_path / "one", **tables),
        write_extract(tmp_path / "other", **modified),
    ]


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_extract, job):
    assert collect_sorted_rows(job(spark, empty_extract)) == []


def test_default_risk_meets_auc_and_calibration_thresholds(spark, sample):
    scored = collect_sorted_rows(default_risk_scores(spark, sample))
    holdout_sql = """
        SELECT id, CASE status WHEN 'defaulted' THEN true WHEN 'paid' THEN false END
        FROM loans WHERE created_at >= '2024-01-01'"""
    assert [(loan_id, label) for loan_id, _, label in scored] == collect_sorted_rows(
        query_extract(sample, holdout_sql)
    )
    probabilities, labels = zip(
        *(row[1:] for row in scored if row[2] is not None), strict=True
    )
    assert compute_roc_auc(probabilities, labels) > 0.75
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)


def test_default_risk_does_not_leak_holdout_labels(spark, tmp_path):
    def mark_holdout_defaulted(loan_id, user_id, amount, status, rate, ts):
        return (
            loan_id,
            user_id,
            amount,
            "defaulted" if ts and ts >= OCTOBER else status,
            rate,
            ts,
        )

    original_scores, modified_scores = (
        [
            row[1]
            for row in collect_sorted_rows(
                default_risk_scores(spark, data_dir, OCTOBER)
            )
        ]
        for data_dir in write_original_and_modified_extracts(
            tmp_path, "loans", mark_holdout_defaulted
        )
    )
    assert all(0 <= score <= 1 for score in original_scores)
    assert original_scores == pytest.approx(modified_scores, abs=1e-6)


def test_default_risk_falls_back_when_training_data_has_no_defaults(spark, tmp_path):
    loans = [
        (1, 1, 10, "paid", 1, "2023-05-01"),
        (2, None, None, None, None, "2024-05-01"),
    ]
    scores_df = default_risk_scores(spark, write_extract(tmp_path, loans=loans))
    assert collect_sorted_rows(scores_df) == [(2, pytest.approx(1 / 3), None)]


def run_and_validate_clustering(
    spark, data_dir: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run and validate clustering; return profiles, clusters and squared centroid distances."""
    sql = "SELECT user_id, category FROM card_transactions WHERE user_id IN (SELECT id FROM users)"
    payments = query_extract(data_dir, sql).to_pandas()
    counts = pd.crosstab(payments.user_id, payments.category)
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    result_columns = zip(
        *collect_sorted_rows(customer_clusters(spark, data_dir)), strict=True
    )
    user_ids, txn_counts, clusters, distances = map(np.array, result_columns)
    assert (list(user_ids), list(txn_counts)) == (
        list(counts.index),
        list(counts.sum(axis=1)),
    )
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        sq_distances[np.arange(len(user_ids)), clusters], abs=1e-9
    )
    return profiles, clusters, sq_distances


def test_clustering_converges_with_low_inertia(spark, sample):
    profiles, clusters, sq_distances = run_and_validate_clustering(spark, sample)
    assert (sq_distances.argmin(axis=1) == clusters).mean() > 0.99
    assigned_sq_distances = sq_distances[np.arange(len(clusters)), clusters]
    assert (
        assigned_sq_distances.sum()
        < 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_centroid_distances_are_exact_on_edge_cases(spark, awkward_extract):
    run_and_validate_clustering(spark, awkward_extract)


def test_clustering_recovers_synthetic_groups_with_high_cardinality_categories(
    spark, tmp_path
):
    """Each of the five synthetic groups uses a disjoint set of 64 categories."""
    rng, user_ids = random.Random(3), range(200)
    purchases = [
        (u, 1, f"c{u % 5 * 64 + rng.randrange(64)}")
        for u in user_ids
        for _ in range(300)
    ]
    data_dir = write_extract(
        tmp_path,
        users=[(user_id, None, None, None) for user_id in user_ids],
        card_transactions=[
            (txn_id, *purchase, None) for txn_id, purchase in enumerate(purchases)
        ],
    )
    _, clusters, _ = run_and_validate_clustering(spark, data_dir)
    assert (
        len(
            {
                (user_id % 5, cluster)
                for user_id, cluster in zip(user_ids, clusters, strict=True)
            }
        )
        == 5
    )


def test_identical_profiles_share_one_cluster(spark, tmp_path):
    users = [(user_id, None, None, None) for user_id in range(3)]
    transactions = [(txn_id, txn_id % 3, None, "Lazer", None) for txn_id in range(30)]
    clusters_df = customer_clusters(
        spark, write_extract(tmp_path, users=users, card_transactions=transactions)
    )
    assert collect_sorted_rows(clusters_df) == [
        (user_id, 10, 0, 0.0) for user_id in range(3)
    ]


def test_forecast_outperforms_mean_baseline(spark, sample):
    forecast = collect_sorted_rows(card_spend_forecast(spark, sample))
    holdout_sql = """
        SELECT u.id, coalesce(sum(amount), 0) FROM users u LEFT JOIN card_transactions
        ON user_id = u.id AND amount > 0 AND date_trunc('quarter', transaction_date) = '2024-10-01'
        WHERE created_at < '2024-10-01' GROUP BY u.id"""
    assert [(user_id, spend) for user_id, _, spend in forecast] == collect_sorted_rows(
        query_extract(sample, holdout_sql)
    )
    predicted, actual = np.log1p(np.array([row[1:] for row in forecast], dtype=float)).T
    assert np.sqrt(np.mean((predicted - actual) ** 2)) < 0.78 * actual.std()


def test_forecast_ignores_holdout_and_undated_payments(spark, tmp_path):
    def overwrite_non_training_amount(txn_id, user_id, amount, category, ts):
        return txn_id, user_id, amount if ts and ts < OCTOBER else 777, category, ts

    original_forecast, modified_forecast = (
        [row[1] for row in collect_sorted_rows(card_spend_forecast(spark, data_dir))]
        for data_dir in write_original_and_modified_extracts(
            tmp_path, "card_transactions", overwrite_non_training_amount
        )
    )
    assert all(0 <= spend < np.inf for spend in original_forecast)
    assert original_forecast == pytest.approx(modified_forecast, rel=1e-6)


@pytest.mark.parametrize("signup", ["2024-01-01", "2024-09-30"])
def test_forecast_is_zero_for_customer_without_history(spark, tmp_path, signup):
    data_dir = write_extract(tmp_path, users=[(1, None, None, signup)])
    assert collect_sorted_rows(card_spend_forecast(spark, data_dir)) == [(1, 0.0, 0)]


def test_imputation_meets_holdout_accuracy_threshold(spark, sample):
    predictions = collect_sorted_rows(card_category_imputation(spark, sample))
    non_training_sql = """
        SELECT id, category FROM card_transactions
        WHERE category IS NULL OR transaction_date IS NULL OR transaction_date >= '2024-10-01'"""
    assert [row[:2] for row in predictions] == collect_sorted_rows(
        query_extract(sample, non_training_sql)
    )
    assert (
        np.mean([label == pred for _, label, pred in predictions if label is not None])
        > 0.45
    )


def test_imputation_predicts_only_training_categories_without_leakage(spark, tmp_path):
    def mask_non_training_category(txn_id, user_id, amount, category, ts):
        return (
            txn_id,
            user_id,
            amount,
            category if ts and ts < OCTOBER else "unseen",
            ts,
        )

    original_predictions, modified_predictions = (
        [
            row[2]
            for row in collect_sorted_rows(card_category_imputation(spark, data_dir))
        ]
        for data_dir in write_original_and_modified_extracts(
            tmp_path, "card_transactions", mask_non_training_category
        )
    )
    assert original_predictions == modified_predictions
    assert not {None, "unseen"} & set(original_predictions)


def get_holdings_before_and_after(data_dir: str) -> tuple[dict, dict]:
    sql = "SELECT user_id, type, date_invested FROM investments SEMI JOIN users u ON u.id = user_id"
    before, after = defaultdict(set), defaultdict(set)
    for user_id, investment_type, day in collect_sorted_rows(
        query_extract(data_dir, sql).drop_null()
    ):
        (before if day < date(2024, 7, 1) else after)[user_id].add(investment_type)
    return before, after


def run_and_validate_recommendations(spark, data_dir: str) -> dict[int, set]:
    """Return recommendations by user, checking each gets three new types or all that remain."""
    holdings, _ = get_holdings_before_and_after(data_dir)
    known_types = set().union(*holdings.values())
    recommendations = defaultdict(set)
    for user_id, rank, investment_type in collect_sorted_rows(
        investment_recommendations(spark, data_dir)
    ):
        recommendations[user_id].add(investment_type)
        assert rank == len(recommendations[user_id])
    assert recommendations.keys() <= holdings.keys()
    for user_id, held_types in holdings.items():
        assert recommendations[user_id] <= known_types - held_types
        assert len(recommendations[user_id]) == min(3, len(known_types - held_types))
    return recommendations


def test_recommendations_meet_hit_rate_threshold(spark, sample):
    recommendations, (holdings, purchases) = run_and_validate_recommendations(
        spark, sample
    ), get_holdings_before_and_after(sample)
    known_types = set().union(*holdings.values())
    new_type_buyers = [
        u for u, held in holdings.items() if purchases[u] & known_types - held
    ]
    assert (
        np.mean([bool(recommendations[u] & purchases[u]) for u in new_type_buyers])
        > 0.65
    )


def test_recommends_remaining_types_when_few_candidates_exist(spark, tmp_path):
    holdings = {1: "ABCDE", 2: "ABCD", 3: "AAB", 4: "E", 99: "Z"}
    positions = [
        (u, t, 1, "2024-01-01")
        for u, held_types in holdings.items()
        for t in held_types
    ]
    data_dir = write_extract(
        tmp_path,
        users=[(user_id, None, None, None) for user_id in range(1, 6)],
        investments=[(row_id, *position) for row_id, position in enumerate(positions)],
    )
    assert run_and_validate_recommendations(spark, data_dir) == {
        1: set(),
        2: {"E"},
        3: set("CDE"),
        4: set("ABC"),
    }


def test_fourth_holding_affects_recommendations(spark, tmp_path):
    holdings = {1: "AABBCCD", 2: "AABBCCE"} | {
        u: ("DX", "EY")[u % 2] for u in range(3, 23)
    }
    positions = [
        (u, t, 1, "2024-01-01")
        for u, held_types in holdings.items()
        for t in held_types
    ]
    data_dir = write_extract(
        tmp_path,
        users=[(user_id, None, None, None) for user_id in holdings],
        investments=[(row_id, *position) for row_id, position in enumerate(positions)],
    )
    recommendations_df = investment_recommendations(spark, data_dir, offers=2)
    actual_df = recommendations_df.where(
        "user_id < 3 AND tipo_investimento IN ('X', 'Y')"
    ).drop("rank_no")
    assert collect_sorted_rows(actual_df) == [(1, "X"), (2, "Y")]


def test_recommendations_are_complete_on_edge_cases(spark, awkward_extract):
    assert run_and_validate_recommendations(spark, awkward_extract)


def test_injected_frauds_score_highest_with_expected_reasons(spark, tmp_path):
    # Synthetic accounts with regular spending patterns, plus three anomalous payments.
    rng, start = random.Random(9), utc("2024-01-01")
    profiles = {
        u: ("Padaria" if u % 2 else "Lazer", 10 * (1 + u % 5)) for u in range(30)
    }
    payments = [
        (
            u,
            round(base_amount * rng.uniform(0.8, 1.2), 2),
            category,
            start + timedelta(days=day),
        )
        for u, (category, base_amount) in profiles.items()
        for day in range(60)
    ]
    frauds = {
        "amount": (1, 9000, "Padaria", start + timedelta(days=20.5)),
        "category": (2, 30, "Joalheria", start + timedelta(days=20.5)),
        "pace": (3, 40, "Padaria", start + timedelta(days=20, seconds=5)),
    }
    transactions = [
        (txn_id, *payment)
        for txn_id, payment in enumerate([*frauds.values(), *payments])
    ]
    scores_df = card_fraud_scores(
        spark, write_extract(tmp_path, card_transactions=transactions)
    )
    top_scores_df = scores_df.orderBy(scores_df.fraud_score.desc()).limit(len(frauds))
    assert collect_sorted_rows(
        top_scores_df.select("transaction_id", "main_reason")
    ) == list(enumerate(frauds))


def test_fraud_scores_meet_auc_threshold_and_zero_scores_have_null_reason(
    spark, sample
):
    scores = card_fraud_scores(spark, sample).toPandas()
    assert (scores.fraud_score == 0).any()
    assert (scores.main_reason.isna() == (scores.fraud_score == 0)).all()
    labels = pd.read_parquet(f"{sample}/card_fraud_labels.parquet").dropna(
        subset="is_fraud"
    )
    labeled_scores = scores.merge(labels, on="transaction_id")
    assert (
        compute_roc_auc(
            labeled_scores.fraud_score, labeled_scores.is_fraud.astype(bool)
        )
        > 0.7
    )


def compute_anomaly_score(value: float, baseline: pd.Series) -> float:
    """Score a value against a baseline smoothed by five pseudo-observations (mean 0, std 1)."""
    baseline = baseline.dropna()
    mean = baseline.sum() / (len(baseline) + 5)
    variance = ((baseline**2).sum() + 5) / (len(baseline) + 5) - mean**2
    return 0 if np.isnan(value) else max(value - mean, 0) ** 2 / max(variance, 0.25) / 2


def test_fraud_scores_match_leave_one_out_reference(spark, awkward_extract):
    sql = """
        SELECT id, user_id, nullif(lower(trim(category)), '') AS kind, ln(1 + abs(amount)) AS x,
            (x - avg(x) OVER alike) / greatest(stddev(x) OVER alike, 0.25) AS size,
            count(*) OVER alike / count(*) OVER () AS share,
            date_diff('second', lag(transaction_date) OVER history, transaction_date) / 60 AS gap
        FROM card_transactions
        WINDOW alike AS (PARTITION BY nullif(lower(trim(category)), '')),
            history AS (PARTITION BY user_id ORDER BY transaction_date NULLS FIRST, id)
        ORDER BY id"""
    payments = query_extract(awkward_extract, sql).to_pandas()
    payments["pace"] = (
        np.log(61 / (payments.gap + 1)).clip(0).where(payments.user_id.notna())
    )

    def compute_score(payment) -> float:
        baseline = payments[
            (payments.user_id == payment.user_id) & (payments.id != payment.id)
        ]
        category_prob = ((baseline.kind == payment.kind).sum() + 5 * payment.share) / (
            len(baseline) + 5
        )
        total = 0 if payment.kind is None else -np.log(category_prob)
        total += compute_anomaly_score(payment.size, baseline["size"])
        total += compute_anomaly_score(payment.pace, baseline.pace)
        return total / (total + 8)

    expected = [
        (payment.id, pytest.approx(compute_score(payment)))
        for payment in payments.itertuples()
    ]
    scores_df = card_fraud_scores(spark, awkward_extract).select(
        "transaction_id", "fraud_score"
    )
    assert collect_sorted_rows(scores_df) == expected
