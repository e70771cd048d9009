"""The volume and drift monitors detect real anomalies without false positives."""

from datetime import date, timedelta

import pytest

from cofre.plans.audits.drift import (
    batch_drift,
    daily_volume_anomalies,
    weekday_volume_anomalies,
)
from tests.support import collect_sorted_rows, utc, write_extract


def test_distinguishes_outage_from_weekly_seasonality(spark, tmp_path):
    days = [utc("2024-01-01") + timedelta(days=offset) for offset in range(56)]
    outage_date = date(2024, 2, 14)
    timestamps = [
        day
        for day in days
        if day.date() != outage_date
        for _ in range(20 if day.weekday() > 4 else 60)
    ]
    transactions = [(key, 1, 10, "Lazer", ts) for key, ts in enumerate(timestamps)]
    data_dir = write_extract(tmp_path, card_transactions=transactions)
    assert daily_volume_anomalies(spark, data_dir).where("is_anomaly").count() > 10
    assert collect_sorted_rows(weekday_volume_anomalies(spark, data_dir)) == [
        ("card_transactions", outage_date, 0, 60, 100.0)
    ]


def test_reports_ongoing_outage_and_spike_on_zero_baseline_weekday(spark, tmp_path):
    days = [utc("2024-01-01") + timedelta(days=offset) for offset in range(38)]
    timestamps = [
        day
        for day in days[:35]
        if day.weekday() < 6 or day == days[34]
        for _ in range(20)
    ]
    data_dir = write_extract(
        tmp_path,
        card_transactions=[
            (key, 1, 10, "Lazer", ts) for key, ts in enumerate(timestamps)
        ],
        loans=[(key, 1, 10, "paid", 1, ts) for key, ts in enumerate(days)],
    )
    outage_rows = [("card_transactions", day.date(), 0, 20, 100.0) for day in days[35:]]
    expected = [("card_transactions", days[34].date(), 20, 0, None), *outage_rows]
    assert collect_sorted_rows(weekday_volume_anomalies(spark, data_dir)) == expected
    assert (
        collect_sorted_rows(
            weekday_volume_anomalies(spark, data_dir, as_of=days[35].date())
        )
        == expected[:2]
    )


def test_flags_amounts_in_cents_as_drift_despite_normal_volume(spark, tmp_path):
    def make_transactions(start_id: int, multiplier: int, day: str) -> list[tuple]:
        categories = ("Lazer", "Padaria")
        return [
            (start_id + n, 1, n * multiplier, categories[n % 2], day)
            for n in range(1, 200)
        ]

    prior_rows = make_transactions(0, 1, "2024-01-01")
    data_dir = write_extract(
        tmp_path,
        card_transactions_prior=prior_rows,
        card_transactions=prior_rows + make_transactions(1000, 100, "2024-01-02"),
    )
    drift_df = batch_drift(spark, data_dir).select("feature", "has_drifted")
    assert collect_sorted_rows(drift_df) == [("amount", True), ("label", False)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_normal_batch_has_no_drift_at_any_scale(spark, sample_data, scale):
    drift_df = batch_drift(spark, str(sample_data / scale)).select("has_drifted")
    assert collect_sorted_rows(drift_df) == [(False,)] * 5
