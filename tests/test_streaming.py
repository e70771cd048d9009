"""Tests that streams match batch results across arrival orders, batch sizes, restarts and crashes."""

import itertools
import os
import random
import re
import threading
import time
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cofre.folders import Folder
from cofre.operators.checks import MissingColumnsError
from cofre.runtime import concurrently
from cofre.streaming.bursts import stream_card_bursts
from cofre.streaming.monitors import stream_quality_counters, stream_row_count_alerts
from cofre.streaming.runner import TriggerConfig
from cofre.streaming.totals import stream_daily_card_spend, stream_kpi_totals
from cofre.streaming.upserts import (
    stream_active_debt,
    stream_card_ingest,
    stream_fact_credito,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    collect_sorted_rows,
    utc,
    write_extract,
    write_rows,
    written_plans,
)

STREAMED_TABLES = {
    stream_card_ingest: ["card_feed"],
    stream_fact_credito: ["loan_feed"],
    stream_active_debt: ["loan_feed"],
    stream_kpi_totals: ["loans", "investments", "card_transactions"],
    stream_daily_card_spend: ["card_transactions"],
    stream_quality_counters: ["loan_feed"],
    stream_row_count_alerts: ["card_feed"],
    stream_card_bursts: ["card_transactions"],
}
SINGLE_FILE_TRIGGER = TriggerConfig(files_per_batch=1)


class StreamingExtract:
    """An edge-case extract with each streamed table randomly ordered and split into three files."""

    def __init__(self, folder: Path, streamed_tables: list[str]):
        self.folder = folder
        self.streamed = streamed_tables
        self.tables = generate_edge_case_tables(seed=2)
        for name, rows in self.tables.items():
            random.Random(0).shuffle(rows)
            if name not in streamed_tables:
                write_rows(folder / f"{name}.parquet", name, rows)

    def deliver(self, *file_indices: int) -> str:
        for name, file_index in itertools.product(self.streamed, file_indices):
            path = self.folder / f"{name}.parquet" / f"{file_index}.parquet"
            write_rows(path, name, self.tables[name][file_index::3])
        return str(self.folder)


def crash_after_publishing_each_table(monkeypatch, run_stream) -> int:
    """Rerun a stream until it succeeds, injecting one failure after each table's first write."""
    create_file = Folder.create_file
    crashed_paths = set()
    lock = threading.Lock()

    def create_and_crash(folder: Folder, name: str, content: bytes) -> None:
        create_file(folder, name, content)
        with lock:
            if folder.path not in crashed_paths and len(crashed_paths) == attempt:
                crashed_paths.add(folder.path)
                raise OSError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "create_file", create_and_crash)
        for attempt in itertools.count():
            assert attempt == len(crashed_paths), "The stream failed by itself"
            with suppress(StreamingQueryException):
                run_stream()
                return attempt


def test_late_payment_merges_two_sessions_into_burst(spark, warehouse, tmp_path):
    def ingest_and_collect_bursts(file_name: str, minutes: list[int]) -> list[tuple]:
        payments = [
            (minute, 7, 1, None, f"2024-01-01 10:{minute:02}") for minute in minutes
        ]
        write_rows(
            tmp_path / "card_transactions.parquet" / file_name,
            "card_transactions",
            payments,
        )
        return collect_sorted_rows(
            stream_card_bursts(spark, str(tmp_path), warehouse.root)
        )

    assert ingest_and_collect_bursts("early.parquet", [0, 5, 25, 30, 41]) == []
    expected_burst = (7, utc("2024-01-01 10:00"), utc("2024-01-01 10:30"), 5, 5)
    assert ingest_and_collect_bursts("late.parquet", [15]) == [expected_burst]


def test_batch_reads_and_rewrites_only_affected_partitions_and_bursts_span_midnight(
    spark, warehouse, tmp_path
):
    def ingest_and_collect_bursts(
        file_name: str, event_times: list[str]
    ) -> list[tuple]:
        payments = [
            (key, 7, 1, None, f"2024-01-{ts}") for key, ts in enumerate(event_times)
        ]
        write_rows(
            tmp_path / "card_transactions.parquet" / file_name,
            "card_transactions",
            payments,
        )
        return collect_sorted_rows(
            stream_card_bursts(spark, str(tmp_path), warehouse.root)
        )

    assert (
        ingest_and_collect_bursts(
            "early.parquet", ["01 12:00", *["02 23:55"] * 3, "03 00:15"]
        )
        == []
    )
    files_before = sorted(warehouse.read_table("state.card_sessions").inputFiles())
    with written_plans() as plans:
        bursts = ingest_and_collect_bursts("late.parquet", ["03 00:05"])
    assert bursts == [(7, utc("2024-01-02 23:55"), utc("2024-01-03 00:15"), 5, 5)]
    partition_filters = re.findall(r"PartitionFilters: (.*)", "".join(plans))
    assert any("= 2024-01-03" in condition for condition in partition_filters)
    files_after = warehouse.read_table("state.card_sessions").inputFiles()
    assert [file in files_after for file in files_before] == [True, True, False]


def test_borrower_is_removed_when_no_active_loans_remain(spark, warehouse, tmp_path):
    write_rows(tmp_path / "loans.parquet", "loans", [(1, 7, 100, "active", 1, None)])

    def ingest_and_collect_debt(
        sequence: int, user_id: int, status: str
    ) -> list[tuple]:
        message = (sequence, 1, user_id, 100, status, 1, None, "2025-01-01")
        write_rows(
            tmp_path / "loan_feed.parquet" / f"{sequence}.parquet",
            "loan_feed",
            [message],
        )
        return collect_sorted_rows(
            stream_active_debt(spark, str(tmp_path), warehouse.root)
        )

    assert ingest_and_collect_debt(1, user_id=8, status="active") == [(8, 1, 100)]
    assert ingest_and_collect_debt(3, user_id=8, status="paid") == []
    assert ingest_and_collect_debt(2, user_id=9, status="active") == []


def test_volume_anomaly_logs_one_warning_without_stopping_stream(
    spark, tmp_path, caplog
):
    for file_index, days in enumerate([[1, 1, 2], [3]]):
        messages = [
            (10 * day + i, *[None] * 5, f"2025-01-0{day}") for i, day in enumerate(days)
        ]
        write_rows(
            tmp_path / "card_feed.parquet" / f"{file_index}.parquet",
            "card_feed",
            messages,
        )
    assert (
        stream_row_count_alerts(spark, str(tmp_path), pace=SINGLE_FILE_TRIGGER).count()
        == 3
    )
    assert caplog.messages == [
        "Unusual card feed volume on 2025-01-02: 1 messages after 2"
    ]


def test_volume_warnings_skip_incomplete_days_and_do_not_repeat_on_restart(
    spark, warehouse, tmp_path, caplog
):
    sequence_numbers = itertools.count()

    def ingest_and_get_warnings(file_stem: str, days: list[int]) -> list[str]:
        messages = [
            (next(sequence_numbers), *[None] * 5, f"2025-01-0{day}") for day in days
        ]
        write_rows(
            tmp_path / "card_feed.parquet" / f"{file_stem}.parquet",
            "card_feed",
            messages,
        )
        stream_row_count_alerts(spark, str(tmp_path), warehouse.root)
        return caplog.messages

    assert ingest_and_get_warnings("a", [1, 1, 1, 1, 2]) == []
    expected = ["Unusual card feed volume on 2025-01-03: 2 messages after 4"]
    assert ingest_and_get_warnings("b", [2, 2, 2, 3, 3, 4]) == expected
    assert ingest_and_get_warnings("c", [4, 5]) == expected


def test_polling_stream_ingests_new_files_regardless_of_modification_time(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "card_transactions.parquet"
    table = warehouse.table("mart.daily_card_spend")

    def write_source_file(key: int, mtime: float) -> None:
        temp_file = tmp_path / "draft"
        write_rows(temp_file, "card_transactions", [(key, 7, 1, None, "2024-01-01")])
        os.utime(temp_file, (mtime, mtime))
        source_dir.mkdir(exist_ok=True)
        temp_file.rename(source_dir / f"{key}.parquet")

    def wait_for_transactions(min_count: int) -> None:
        deadline = time.monotonic() + 120
        while not table.exists() or table.read().first().transactions < min_count:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    write_source_file(1, mtime=time.time())
    with concurrently(spark) as submit:
        submit(
            stream_daily_card_spend,
            spark,
            str(tmp_path),
            warehouse.root,
            TriggerConfig(poll_seconds=1),
        )
        try:
            wait_for_transactions(1)
            write_source_file(2, mtime=0)
            wait_for_transactions(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()


def test_rejects_feed_with_missing_required_column(spark, warehouse, tmp_path):
    data_dir = write_extract(tmp_path)
    feed_path = tmp_path / "card_feed.parquet"
    pq.write_table(pq.read_table(feed_path).drop_columns("amount"), feed_path)
    with pytest.raises(MissingColumnsError, match="amount"):
        stream_card_ingest(spark, data_dir, warehouse.root)
    assert warehouse.table_names() == []
