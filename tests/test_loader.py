"""Test source table ingestion: row selection, load strategies, logging, warnings and retries."""

import json
import logging
from dataclasses import replace
from datetime import date, timedelta

import pytest

from cofre.operators.checks import MissingColumnsError
from cofre.operators.volume import is_volume_anomaly
from cofre.plans.ingestion.health import summarise_load_health, parse_log_lines
from cofre.plans.ingestion.load_log import LOAD_LOG, row_count_anomalies
from cofre.plans.ingestion.loader import LoadError, ingest
from cofre.plans.ingestion.loads import attempt_load
from cofre.settings import LOANS, USERS, TableSpec
from tests.support import (
    NO_BROADCAST,
    failing_pointer_write,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    utc,
    write_extract,
    written_plans,
)

EVENTS = TableSpec(
    "events",
    required_columns=("id", "note", "at"),
    date_columns=("at",),
    incremental=True,
    timestamp_column="at",
)
FIRST_BATCH = [
    (1, "first", "2024-01-01"),
    (2, "first", "2024-01-10"),
    (3, "first", "2024-01-02"),
]
SECOND_BATCH = [
    (1, "changed", "2024-01-01"),
    (2, "re-dated", "2024-01-11"),
    (4, "late", "2024-01-09"),
    (5, "at the mark", "2024-01-10"),
    (6, "new", "2024-01-10T00:00:00.000001"),
    (7, "undated", "unreadable"),
]


@pytest.fixture
def load(spark, warehouse):
    """Return a function that ingests rows into ``events`` with optional table spec overrides."""

    def load_events(rows, **overrides):
        source_df = create_df(spark, "id long, note string, at string", rows)
        return ingest(warehouse, lambda _: source_df, [replace(EVENTS, **overrides)])[0]

    return load_events


def read_notes(warehouse, layer="raw") -> list[str]:
    return [
        note
        for _, note, _ in collect_sorted_rows(warehouse.read_table(f"{layer}.events"))
    ]


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, ["first", "re-dated", "first", "new"]),
        (
            {"lookback": timedelta(days=1)},
            ["first", "re-dated", "first", "at the mark", "new"],
        ),
        (
            {"incremental": False},
            ["changed", "re-dated", "first", "late", "at the mark", "new", "undated"],
        ),
        ({"merge_strategy": "replace"}, [note for _, note, _ in SECOND_BATCH]),
    ],
    ids=["incremental", "lookback", "full_merge", "replace"],
)
def test_load_strategy_selects_expected_rows_and_is_idempotent(
    warehouse, load, changes, expected
):
    load(FIRST_BATCH, **changes)
    for _ in range(2):
        load(SECOND_BATCH, **changes)
        assert read_notes(warehouse) == expected


def test_full_merge_joins_raw_table_once(spark, load, monkeypatch):
    load(FIRST_BATCH)
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def record_plan_and_collect(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", record_plan_and_collect)
    with settings(spark, NO_BROADCAST), written_plans() as plans:
        result = load(SECOND_BATCH, incremental=False)
    assert (result.inserted, result.updated) == (4, 2)
    join_plans = [plan for plan in plans if "Join" in plan]
    assert len(join_plans) == 1
    # A global sort samples its input for range partitioning, which would recompute the join.
    assert "rangepartitioning" not in join_plans[0]


def test_incremental_load_reports_and_lands_only_current_batch(warehouse, load):
    load(FIRST_BATCH)
    result = load(SECOND_BATCH)
    assert (result.cutoff, result.source_rows) == (utc("2024-01-10"), 6)
    assert (result.rows_extracted, result.inserted, result.updated) == (2, 1, 1)
    assert read_notes(warehouse, "landing") == ["re-dated", "new"]
    assert load(SECOND_BATCH, audit_source=False).source_rows is None
    assert read_notes(warehouse, "landing") == []


@pytest.mark.parametrize(
    "stored", [[], [(9, "undated", None)]], ids=["empty", "undated"]
)
def test_extracts_all_rows_without_watermark(load, stored):
    load(stored)
    assert load(SECOND_BATCH).rows_extracted == len(SECOND_BATCH)


def test_load_log_uses_injected_clock(spark, warehouse):
    source_df = create_df(spark, "id long, note string, at string", FIRST_BATCH)
    for day in ("2025-01-01", "2025-01-02"):
        ingest(warehouse, lambda _: source_df, [EVENTS], clock=lambda day=day: utc(day))
    log_df = warehouse.read_table(LOAD_LOG).where(
        "load_time_sec >= extraction_time_sec"
    )
    assert collect_sorted_rows(
        log_df.select("logged_at", "table_name", "rows_extracted")
    ) == [
        (utc("2025-01-01"), "events", 3),
        (utc("2025-01-02"), "events", 0),
    ]


@pytest.mark.parametrize("write", range(6))
def test_completed_loads_are_logged_exactly_once_after_crash(spark, warehouse, write):
    """Each of the two tables writes three pointers: landing, raw and log."""
    source_df = create_df(spark, "id long, note string, at string", FIRST_BATCH)
    specs = [replace(EVENTS, name=name) for name in "ab"]
    with failing_pointer_write(write), pytest.raises(LoadError, match="made-up crash"):
        ingest(warehouse, lambda _: source_df, specs)
    ingest(warehouse, lambda _: source_df, specs)
    loaded_twice = [
        (name, 0) for name, raw_write in (("a", 1), ("b", 4)) if raw_write < write
    ]
    log_df = warehouse.read_table(LOAD_LOG).select("table_name", "rows_extracted")
    assert collect_sorted_rows(log_df) == sorted([("a", 3), ("b", 3), *loaded_twice])


def test_load_logs_metrics_as_single_json_line(spark, warehouse, load, caplog):
    with caplog.at_level(logging.INFO, "cofre"):
        load(FIRST_BATCH)
    (line,) = caplog.messages
    assert json.loads(line.removeprefix("metrics="))["rows_extracted"] == 3
    log_df = warehouse.read_table(LOAD_LOG)
    parsed_df = parse_log_lines(create_df(spark, "value string", [(line,)]))
    assert collect_sorted_rows(parsed_df.select(log_df.columns)) == collect_sorted_rows(
        log_df
    )


def test_load_health_skips_invalid_lines_and_merges_duplicates(spark):
    def format_line(
        timestamp: str | None, row_count: int | None, seconds: float | None
    ) -> str:
        metrics = {
            "rows_extracted": row_count,
            "extraction_time_sec": None,
            "load_time_sec": seconds,
        }
        return f"INFO metrics={json.dumps({'table': 'a', **metrics, 'timestamp': timestamp})}"

    lines = [
        format_line("2025-01-30", 5, None),
        format_line("2025-01-30", 0, 1.0),
        format_line("2025-03-03", 0, 3.0),
    ]
    # Synthetic invalid input: an unrelated message, a null timestamp and two malformed JSON lines.
    invalid_lines = [
        "INFO started",
        format_line(None, 9, 9),
        format_line("2025-01-01", 9, float("nan")),
    ]
    invalid_lines += [format_line("2025-01-02", 9, 9).replace("}", ",}")]
    assert collect_sorted_rows(
        summarise_load_health(
            create_df(spark, "value string", zip(lines + invalid_lines))
        )
    ) == [
        ("a", date(2025, 1, 1), 1, 0, 5, 1, None, 1.0, 1.0),
        ("a", date(2025, 3, 1), 1, 1, 0, 2, None, 3.0, 3.0),
    ]


def test_custom_date_formats_are_parsed_only_when_configured(warehouse, load):
    date_strings = [
        " 03/04/2025 08:40 ",
        "2025-02",
        "2025-01-05",
        "31/02/2025 08:40",
        "3/04/2025 08:40",
    ]
    rows = [
        (key, "", text)
        for key, text in enumerate([*date_strings, "03/04/2025 24:00", "0000-01"])
    ]

    def load_timestamps(**overrides) -> list:
        load(rows, primary_key=None, **overrides)
        return [ts for *_, ts in collect_sorted_rows(warehouse.read_raw("events"))]

    assert load_timestamps() == [None, None, utc("2025-01-05"), *[None] * 4]
    parsed = [utc("2025-04-03 08:40"), utc("2025-02-01"), utc("2025-01-05")]
    assert load_timestamps(date_layouts={"at": ["%d/%m/%Y %H:%M", "%Y-%m"]}) == [
        *parsed,
        *[None] * 4,
    ]
    with pytest.raises(LoadError, match="layout"):
        load_timestamps(date_layouts={"at": ["%d %b %Y"]})


def test_invalid_timestamps_volume_anomalies_and_rule_violations_only_warn(
    load, caplog
):
    load(FIRST_BATCH, business_rules=("note <> 'new'",))
    assert not caplog.messages
    result = load(SECOND_BATCH, business_rules=("note <> 'new'",))
    assert (result.last_count, result.is_anomaly) == (3, True)
    assert sorted(caplog.messages) == [
        "1 rows of the batch of events break the rule: note <> 'new'",
        "Unusual batch size for events: 2 rows after 3",
        "events.at has no readable time in 1 rows",
    ]


@pytest.mark.parametrize(
    ("last", "count", "expected"),
    [
        (100, 130, True),
        (100, 70, True),
        (100, 0, True),
        (100, 129, False),
        (0, 50, False),
    ],
)
def test_volume_anomaly_threshold(last, count, expected):
    assert is_volume_anomaly(count, last, 30) is expected
    assert is_volume_anomaly(count, None, 30) is False


def test_row_count_threshold_is_configured_per_table(spark, tmp_path):
    log_rows = [
        (table, count, None, None, day)
        for table in ("users", "loans", "unconfigured")
        for count, day in ((100, "2024-01-01"), (140, "2024-01-02"))
    ]
    specs = [replace(USERS, rowcount_warning_pct=50), LOANS]
    anomalies_df = row_count_anomalies(
        spark, write_extract(tmp_path, ingestion_metrics=log_rows), specs
    )
    assert collect_sorted_rows(anomalies_df.select("table_name")) == [
        ("loans",),
        ("unconfigured",),
    ]


def test_ingest_stops_at_failed_table_and_completes_on_retry(spark, warehouse):
    df = create_df(spark, "id long, note string, at string", FIRST_BATCH)
    specs = [replace(EVENTS, name=name) for name in "abc"]

    def read_with_missing_columns(table):
        return df.drop("at").withColumnRenamed("id", "ID") if table == "b" else df

    with pytest.raises(
        LoadError, match="b lacks the required columns id, at"
    ) as exc_info:
        ingest(warehouse, read_with_missing_columns, specs)
    assert isinstance(exc_info.value.__cause__, MissingColumnsError)
    assert warehouse.table_names() == ["landing.a", LOAD_LOG, "raw.a"]

    assert collect_sorted_rows(
        attempt_load(warehouse, read_with_missing_columns, specs)
    ) == [
        ("a", "loaded", None, 0, 3, 2),
        ("b", "failed", "id,at", None, 0, 0),
        ("c", "not_reached", None, None, 0, 0),
    ]
    assert collect_sorted_rows(attempt_load(warehouse, lambda _: df, specs)) == [
        ("a", "loaded", None, 0, 3, 3),
        ("b", "loaded", None, 3, 3, 1),
        ("c", "loaded", None, 3, 3, 1),
    ]


@pytest.mark.parametrize("specs", [[], [EVENTS, EVENTS]], ids=["none", "repeated"])
def test_ingest_rejects_empty_or_duplicate_specs(warehouse, specs):
    with pytest.raises(ValueError):
        ingest(warehouse, warehouse.read_raw, specs)
