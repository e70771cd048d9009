"""Tests for atomic publishing, copy-on-write upserts and scan-only reads of warehouse tables."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cofre.folders import Folder, create_scratch_folder
from cofre.runtime import ScratchSpace
from cofre.warehouse import MicroBatch, Warehouse
from tests.support import (
    NO_BROADCAST,
    another_run,
    failing_pointer_write,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    sort_rows,
)

KEY_VALUE_SCHEMA = "id long, value string"


def test_table_exists_only_after_publish(spark, warehouse):
    table = warehouse.table("raw.things")
    df = create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, None)])
    batch = table.stage(df, {"nulls": F.count_if(F.isnull("value"))})
    assert (batch.row_count, batch.metrics) == (2, {"nulls": 1})
    assert not table.exists()
    with pytest.raises(LookupError, match="raw.things"):
        table.read()

    table.replace(batch)
    assert collect_sorted_rows(Warehouse(spark, warehouse.root).read_raw("things")) == [
        (1, "a"),
        (2, None),
    ]


def test_replace_overwrites_rows_and_schema_without_affecting_existing_readers(
    spark, warehouse
):
    table = warehouse.table("mart.things")
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    snapshot_df = table.read()
    snapshot_paths = [*table.paths(), table.pointer_file()]
    table.replace(create_df(spark, "other int", []))
    assert (table.read().columns, collect_sorted_rows(table.read())) == (["other"], [])
    assert collect_sorted_rows(snapshot_df) == [(1, "a")]
    assert warehouse.unused_paths() == snapshot_paths


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    for name in ("mart.one", "mart.other"):
        warehouse.table(name).replace(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('disk on fire')) AS id"
    )
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        warehouse.replace_together(
            {"mart.one": spark.range(5), "mart.other": failing_df}
        )
    assert [warehouse.read_table(name).count() for name in warehouse.table_names()] == [
        2,
        2,
    ]


@pytest.mark.parametrize("write", range(3))
def test_multi_table_replace_is_atomic(spark, warehouse, write):
    def replace_both(row_count: int) -> None:
        warehouse.replace_together(
            {"mart.one": spark.range(row_count), "mart.other": spark.range(row_count)}
        )

    def get_row_counts() -> list[int]:
        return [warehouse.read_table(name).count() for name in warehouse.table_names()]

    for counts_before, row_count in (([], 2), ([2, 2], 5)):
        with failing_pointer_write(write), pytest.raises(
            OSError, match="made-up crash"
        ):
            replace_both(9)
        assert get_row_counts() == counts_before
        replace_both(row_count)
        assert get_row_counts() == [row_count, row_count]


@pytest.fixture
def ranged(spark, warehouse):
    """Return a table with keys 0 to 99, range-partitioned into four files."""
    table = warehouse.table("raw.things")
    table.replace(
        spark.range(0, 100, numPartitions=4).selectExpr("id", "'old' AS value")
    )
    return table


def test_upsert_rewrites_only_matching_files_and_keeps_reads_scan_only(spark, ranged):
    first_file, *other_files = sorted(ranged.read().inputFiles())
    with settings(spark, NO_BROADCAST):
        ranged.upsert(
            create_df(spark, KEY_VALUE_SCHEMA, [(3, "new"), (100, "new")]), ["id"]
        )
        plan = get_physical_plan(ranged.read())
    assert not [
        operator for operator in ("Join", "Exchange", "Filter") if operator in plan
    ]
    assert set(ranged.read().inputFiles()) & {first_file, *other_files} == set(
        other_files
    )
    value_counts_df = spark.read.parquet(*ranged.paths()).groupBy("value").count()
    assert collect_sorted_rows(value_counts_df) == [("new", 2), ("old", 99)]


def test_upsert_appends_new_keys_without_rewriting_files(spark, ranged):
    paths_before = ranged.paths()
    ranged.upsert(
        create_df(spark, KEY_VALUE_SCHEMA, [(-1, "new"), (100, "new")]), ["id"]
    )
    assert ranged.paths()[:-1] == paths_before


def test_replaced_files_are_listed_as_unused_and_deleted_only_by_owning_run(
    spark, warehouse, ranged
):
    replaced_file = Path(min(ranged.read().inputFiles()).removeprefix("file:"))
    ranged.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(3, "new")]), ["id"])
    rows_after_upsert = collect_sorted_rows(ranged.read())
    assert [path for path in warehouse.unused_paths() if "/data/" in path] == [
        str(replaced_file)
    ]
    with another_run():
        warehouse.discard_own_leftovers(ranged.name)
    assert replaced_file.exists()
    warehouse.discard_own_leftovers(ranged.name)
    assert not replaced_file.exists()

    ranged.compact()
    (compacted_path,) = ranged.paths()
    assert collect_sorted_rows(spark.read.parquet(compacted_path)) == rows_after_upsert


def test_export_deletes_previous_export_only_from_same_run(spark, warehouse):
    with another_run():
        warehouse.export("things", spark.range(1))
    for row_count in (2, 3):
        warehouse.export("things", spark.range(row_count))
        assert spark.read.json(f"{warehouse.root}/export/things").count() == row_count
        assert spark.read.json(warehouse.unused_paths()).count() == 1


def test_publish_fails_after_concurrent_write(spark, ranged):
    change = ranged.prepare_upsert(
        create_df(spark, KEY_VALUE_SCHEMA, [(3, "lost")]), ["id"]
    )
    ranged.append(create_df(spark, KEY_VALUE_SCHEMA, [(100, "kept")]))
    with pytest.raises(FileExistsError):
        change.publish()


def test_path_referenced_by_catalog_stays_in_use(spark, warehouse, ranged):
    warehouse.publish_in_catalog(ranged.name)
    (published_path,) = ranged.paths()
    ranged.replace(spark.range(3))
    assert published_path not in warehouse.unused_paths()
    assert spark.table("bank_raw.things").count() == 100
    warehouse.keep_catalog_current(ranged.name)
    assert published_path in warehouse.unused_paths()
    assert collect_sorted_rows(spark.newSession().table("bank_raw.things")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_upsert_is_null_safe_on_all_key_columns_except_first(spark, warehouse):
    table = warehouse.table("mart.things")
    schema = "day int, label string, total int"
    for total in (1, 2):
        table.upsert(
            create_df(spark, schema, [(1, None, total), (None, "a", total)]),
            ["day", "label"],
        )
    assert collect_sorted_rows(table.read()) == [
        (None, "a", 1),
        (None, "a", 2),
        (1, None, 2),
    ]


def test_random_upserts_and_deletes_match_in_memory_model(spark, warehouse):
    rng = random.Random(11)
    table = warehouse.table("raw.things")
    expected = [(key, "start") for key in range(60)]
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, expected))
    for step in range(14):
        new_rows = [
            (key, f"step {step}") for key in rng.sample(range(55, 65), rng.randrange(4))
        ]
        delete_keys = {key for key, _ in new_rows} | {rng.randrange(65)}
        delete_keys_df = create_df(spark, "id long", [(key,) for key in delete_keys])
        table.upsert(
            create_df(spark, KEY_VALUE_SCHEMA, new_rows),
            ["id"],
            removing=delete_keys_df,
        )
        expected = [row for row in expected if row[0] not in delete_keys] + new_rows
        assert collect_sorted_rows(table.read()) == sort_rows(expected)


def test_table_rejects_schema_mismatch_and_accepts_any_upsert_key(spark, warehouse):
    table = warehouse.table("raw.things")
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]), ["id"])
    with pytest.raises(ValueError, match="value:string"):
        table.append(create_df(spark, "id long, value int", [(2, 2)]))
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(2, "a")]), ["value"])
    assert collect_sorted_rows(table.read()) == [(2, "a")]


def test_table_tracks_applied_micro_batches_per_stream(spark, warehouse):
    table = warehouse.table("meta.things")
    table.append(spark.range(1), MicroBatch("cards", 4))
    table.append(spark.range(1))
    micro_batches = [
        MicroBatch("cards", 4),
        MicroBatch("cards", 5),
        MicroBatch("loans", 0),
    ]
    assert [table.has_applied(micro_batch) for micro_batch in micro_batches] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("name", ["users", "raw.a.b", "raw./../x", "raw.*"])
def test_rejects_invalid_table_name(warehouse, name):
    with pytest.raises(ValueError, match="layer.table"):
        warehouse.table(name)


def test_published_version_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_file("1.json", b"first")
    with pytest.raises(FileExistsError):
        folder.create_file("1.json", b"second")
    assert folder.read_text("1.json") == "first"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_folder(spark, "test").path
    second_path = create_scratch_folder(spark, "test").path
    assert first_path != second_path
    assert (
        Path(first_path).parent
        == Path(second_path).parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )


def test_scratch_tables_are_deleted_on_exit_and_other_folders_are_protected(
    spark, tmp_path
):
    with ScratchSpace(spark) as scratch:
        file = Path(scratch.stash(spark.range(1)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
