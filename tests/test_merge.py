"""Test upserting a batch into a target table by merge key."""

import pytest

from cofre.operators.checks import MissingColumnsError
from cofre.operators.merge import DuplicateKeyError, merge_upsert, prepare_merge
from tests.support import (
    NO_BROADCAST,
    create_df,
    collect_sorted_rows,
    settings,
    sort_rows,
    written_plans,
)

KEY_VALUE_SCHEMA = "id long, value string"
EXISTING_ROWS = [(None, "keyless"), (1, "one"), (2, "two")]


@pytest.fixture
def target(spark, warehouse):
    table = warehouse.table("raw.things")
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, EXISTING_ROWS))
    return table


def test_upsert_updates_matched_rows_and_inserts_unmatched_rows(spark, target):
    batch_df = create_df(
        spark, KEY_VALUE_SCHEMA, [(1, None), (3, "three"), (None, "a"), (None, "a")]
    )
    merge_upsert(target, batch_df, "id")
    null_key_rows = [(None, "a"), (None, "a"), (None, "keyless")]
    assert collect_sorted_rows(target.read()) == [
        *null_key_rows,
        (1, None),
        (2, "two"),
        (3, "three"),
    ]


def test_upsert_is_idempotent(spark, target):
    batch_df = create_df(spark, KEY_VALUE_SCHEMA, [(2, "changed"), (3, "three")])
    merge_upsert(target, batch_df, "id")
    first_result = collect_sorted_rows(target.read())
    merge_upsert(target, batch_df, "id")
    merge_upsert(target, batch_df.limit(0), "id")
    assert collect_sorted_rows(target.read()) == first_result


def test_upsert_preserves_target_schema(spark, target):
    merge_upsert(
        target,
        create_df(spark, "extra int, value string, id int", [(9, "changed", 2)]),
        "id",
    )
    assert target.read().dtypes == [("id", "bigint"), ("value", "string")]
    assert collect_sorted_rows(target.read()) == [*EXISTING_ROWS[:2], (2, "changed")]


@pytest.mark.parametrize(
    ("schema", "rows", "error"),
    [
        (KEY_VALUE_SCHEMA, [(1, "a"), (1, "b")], DuplicateKeyError),
        (KEY_VALUE_SCHEMA, [(9, "new"), (9, "new")], DuplicateKeyError),
        ("id long", [(1,)], MissingColumnsError),
    ],
)
def test_rejected_batch_leaves_target_unchanged(spark, target, schema, rows, error):
    with pytest.raises(error):
        merge_upsert(target, create_df(spark, schema, rows), "id")
    assert collect_sorted_rows(target.read()) == EXISTING_ROWS


@pytest.mark.parametrize("joining", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize(
    ("stored", "rows", "kept"),
    [
        (
            EXISTING_ROWS * 2,
            [(1, None), (None, "a"), (None, "a")],
            [EXISTING_ROWS[0], EXISTING_ROWS[2]] * 2,
        ),
        (EXISTING_ROWS[1:], [(1, "a"), (2, "b")], []),
        (EXISTING_ROWS, [(3, "new")], EXISTING_ROWS),
        (EXISTING_ROWS, [(None, "a")], EXISTING_ROWS),
        (EXISTING_ROWS, [], EXISTING_ROWS),
        ([], EXISTING_ROWS, []),
    ],
    ids=[
        "repeated",
        "all_replaced",
        "all_new",
        "keyless",
        "empty_batch",
        "empty_target",
    ],
)
def test_snapshot_merge_matches_batch_merge(spark, target, joining, stored, rows, kept):
    batch = target.stage(create_df(spark, KEY_VALUE_SCHEMA, rows))
    for is_snapshot in (False, True):
        target.replace(create_df(spark, KEY_VALUE_SCHEMA, stored).coalesce(1))
        with settings(spark, joining):
            pending_merge = prepare_merge(target, batch, "id", is_snapshot)
        pending_merge.publish()
        assert pending_merge.removed_rows == len(stored) - len(kept)
        on_disk_df = spark.read.parquet(*target.paths(), mergeSchema=True)
        assert collect_sorted_rows(on_disk_df) == sort_rows(kept + rows)


def test_snapshot_merge_does_not_rewrite_files_without_matching_keys(spark, target):
    unmatched_files = set(target.read().inputFiles())
    target.append(
        create_df(spark, KEY_VALUE_SCHEMA, [(3, "kept"), (4, "old")]).coalesce(1)
    )
    files_before = set(target.read().inputFiles())
    rows = [(key, "new") for key in range(4, 1000)]
    prepare_merge(
        target,
        target.stage(create_df(spark, KEY_VALUE_SCHEMA, rows)),
        "id",
        is_snapshot=True,
    ).publish()
    assert files_before & set(target.read().inputFiles()) == unmatched_files
    assert collect_sorted_rows(target.read()) == [*EXISTING_ROWS, (3, "kept"), *rows]


@pytest.mark.parametrize("joining", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_snapshot_merge_preserves_rows_when_file_names_collide(spark, target, joining):
    for key in (3, 4):
        target.append(
            target.stage_records([{"id": key, "value": "old"}], target.schema())
        )
    rows = [(key, "new") for key in range(4, 1000)]
    batch = target.stage(create_df(spark, KEY_VALUE_SCHEMA, rows))
    with settings(spark, joining):
        prepare_merge(target, batch, "id", is_snapshot=True).publish()
    assert collect_sorted_rows(target.read()) == [*EXISTING_ROWS, (3, "old"), *rows]


def test_small_snapshot_does_not_rewrite_large_target(spark, target):
    target.append(
        create_df(spark, KEY_VALUE_SCHEMA, [(key, "old") for key in range(10, 2000)])
    )
    batch = target.stage(create_df(spark, KEY_VALUE_SCHEMA, [(3, "new")]))
    with written_plans() as plans:
        prepare_merge(target, batch, "id", is_snapshot=True)
    assert plans == []


def test_snapshot_merge_rejects_duplicate_keys(spark, target):
    batch = target.stage(create_df(spark, KEY_VALUE_SCHEMA, EXISTING_ROWS * 2))
    with pytest.raises(DuplicateKeyError):
        prepare_merge(target, batch, "id", is_snapshot=True)
    assert collect_sorted_rows(target.read()) == EXISTING_ROWS
