"""Tests that shards are balanced and key assignments stay stable when the set of shards changes."""

from collections import Counter

import pytest

from cofre.llm.sharding import (
    assign_shards,
    document_shards,
    assign_slots,
    write_shards,
)
from tests.llm.support import DOCUMENT_SCHEMA, documents, with_conflicting_columns
from tests.support import (
    NO_BROADCAST,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

SHARDS = [f"s{i}" for i in range(10)]


def test_slot_assignment_is_balanced_and_independent_of_shard_order():
    slot_table = assign_slots(SHARDS, 1_009)
    assert set(Counter(slot_table).values()) == {100, 101}
    assert assign_slots(SHARDS[::-1], 1_009) == slot_table


def test_removing_shard_reassigns_few_slots_from_other_shards():
    before = assign_slots(SHARDS)
    after = assign_slots(SHARDS[:3] + SHARDS[4:])
    num_reassigned = sum(
        old != new for old, new in zip(before, after) if old != SHARDS[3]
    )
    assert num_reassigned / len(before) < 0.01


@pytest.mark.parametrize(
    ("shards", "slots"),
    [(SHARDS, 1_000), (SHARDS, 7), ([], 7), (["a", "a"], 7), (["a"], 2**31 - 1)],
)
def test_rejects_invalid_shards_or_slot_count(shards, slots):
    with pytest.raises(ValueError):
        assign_slots(shards, slots)


def test_writes_rows_to_shard_that_owns_their_slot(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, ["text"] * 5_000), SHARDS, slots=1_009)
    write_shards(sharded_df, str(tmp_path / "out"))
    output_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out"))["doc_id", "slot", "shard"]
    )
    slot_table = assign_slots(SHARDS, 1_009)
    assert [
        doc_id for doc_id, slot, shard in output_rows if shard == slot_table[slot]
    ] == list(range(5_000))
    assert all(
        400 < size < 600
        for size in Counter(shard for *_, shard in output_rows).values()
    )


def test_handles_null_and_duplicate_keys_conflicting_columns_and_empty_input(spark):
    rows = [(None, None), (None, ""), (1, "a" * 1_000_000), (1, "b")]
    sharded_df = assign_shards(
        with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows)), SHARDS
    )
    null_row, null_duplicate, keyed_row, keyed_duplicate = collect_sorted_rows(
        sharded_df["doc_id", "slot", "shard"]
    )
    assert (
        null_row == null_duplicate
        and keyed_row == keyed_duplicate
        and null_row[2] in SHARDS
    )
    int_key_df = assign_shards(create_df(spark, "doc_id int", [(1,)]), SHARDS)
    assert collect_sorted_rows(int_key_df) == [keyed_row]
    assert collect_sorted_rows(assign_shards(documents(spark, []), SHARDS)) == []


def test_job_assigns_all_documents_without_shuffle_or_python_workers(
    spark, sample_data
):
    with settings(spark, NO_BROADCAST):
        result = document_shards(spark, str(sample_data / "sf0.001"))
        plan = get_physical_plan(result)
    assert result.where("shard IS NOT NULL").count() == 200
    assert "BroadcastHashJoin" in plan
    assert not [
        keyword
        for keyword in ("hashpartitioning", "Python", "ExistingRDD")
        if keyword in plan
    ]
