"""Tests that each token is packed exactly once and the sequence count is near a valid lower bound."""

import random
import zlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from cofre.llm.bin_packing import best_fit_decreasing, lower_bound
from cofre.llm.packing import (
    assemble_sequences,
    compute_packing_bounds,
    tokenize_and_chunk,
    pack_sequences,
    packed_sequences,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def find_min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = (i for i, load in enumerate(loads) if load + first <= capacity)
    choices = [(*loads[:i], loads[i] + first, *loads[i + 1 :]) for i in feasible_bins]
    return min(
        find_min_bin_count(rest, capacity, choice)
        for choice in [*choices, (*loads, first)]
    )


def assert_contiguous_packing(packed, capacity: int) -> None:
    placements = collect_sorted_rows(packed["sequence_id", "offset", "length"])
    for _, chunks in groupby(placements, lambda row: row[0]):
        end = 0
        for _, offset, length in chunks:
            assert offset == end
            end += length
        assert end <= capacity


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=7), st.integers(20, 23))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bin_ids, _ = best_fit_decreasing(np.array(lengths, int), capacity)
    bound = lower_bound(
        *np.unique(np.array(lengths, int), return_counts=True), capacity
    )
    assert (
        sum(lengths) / capacity
        <= bound
        <= find_min_bin_count(lengths, capacity)
        <= len(set(bin_ids))
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34]), np.array([30]), 100) == 15
    assert lower_bound(np.array([45, 60]), np.array([10, 10]), 100) == 15


def test_best_fit_assigns_item_to_fullest_feasible_bin():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [9, 0, 0, 5])


def test_documents_can_be_reconstructed_from_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (14, 15, 16, 31, 32)),
        generate_text(1, 10_000),
    ]
    packed = pack_sequences(
        tokenize_and_chunk(documents(spark, texts), capacity=16), capacity=16
    )
    assert_contiguous_packing(packed, 16)
    sequences = {
        n: np.frombuffer(ids, "<u4")
        for n, ids, *_ in collect_sorted_rows(assemble_sequences(packed))
    }
    restored = [[] for _ in texts]
    for (
        doc_id,
        chunk_index,
        start,
        length,
        _,
        sequence_id,
        offset,
        _,
    ) in collect_sorted_rows(packed):
        assert start == len(restored[doc_id]) and (chunk_index == 0 or length == 16)
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    assert restored == [[*ids, 2] for ids in encode_with_reference_tokenizer(texts)]


def test_exchanges_reduce_sequence_count_for_small_partitions(spark):
    rng = random.Random(1)
    lengths = [rng.randint(15, 70) for _ in range(4_000)]
    chunks = create_df(spark, "n long, length long", enumerate(lengths))
    baseline_count, bound = compute_packing_bounds(
        pack_sequences(chunks, 100, partition_size=400, max_exchanges=0), 100
    )
    packed = pack_sequences(chunks, 100, partition_size=400)
    assert_contiguous_packing(packed, 100)
    assert collect_sorted_rows(packed["n", "length"]) == list(enumerate(lengths))
    assert bound <= compute_packing_bounds(packed, 100).sequences < baseline_count


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [(None, "a"), (1, "a"), (1, "a")])
    )
    assert collect_sorted_rows(
        pack_sequences(tokenize_and_chunk(docs))["offset", "bound_gap"]
    ) == [(0, 0), (2, 0), (4, 0)]
    assert compute_packing_bounds(
        pack_sequences(tokenize_and_chunk(documents(spark, [])))
    ) == (0, 0)


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(PySparkException, match="between 1 and 10"):
        pack_sequences(create_df(spark, "length long", [(11,)]), capacity=10)


def test_job_packs_sample_data_near_optimally(spark, sample_data):
    texts = load_sample_texts(sample_data)
    expected = []
    for doc_id, ids in zip(texts, encode_with_reference_tokenizer(texts.values())):
        ids = np.array([*ids, 2], "<u4")
        stops = range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (doc_id, chunk_index, start, stop - start, zlib.crc32(ids[start:stop]))
            )
    packed = packed_sequences(spark, str(sample_data / "sf0.001"))
    assert collect_sorted_rows(packed.select(packed.columns[:5])) == sorted(expected)
    assert_contiguous_packing(packed, 1024)
    num_sequences, bound = compute_packing_bounds(packed)
    assert bound <= num_sequences <= 1.01 * bound
