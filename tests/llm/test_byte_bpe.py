"""Tests that byte-level BPE encoding matches tiktoken on full texts and decodes losslessly."""

import base64
from hashlib import sha256
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cofre.llm.byte_bpe import (
    DEFAULT_RANKS,
    SPLIT_PATTERN,
    bpe_round_trip,
    decode,
    encode,
    split_into_chunks,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def load_reference_encoding(name: str = DEFAULT_RANKS) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("ranks", "section_chars"),
    [(DEFAULT_RANKS, 1), ("byte_bpe_multi_50k.tiktoken", 1_000)],
)
def test_chunked_encoding_matches_tiktoken_and_round_trips(spark, ranks, section_chars):
    texts, reference = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
    ], load_reference_encoding(ranks)
    result = decode(encode(documents(spark, texts), ranks, section_chars), ranks)
    texts = [text or "" for text in texts]
    expected = [
        (i, reference.encode_ordinary(text), text.encode())
        for i, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result) == expected


@settings(max_examples=2_000, deadline=None, database=None, derandomize=True)
@given(st.text(" \n\t 　\x1c\x85's1.é", max_size=14), st.integers(1, 3))
def test_chunking_preserves_split_pattern_matches(text, size):
    matches = [
        m
        for chunk in split_into_chunks(text, size)
        for m in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_round_trips_very_long_whitespace_and_letter_runs(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\t" * 2_000_000, "x" * 1_000_000]
    decoded = decode(encode(documents(spark, texts))).drop("ids")
    assert collect_sorted_rows(decoded) == [
        (i, text.encode()) for i, text in enumerate(texts)
    ]


def test_partial_utf8_character_decodes_to_raw_bytes(spark):
    first, *rest = load_reference_encoding().encode_ordinary("🙂")
    ids = create_df(
        spark, "doc_id long, ids array<int>", [(1, [first]), (2, rest), (3, None)]
    )
    head, tail, decoded_null = (
        decoded for _, _, decoded in collect_sorted_rows(decode(ids))
    )
    assert head and tail and head + tail == "🙂".encode()
    assert decoded_null == b""


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [(None, "a"), (1, "b"), (1, "b")])
    )
    assert collect_sorted_rows(decode(encode(docs)).drop("ids")) == [
        (None, b"a"),
        (1, b"b"),
        (1, b"b"),
    ]
    assert collect_sorted_rows(decode(encode(documents(spark, [])))) == []


def test_job_hashes_token_ids_and_decoded_bytes_on_sample_data(spark, sample_data):
    reference = load_reference_encoding()
    expected = []
    for doc_id, text in load_sample_texts(sample_data).items():
        ids = reference.encode_ordinary(text)
        digests = (
            sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(
        bpe_round_trip(spark, str(sample_data / "sf0.001"))
    ) == sorted(expected)
