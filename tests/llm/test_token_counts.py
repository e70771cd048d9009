"""Token counts match those from encoding the full text with the reference tokenizer."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cofre.llm import tokenizer
from cofre.llm.token_counts import count_tokens, token_counts
from cofre.llm.tokenizer import VocabularyFile, load_tokenizer
from cofre.llm.workers import slice_by_bytes
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
    load_sample_texts,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
FRAGMENTS = (*" \n\t\r.,!?'<|>sA1éà▁  　\x85\x1c", " ", "the", "'ll", "<|endoftext|>")
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def file_and_library(request):
    """Return a tokenizer file name and the reference library's encode function."""
    path = tokenizer_path(request.param)
    if path.endswith(".model"):
        return (
            request.param,
            sentencepiece.SentencePieceProcessor(model_file=path).encode,
        )
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    return (
        request.param,
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_text_splitting_preserves_token_ids(file_and_library, texts):
    file_name, encode = file_and_library
    ids, counts = load_tokenizer(VocabularyFile.read(file_name)).ids(
        pa.array(texts, pa.string())
    )
    expected = [encode(text) for text in texts]
    assert counts.tolist() == [len(token_ids) for token_ids in expected]
    assert ids.tolist() == [token for token_ids in expected for token in token_ids]


def test_counts_match_reference_for_edge_case_and_long_texts(spark, file_and_library):
    file_name, encode = file_and_library
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000)]
    counts_df = count_tokens(documents(spark, texts), file_name, batch_bytes=100)
    expected = [(doc_id, len(encode(text or ""))) for doc_id, text in enumerate(texts)]
    assert collect_sorted_rows(counts_df.select("doc_id", "n_tokens")) == expected


def test_text_can_span_batches_and_overflow_word_cache(monkeypatch):
    monkeypatch.setattr(tokenizer, "BATCH_BYTES", 500)
    monkeypatch.setattr(tokenizer, "REMEMBERED_BYTES", 300)
    texts = [generate_text(seed, 400) for seed in range(3)]
    lengths = load_tokenizer(VocabularyFile.read(TOKENIZER_FILES[0])).lengths(
        pa.array(texts)[1:]
    )
    assert lengths.tolist() == [
        len(ids) for ids in encode_with_reference_tokenizer(texts[1:])
    ]


def test_batches_are_balanced_by_bytes_not_rows():
    texts = pa.array(["a" * size for size in (4, 4, 4, 25, 1, 1, 1, 1, 0)])
    batches = [
        np.arange(9)[batch_slice].tolist() for batch_slice in slice_by_bytes(texts, 10)
    ]
    assert batches == [[0, 1], [2], [3], [4, 5, 6, 7, 8]]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [(None, "a b"), (1, "a"), (1, "a")])
    )
    assert collect_sorted_rows(count_tokens(docs_df).select("doc_id", "n_tokens")) == [
        (None, 2),
        (1, 1),
        (1, 1),
    ]
    assert collect_sorted_rows(count_tokens(documents(spark, []))) == []


def test_job_counts_sample_tokens_without_shuffle(spark, sample_data):
    texts = load_sample_texts(sample_data)
    counts = map(len, encode_with_reference_tokenizer(texts.values()))
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 1024)
        for doc_id, n in zip(texts, counts)
    ]
    result_df = token_counts(spark, str(sample_data / "sf0.001"))
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert "Exchange" not in get_physical_plan(result_df)
