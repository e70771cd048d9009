"""Byte-level BPE with the tiktoken library and a local rank file."""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.llm.corpus import select_id_and_text, read_documents
from cofre.llm.tokenizer import VocabularyFile
from cofre.llm.workers import (
    rebatch_by_bytes,
    lengths_to_offsets,
    ship_library,
    slice_by_size,
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 2**16
DECODING_BATCH_IDS = 2**19

# Whitespace as matched by SPLIT_PATTERN; Python's \s also matches four control characters.
_SPACE = r"[^\S\x1c-\x1f]"
# A SPLIT_PATTERN match always starts at the first and last whitespace character between two words.
_SAFE_BOUNDARY = re.compile(rf"(?<!{_SPACE}){_SPACE}|{_SPACE}(?!{_SPACE}|\Z)")
# Adds no new matches, but stops tiktoken from backtracking through very long runs of whitespace.
_TRAILING_SPACE = r"\s++$"


def split_into_chunks(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Split text at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def encode(
    docs_df: DataFrame, ranks: str = DEFAULT_RANKS, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Encode each row's full text, returning only ``doc_id`` and the token ``ids``.

    Special token strings are treated as ordinary text. Texts longer than ``chunk_chars`` characters
    are encoded in chunks, with the same result. Null or empty text produces an empty array, and
    duplicate rows are preserved. Empty input produces empty output. No shuffle is required.
    """
    file = VocabularyFile.read(ranks)
    ship_library(docs_df.sparkSession)

    def encode_text(text: str) -> np.ndarray:
        encoding = _load_encoding(file)
        chunks = split_into_chunks(text, chunk_chars)
        return np.concatenate(
            [encoding.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks]
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            ids_per_doc = [encode_text(text) for text in batch["text"].to_pylist()]
            offsets = lengths_to_offsets([len(ids) for ids in ids_per_doc])
            ids = pa.ListArray.from_arrays(
                offsets, np.concatenate(ids_per_doc).astype(np.int32)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return select_id_and_text(docs_df).mapInArrow(
        encode_batches, "doc_id long, ids array<int>"
    )


def decode(encoded_df: DataFrame, ranks: str = DEFAULT_RANKS) -> DataFrame:
    """Decode token IDs to raw bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    The bytes are not decoded as UTF-8, so sequences that end mid-character lose no data. Null or
    empty ``ids`` decode to empty bytes. An out-of-vocabulary ID raises an error.
    """
    file = VocabularyFile.read(ranks)
    ship_library(encoded_df.sparkSession)

    def decode_ids(ids: np.ndarray) -> bytes:
        starts = range(0, len(ids), DECODING_BATCH_IDS)
        chunks = (ids[start : start + DECODING_BATCH_IDS].tolist() for start in starts)
        return b"".join(map(_load_encoding(file).decode_bytes, chunks))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_size(lengths, DECODING_BATCH_IDS):
                ids_per_doc = np.split(
                    batch["ids"][row_slice].flatten().to_numpy(),
                    lengths[row_slice].cumsum()[:-1],
                )
                decoded = pa.array(map(decode_ids, ids_per_doc), pa.binary())
                yield batch[row_slice].append_column("decoded", decoded)

    input_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return input_df.mapInArrow(
        decode_batches, "doc_id long, ids array<int>, decoded binary"
    )


@lru_cache(maxsize=2)
def _load_encoding(file: VocabularyFile) -> tiktoken.Encoding:
    lines = map(bytes.split, filter(None, file.content.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = SPLIT_PATTERN.replace(r"|\s+", rf"|{_TRAILING_SPACE}|\s+", 1)
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks: str = DEFAULT_RANKS
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests for auditing both steps."""
    decoded_df = decode(encode(read_documents(spark, data_dir), ranks), ranks)
    return decoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
