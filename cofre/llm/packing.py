"""Pack documents into training sequences using best-fit decreasing with bound-guided repacking.

Documents are split only if they exceed the sequence length. The chunks are hashed into partitions
of bounded size, and each partition is packed with best-fit decreasing. A lower bound from dual
feasible functions then either proves its sequence count optimal or reports a gap. Chunks in the
underfilled sequences of partitions with a gap are reshuffled and repacked.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.llm.bin_packing import best_fit_decreasing, lower_bound
from cofre.llm.corpus import wrap_in_struct, select_id_and_text, read_documents
from cofre.llm.tokenizer import DEFAULT_TOKENIZER, VocabularyFile, load_tokenizer
from cofre.llm.workers import (
    rebatch_by_bytes,
    expand_run_lengths,
    lengths_to_offsets,
    ship_library,
)
from cofre.operators.frames import union_all
from cofre.runtime import stash

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
PLACEMENT_COLUMNS = ("sequence_id", "offset", "bound_gap")


class PackingBounds(NamedTuple):
    """The number of sequences in a packing and a lower bound on the optimal number."""

    sequences: int
    lower_bound: int


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: str = DEFAULT_TOKENIZER,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into chunks of ``capacity`` tokens.

    Only a document's first chunk may be shorter. A null or empty text yields one chunk containing
    only ``eos_id``. Rows are chunked independently of ``doc_id``, and other columns are ignored.

    Returns:
        One row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset
        in the document), ``length`` and ``ids`` (token ids as little-endian uint32).
    """
    vocab_file = VocabularyFile.read(tokenizer)
    ship_library(docs.sparkSession)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            ids, counts = load_tokenizer(vocab_file).ids(batch["text"])
            ids = np.insert(ids, counts.cumsum(), eos_id).astype("<u4")
            doc_indices, chunk_indices = expand_run_lengths(counts // capacity + 1)
            stop = (counts % capacity + 1)[doc_indices] + chunk_indices * capacity
            start = np.maximum(stop - capacity, 0)
            byte_offsets = (ids.itemsize * lengths_to_offsets(stop - start)).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": start,
                    "length": stop - start,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(chunk_indices), buffers
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(chunk_batches, schema)


def pack_sequences(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    partition_size: int = 25_000,
    max_exchanges: int = 3,
) -> DataFrame:
    """Assign each row a sequence and offset; its ``length`` must be between 1 and ``capacity``.

    Packing uses only a row id and the length. Duplicate rows are placed separately, chunks of equal
    length are interchangeable, and empty input yields no sequences. An exchange (a repacking round)
    never adds a sequence; exchanges stop once one saves no sequences or fewer than two partitions
    have a gap.

    Returns:
        The input rows with ``sequence_id``, ``offset`` and ``bound_gap`` added or overwritten.
        ``bound_gap`` is the sequence count of the row's final partition minus its lower bound.
    """
    wrapped = wrap_in_struct(chunks.drop(*PLACEMENT_COLUMNS))
    indexed = stash(wrapped.withColumn("row", F.monotonically_increasing_id()))
    length = F.col("doc.length").cast("long")
    length_error = F.raise_error(f"A piece's length must lie between 1 and {capacity}")
    valid_length = F.when(length.between(1, capacity), length).otherwise(length_error)
    pending = indexed.select(
        "row", valid_length.alias("length"), F.col("row").alias("sequence_id")
    )
    partial_chunks = pending.where(F.col("length") < capacity)
    placements = _assign_placements(
        partial_chunks, capacity, partition_size, max_exchanges
    )
    return indexed.join(placements, "row", "left").select(
        "doc.*",
        F.coalesce("sequence_id", "row").alias("sequence_id"),
        F.zeroifnull("offset").alias("offset"),
        F.zeroifnull("bound_gap").alias("bound_gap"),
    )


def _assign_placements(
    pending: DataFrame, capacity: int, partition_size: int, max_exchanges: int
) -> DataFrame:
    """Pack chunks, starting from one per sequence, and repack partitions that still have a gap."""
    needs_repack = (F.col("bound_gap") > 0) & ~F.col("is_full")
    finalized, n_pending = [], pending.count()
    for attempt in range(max_exchanges + 1):
        # Partition by sequence so the existing packing can be kept if repacking is worse.
        partition = F.pmod(
            F.xxhash64("sequence_id", F.lit(attempt)), n_pending // partition_size + 1
        )
        partitioned = pending.select(
            partition.alias("partition"), "row", "length", "sequence_id"
        )
        placements = stash(
            partitioned.groupBy("partition").applyInArrow(
                lambda chunks: _repack_partition(chunks, capacity),
                "partition long, row long, length long, sequence_id long, offset long, "
                "is_full boolean, bound_gap long, saved long",
            )
        )
        n_pending, n_gap_partitions, max_saved = placements.agg(
            F.count_if(needs_repack),
            F.count_distinct(F.when(needs_repack, F.col("partition"))),
            F.max("saved"),
        ).first()
        pending = placements.where(needs_repack)
        finalized.append(placements.where(~needs_repack))
        if n_gap_partitions < 2 or (attempt and not max_saved):
            break
    return union_all([*finalized, pending])


def _repack_partition(chunks: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition, keeping the existing packing if it uses fewer sequences."""
    chunks = chunks.sort_by([("sequence_id", "ascending"), ("row", "ascending")])
    row_ids, lengths, old_seq_ids = (
        chunks[name].to_numpy() for name in ("row", "length", "sequence_id")
    )
    head_indices, offsets = best_fit_decreasing(lengths, capacity)
    n_saved = len(np.unique(old_seq_ids)) - len(np.unique(head_indices))
    if n_saved < 0:
        head_indices = np.searchsorted(old_seq_ids, old_seq_ids)
        starts = lengths_to_offsets(lengths)
        offsets = starts[:-1] - starts[head_indices]
        n_saved = 0
    gap = len(np.unique(head_indices)) - lower_bound(
        *np.unique(lengths, return_counts=True), capacity
    )
    return pa.table(
        {
            "partition": chunks["partition"],
            "row": row_ids,
            "length": lengths,
            "sequence_id": row_ids[head_indices],
            "offset": offsets,
            "is_full": np.bincount(head_indices, lengths)[head_indices] == capacity,
            "bound_gap": np.full(len(row_ids), gap),
            "saved": np.full(len(row_ids), n_saved),
        }
    )


def compute_packing_bounds(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> PackingBounds:
    """Compute global bounds from a chunk length histogram, collecting at most ``capacity`` rows."""
    histogram = packed.groupBy("length").agg(
        F.count("*"), F.count_if(F.col("offset") == 0)
    )
    lengths, counts, head_counts = (
        np.array(sorted(histogram.collect()), np.int64).reshape(-1, 3).T
    )
    return PackingBounds(int(head_counts.sum()), lower_bound(lengths, counts, capacity))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return the placement of every document chunk, with a checksum instead of its token ids."""
    chunks = tokenize_and_chunk(docs, tokenizer)
    return pack_sequences(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best fit and return the manifest."""
    return build_packing_manifest(read_documents(spark, data_dir))
