"""Build training examples from multi-party dialogues, one from each participant's perspective.

A chat model learns only from the assistant's turns. Rendering a dialogue once per participant, with
that speaker as the assistant and the others as named users, lets it learn from every turn exactly
once::

    <|im_start|>user name=ana
    Who has the key?<|im_end|>
    <|im_start|>assistant
    I do.<|im_end|>
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofre.llm.corpus import read_table, text_or_empty
from cofre.llm.tokenizer import (
    DEFAULT_TOKENIZER,
    BatchTokenizer,
    VocabularyFile,
    load_tokenizer,
)
from cofre.llm.workers import (
    rebatch_by_bytes,
    expand_run_lengths,
    lengths_to_offsets,
    ship_library,
)
from cofre.operators.ordered import OrderedGroups, RunningSum
from cofre.operators.skew import join_null_safe
from cofre.runtime import stash

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
PART_CHARS = 1_000_000

_TURN_ORDER_COLUMNS = ["turn", "speaker", "text_hash"]


def rotate_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", part_chars: int = PART_CHARS
) -> DataFrame:
    """Render every conversation once for each participant.

    Conversations longer than ``part_chars`` characters are split at turn boundaries into parts of
    roughly that size. Each part is a separate example, rendered once per speaker in that part, so
    no task holds a whole conversation and no turn is dropped or truncated.

    The ``system`` speaker keeps its role, and null or blank speakers are named ``unknown``. Neither
    becomes the assistant; a part with no other speaker is rendered once, with a null perspective.
    Null text is treated as empty, and ``<|`` is escaped as ``< |`` to prevent turn marker injection.

    Null ``turn`` values sort first, and ties are broken by speaker, then by text hash. Duplicate
    rows are removed, and rows with a null ``conv_id`` form one conversation. Empty input produces
    empty output, and other columns are ignored.

    Args:
        turns_df: Rows with ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``.

    Returns:
        ``conv_id``, ``part``, ``perspective``, ``n_turns``, ``text`` and ``loss_spans``: the
        ``[start, stop)`` code point range of each assistant turn, including its end marker.
    """
    cleaned_df = turns_df.select(
        "conv_id",
        "turn",
        F.nullif(F.trim(F.col(speaker_col).cast("string")), F.lit("")).alias("speaker"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.replace(text_or_empty(), F.lit("<|"), F.lit("< |")).alias("text"),
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct(*_TURN_ORDER_COLUMNS, "text"))
    ).alias("turns")
    parts_df = (
        _with_part_numbers(cleaned_df, part_chars)
        .groupBy("conv_id", "part")
        .agg(sorted_turns)
    )
    participants = F.array_distinct(
        F.filter("turns.speaker", lambda name: name != SYSTEM)
    )
    perspectives_df = parts_df.withColumn("perspective", F.explode_outer(participants))
    return _render(perspectives_df)


def _with_part_numbers(turns_df: DataFrame, part_chars: int) -> DataFrame:
    """Add increasing ``part`` numbers, sorting only the turn sizes of oversized conversations."""
    name_size = F.zeroifnull(F.length("speaker"))
    size = F.length("text") + name_size + len(f"{TURN_START}user name=\n{TURN_END}\n")
    sizes_df = turns_df.select("conv_id", *_TURN_ORDER_COLUMNS, size.alias("size"))
    totals_df = sizes_df.groupBy("conv_id").agg(F.sum("size").alias("total"))
    oversized_df = stash(totals_df.where(F.col("total") > part_chars))
    oversized_conv_turns_df = stash(
        join_null_safe(sizes_df, oversized_df, ["conv_id"], "left_semi").distinct()
    )
    running_totals = OrderedGroups.of(
        oversized_conv_turns_df, ["conv_id"], _TURN_ORDER_COLUMNS
    ).measure(stop=RunningSum("size"))
    part = F.expr(f"(stop - size) div {part_chars}").alias("part")
    parts_df = stash(
        running_totals.rows().select("conv_id", *_TURN_ORDER_COLUMNS, part)
    )
    joined_df = join_null_safe(
        turns_df, parts_df, ["conv_id", *_TURN_ORDER_COLUMNS], "left"
    )
    return joined_df.withColumn("part", F.zeroifnull("part"))


def _render(perspectives_df: DataFrame) -> DataFrame:
    """Render each perspective as ChatML text with its loss spans.

    The window and aggregation reuse the existing partitioning by part, so neither adds a shuffle.
    """
    group_keys = ["conv_id", "part", "perspective"]
    turns_df = perspectives_df.select(
        *group_keys, F.posexplode("turns").alias("place", "said")
    )
    speaker = F.col("said.speaker")
    is_assistant = speaker == F.col("perspective")
    role = (
        F.when(speaker == SYSTEM, SYSTEM)
        .when(is_assistant, "assistant")
        .otherwise(_format_user_role(speaker))
    )
    body = F.concat("said.text", F.lit(TURN_END))
    lines_df = turns_df.select(
        *group_keys,
        "place",
        F.concat(F.lit(TURN_START), role, F.lit("\n"), body, F.lit("\n")).alias("line"),
        F.when(is_assistant, F.length(body)).alias("trained"),
    )
    stop = (
        F.sum(F.length("line")).over(Window.partitionBy(*group_keys).orderBy("place"))
        - 1
    )
    span = F.struct((F.col("stop") - F.col("trained")).alias("start"), "stop")
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line")))
    return (
        lines_df.withColumn("stop", stop)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(sorted_lines["line"], "").alias("text"),
            F.sort_array(F.collect_list(F.when(F.isnotnull("trained"), span))).alias(
                "loss_spans"
            ),
        )
    )


def _format_user_role(speaker: Column) -> Column:
    """Build the role header for a named user.

    Percent-encoding keeps turn markers and newlines out of the header without name collisions.
    """
    return F.concat(
        F.lit("user name="), F.url_encode(F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)))
    )


def tokenize_dialogues(
    rendered_df: DataFrame, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Add ``input_ids`` and a per-token ``loss_mask`` to the output of `rotate_perspectives`.

    Text inside and outside the loss spans is encoded separately, so no token is partially masked.
    """
    vocab_file = VocabularyFile.read(tokenizer)
    ship_library(rendered_df.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            ids, mask = _encode_with_loss_mask(
                load_tokenizer(vocab_file), batch["text"], batch["loss_spans"]
            )
            yield batch.append_column("input_ids", ids).append_column("loss_mask", mask)

    rendered_df = rendered_df.drop("input_ids", "loss_mask")
    schema = (
        f"{rendered_df.schema.toDDL()}, input_ids array<int>, loss_mask array<boolean>"
    )
    return rendered_df.mapInArrow(tokenize_batches, schema)


def _encode_with_loss_mask(
    tokenizer: BatchTokenizer, texts: pa.Array, loss_spans: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Return the token IDs and loss mask for each text.

    Each text is split into segments that alternate between outside and inside its loss spans.
    """
    segments = []
    for text, spans in zip(texts.to_pylist(), loss_spans.to_pylist(), strict=True):
        boundaries = [
            0,
            *chain.from_iterable(span.values() for span in spans),
            len(text),
        ]
        segments.append([text[start:stop] for start, stop in pairwise(boundaries)])
    segment_counts = np.array([len(text_segments) for text_segments in segments])
    ids, lengths = tokenizer.ids(pa.array(chain.from_iterable(segments), pa.string()))
    offsets = lengths_to_offsets(lengths)[lengths_to_offsets(segment_counts)]
    mask = np.repeat(expand_run_lengths(segment_counts)[1] % 2 == 1, lengths)
    return pa.ListArray.from_arrays(offsets, ids), pa.ListArray.from_arrays(
        offsets, mask
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every conversation into one loss-masked training example per participant."""
    return tokenize_dialogues(
        rotate_perspectives(read_table(spark, data_dir, "conversations"))
    )
