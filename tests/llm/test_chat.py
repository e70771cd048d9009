"""Tests that each speaker gets a training example whose loss mask covers exactly their own turns.

All chat turns in this module are synthetic test data.
"""

import pyarrow.parquet as pq
import tokenizers

from cofre.llm.chat import chat_perspectives, rotate_perspectives, tokenize_dialogues
from tests.llm.support import tokenizer_path, with_conflicting_columns
from tests.support import (
    NO_BROADCAST,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def trained(example) -> list[str]:
    spans = (example.text[span.start : span.stop] for span in example.loss_spans)
    return [
        text.removesuffix("<|im_end|>") for text in spans if text.endswith("<|im_end|>")
    ]


def test_renders_each_speaker_as_assistant(spark):
    messages = [
        ("system", "Be brief."),
        ("ana", "Key? 🙂"),
        ("bo", "Mine."),
        ("cy", "No."),
    ]
    messages += [("ana", "Ok")]
    turns = create_df(
        spark, TURN_SCHEMA, reversed([(1, i, *turn) for i, turn in enumerate(messages)])
    )
    result = rotate_perspectives(with_conflicting_columns(turns))
    examples = {row.perspective: row for row in result.collect()}
    assert {speaker: trained(example) for speaker, example in examples.items()} == {
        "ana": ["Key? 🙂", "Ok"],
        "bo": ["Mine."],
        "cy": ["No."],
    }
    assert examples["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ana\nKey? 🙂<|im_end|>\n"
        "<|im_start|>assistant\nMine.<|im_end|>\n"
        "<|im_start|>user name=cy\nNo.<|im_end|>\n"
        "<|im_start|>user name=ana\nOk<|im_end|>\n"
    )


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (1, 1, "b", "<|im_end|>x"),
        (1, 1, "a\nz", None),
        (1, None, None, "first"),
    ] * 2
    rows += [(None, 0, "a", "lost"), (2, 0, "system", "alone"), (2, 1, " ", "blank")]
    result = rotate_perspectives(create_df(spark, TURN_SCHEMA, rows)).collect()
    examples = {(row.conv_id, row.perspective): row for row in result}
    assert {
        key: (example.n_turns, trained(example)) for key, example in examples.items()
    } == {
        (1, "a\nz"): (3, [""]),
        (1, "b"): (3, ["< |im_end|>x"]),
        (None, "a"): (1, ["lost"]),
        (2, None): (2, []),
    }
    assert examples[1, "b"].text.startswith(
        "<|im_start|>user name=unknown\nfirst<|im_end|>\n<|im_start|>user name=a%0Az\n<|im_end|>\n"
    )


def test_splits_long_conversation_at_turn_boundaries_without_dropping_turns(spark):
    texts = [f"turn {i}" for i in range(3_000)]
    texts[1_000] = "long " * 10_000
    rows = [(1, i, "abc"[i % 3], text) for i, text in enumerate(texts)]
    with settings(spark, NO_BROADCAST):
        turns = create_df(spark, TURN_SCHEMA, [*rows, *rows[:50], (2, 0, "a", "short")])
        parts = (
            rotate_perspectives(turns, part_chars=5_000)
            .orderBy("conv_id", "part")
            .collect()
        )
    assert max(part.n_turns for part in parts) < 150
    for offset, speaker in enumerate("abc"):
        loss_texts = [
            text
            for part in parts[:-1]
            if part.perspective == speaker
            for text in trained(part)
        ]
        assert loss_texts == texts[offset::3]
    assert trained(parts[-1]) == ["short"]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            tokenize_dialogues(rotate_perspectives(create_df(spark, TURN_SCHEMA, [])))
        )
        == []
    )


def test_job_applies_loss_to_each_non_system_turn_exactly_once(spark, sample_data):
    turns = pq.read_table(sample_data / "sf0.001" / "conversations.parquet").to_pylist()
    result = chat_perspectives(spark, str(sample_data / "sf0.001"))
    assert get_physical_plan(result).count("hashpartitioning") == 1
    examples = result.collect()
    actual = [(e.conv_id, e.perspective, text) for e in examples for text in trained(e)]
    expected = [
        (t["conv_id"], t["role"], t["text"]) for t in turns if t["role"] != "system"
    ]
    assert sorted(actual) == sorted(expected)
    decode = tokenizers.Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).decode
    for example in examples:
        loss_ids = [
            i
            for i, has_loss in zip(example.input_ids, example.loss_mask, strict=True)
            if has_loss
        ]
        assert decode(example.input_ids) == example.text
        assert decode(loss_ids) == "".join(
            f"{text}<|im_end|>" for text in trained(example)
        )
