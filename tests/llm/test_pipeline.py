"""Tests that each pipeline stage drops exactly the documents it targets.

The toxic word used in this module is synthetic test data.
"""

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    encode_with_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

PAGE_SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, data_dir, pages, labels) -> str:
    with_conflicting_columns(create_df(spark, PAGE_SCHEMA, pages)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_documents_are_dropped_at_expected_stage(spark, tmp_path, monkeypatch):
    clean = {n: generate_text(n, 60 + 9 * n) for n in range(60)}
    low_quality = dict(enumerate([*EDGE_CASE_TEXTS, "again and " * 100], 100))
    toxic = {n: f"{generate_text(n, 200)} zapyou zapyou" for n in range(200, 230)}
    duplicates = {300: clean[5], 301: clean[6].replace(" ", "\n")}
    near_duplicates = {
        400: replace_random_words(clean[50], 1, 3),
        401: replace_random_words(clean[50], 2, 3),
    }
    texts = clean | low_quality | toxic | duplicates | near_duplicates
    pages = [(n, text, f"host{n % 3}" if n % 7 else None) for n, text in texts.items()]
    labels = [
        *((n, 0) for n in range(40)),
        *((n, 1) for n in range(200, 215)),
        (41, None),
    ]
    data_dir = write_tables(spark, tmp_path, [*pages, pages[0]], labels)

    stage_inputs = []

    def record_inputs(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(
                (
                    docs.dtypes,
                    [
                        doc_id
                        for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))
                    ],
                )
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, data_dir)
    assert all(dtypes == stage_inputs[0][0] for dtypes, _ in stage_inputs)
    assert [ids for _, ids in stage_inputs[1:]] == [
        [0, *clean, *toxic, *duplicates, *near_duplicates],
        [0, *clean, *duplicates, *near_duplicates],
        [*clean, *near_duplicates],
        [*clean],
    ]
    lengths = [len(ids) + 1 for ids in encode_with_reference_tokenizer(clean.values())]
    assert collect_sorted_rows(packed.groupBy("doc_id").sum("length")) == list(
        zip(clean, lengths)
    )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("quality_rules", [None, 4, 4]),
        ("toxicity", [None, 1, 2, 3, 4, 4]),
        ("exact_dedup", [None, 1, 3, 4]),
        ("near_dedup", [None, 1, 2, 3, 4]),
        ("packing", [None, 1, 2, 3, 4, 4]),
    ],
)
def test_each_stage_handles_nulls_blanks_and_duplicates_in_isolation(
    spark, tmp_path, stage, expected
):
    pages = [
        (None, generate_text(1, 60), "a"),
        (1, None, None),
        (2, "", "a"),
        (3, " ", ""),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*pages, *[(4, generate_text(2, 60), None)] * 2],
        [(None, None)],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir)
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result.select("doc_id"))
    ] == expected


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
        )
        == []
    )
