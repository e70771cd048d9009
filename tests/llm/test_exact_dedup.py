"""Tests that the digest index deduplicates texts across batches without shuffling the index."""

from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cofre.jobs import get_equivalent_sql
from cofre.llm.exact_dedup import DigestIndex, drop_exact_duplicates, exact_duplicates
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def add_to_dedup_index(index: DigestIndex, rows: list[tuple]) -> list[tuple]:
    return collect_sorted_rows(
        index.add(create_df(index.spark, DOCUMENT_SCHEMA, rows)).drop("digest")
    )


def test_job_matches_equivalent_sql_on_sample_edge_case_and_long_texts(
    spark, sample_data, tmp_path
):
    long_text = generate_text(1, 200_000)
    variants = [
        long_text,
        long_text.replace(" ", "\t\n"),
        f"{long_text}.",
        "a b",
        "a\rb",
        " a b",
        "A b",
        "a b",
    ]
    docs = documents(
        spark, [*load_sample_texts(sample_data).values(), *EDGE_CASE_TEXTS, *variants]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as conn:
        conn.sql(
            f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
        )
        expected = conn.sql(get_equivalent_sql(exact_duplicates)).to_arrow_table()
    result = exact_duplicates(spark, str(tmp_path))
    assert result.columns == expected.column_names
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)


def test_deduplicates_new_batches_against_persisted_index_idempotently(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    assert add_to_dedup_index(index, [(5, "a b"), (7, "a  b")]) == [
        (5, 5, 2, True),
        (7, 5, 2, False),
    ]
    index.close()
    assert not spark.catalog.tableExists(index.table)
    reopened = DigestIndex(spark, str(tmp_path))
    assert reopened.buckets == 4
    for _ in range(2):
        assert add_to_dedup_index(reopened, [(1, "a\nb"), (9, "c")]) == [
            (1, 5, 1, False),
            (9, 9, 1, True),
        ]
    entries = {(sha256(b"a b").digest(), 5), (sha256(b"c").digest(), 9)}
    assert collect_sorted_rows(reopened.entries()) == sorted(entries)


def test_index_is_bucketed_sorted_and_not_shuffled_on_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(documents(spark, map(str, range(200))).repartition(3))
    files = list(tmp_path.glob("digests/*.parquet"))
    digests_per_file = [pq.read_table(file)["digest"].to_pylist() for file in files]
    assert len(files) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    batch = spark.range(9).select(
        F.col("id").cast("string").cast("binary").alias("digest")
    )
    plan = get_physical_plan(index.unseen(batch))
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("hashpartitioning") == 1


def test_drop_exact_duplicates_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (0, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*rows, (4, None), (5, "")])
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (None, "c"),
        (0, "b"),
        (1, "a"),
        (4, None),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(drop_exact_duplicates(documents(spark, []))) == []
