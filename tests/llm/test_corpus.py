"""Tests that documents are repartitioned across all cores only if the input has too few splits."""

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from cofre.llm import corpus
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

CORES = 4


@pytest.mark.parametrize(
    ("files", "row_group_bytes", "is_dealt_out"),
    [
        (1, corpus.ROW_GROUP_BYTES, True),
        (CORES, corpus.ROW_GROUP_BYTES, False),
        (1, 100, False),
    ],
)
def test_repartitions_only_tables_with_few_row_groups(
    spark, tmp_path, monkeypatch, files, row_group_bytes, is_dealt_out
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", CORES)
    monkeypatch.setattr(corpus, "ROW_GROUP_BYTES", row_group_bytes)
    source_df = documents(spark, EDGE_CASE_TEXTS * 4)
    with_conflicting_columns(source_df).repartition(files).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs = corpus.read_documents(spark, str(tmp_path))
    assert ("RoundRobinPartitioning" in get_physical_plan(docs)) == is_dealt_out
    assert collect_sorted_rows(docs.select("doc_id", "text")) == collect_sorted_rows(
        source_df
    )
    if is_dealt_out:
        assert (
            len({row[0] for row in docs.select(F.spark_partition_id(), "*").collect()})
            == CORES
        )
