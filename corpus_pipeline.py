"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Filter stages preserve all columns of ``docs``, regardless of name. The first stage drops null, empty
and very short texts, and the third drops duplicate rows. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from cofre.llm.corpus import read_documents
from cofre.llm.exact_dedup import drop_exact_duplicates
from cofre.llm.near_dedup import drop_near_duplicates
from cofre.llm.packing import build_packing_manifest
from cofre.llm.quality import drop_low_quality
from cofre.llm.toxicity import fit_chain_from_tables, drop_toxic
from cofre.runtime import ScratchSpace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from hosts that mostly fail the rules."""
    return drop_low_quality(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a chain fitted on labelled data in ``sf_dir``; keep empty texts."""
    return drop_toxic(docs, fit_chain_from_tables(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per cluster linked by 80% five-word shingle overlap; keep empty texts."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each result is checkpointed as Parquet in the shared scratch folder, so losing an executor never
    recomputes an earlier stage. A checkpoint is released once the next one is written.
    """
    docs = read_documents(spark, sf_dir)
    scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        with scratch:
            scratch = ScratchSpace(spark)
            docs = scratch.stash(stage(spark, docs, sf_dir))
    return docs
