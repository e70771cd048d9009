"""Rule-based quality filtering for documents and their source hosts.

Spam clusters by site: if most of a host's pages fail a rule, the rest are rarely worth keeping.
However, three failures out of four pages may just be sampling noise. Each host's failure rate is
therefore shrunk towards the corpus rate before thresholding, using a beta prior fitted to all hosts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.llm.corpus import (
    wrap_in_struct,
    read_documents,
    unwrap_struct,
    text_or_empty,
)
from cofre.llm.words import Words, factorize
from cofre.llm.workers import slice_by_bytes, ship_library
from cofre.runtime import stash

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds; ``_pct`` values are percentages.

    A document is rejected if it fails either base rule (length or repetition) or if its host is
    rejected. The other rules are too coarse for individual documents, such as tables or poems, and
    only count towards the host's failure rate.

    Attributes:
        min_relative_pass_rate: A host is rejected if its smoothed pass rate is below this fraction
            of the corpus pass rate, so none is rejected if all hosts have similar rates.
        prior_docs: Minimum and maximum weight of the prior, as a pseudo-count of documents.
    """

    min_words: int = 50
    max_repeat_word_pct: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_lines_per_100_words: int = 5
    mean_word_length: tuple[int, int] = (3, 10)
    min_relative_pass_rate: float = 0.5
    prior_docs: tuple[float, float] = (2.0, 1000.0)

    def base_failed(self) -> Column:
        """Return a predicate on the metrics that matches overly short or repetitive documents."""
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_word_pct * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        """Return a predicate on the metrics that matches documents failing any rule."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (100 * F.col("n_symbols") > self.max_symbols_per_100_words * n_words)
            | (100 * F.col("n_dup_lines") > self.max_dup_lines_per_100_words * n_words)
            | ~F.col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, `METRIC_COLUMNS`, rule and host results, and ``kept`` flag.

    Metrics cover the full text; a null or empty text has all-zero metrics and fails. Rows without a
    host are filtered by the base rules only. Duplicate rows each get a result and count towards
    their host. A rate equal to the threshold passes. Empty input yields empty output, and other
    columns are ignored.

    Args:
        source_col: Name of the column containing a URL or hostname.
    """
    metrics = stash(
        _with_quality_metrics(docs, source_col).select(
            "doc.doc_id", "host", *METRIC_COLUMNS
        )
    )
    with_host_stats = metrics.join(assess_hosts(metrics, rules), "host", "left")
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    return with_host_stats.select(
        "doc_id",
        *METRIC_COLUMNS,
        rules.base_failed().alias("base_failed"),
        (~rules.base_failed() & ~host_rejected).alias("kept"),
        rules.any_failed().alias("any_rule_failed"),
        "host",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return the rows that `assess_quality` marks as kept.

    Metrics are computed twice to avoid materializing the texts. The texts are not shuffled as long
    as the rejected hosts fit within the session's broadcast threshold.
    """
    metrics = _with_quality_metrics(docs, source_col)
    rejected_hosts = stash(
        assess_hosts(metrics, rules).where("host_rejected").select("host")
    )
    return unwrap_struct(
        metrics.where(~rules.base_failed()).join(rejected_hosts, "host", "left_anti")
    )


def assess_hosts(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each ``host`` with its counts, posterior ``host_failure_rate`` and ``host_rejected``.

    Partial aggregation reduces a host of any size to one row per task. The counts are materialized
    so that Spark can split skewed partitions when they are joined back.
    """
    host_counts = stash(
        metrics.where(F.isnotnull("host"))
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"),
            F.count_if(rules.any_failed()).alias("host_failures"),
        )
    )
    prior_mean, prior_weight = _estimate_beta_prior(host_counts, *rules.prior_docs)
    failure_rate = (F.col("host_failures") + prior_mean * prior_weight) / (
        F.col("host_docs") + prior_weight
    )
    is_rejected = 1 - failure_rate < rules.min_relative_pass_rate * (1 - prior_mean)
    return host_counts.withColumns(
        {"host_failure_rate": failure_rate, "host_rejected": is_rejected}
    )


def extract_host(source: Column) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or hostname; null if missing."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@\s]*@)?(?:www\.)?([^/?#:\s]*)"
    return F.nullif(
        F.regexp_extract(F.lower(source.cast("string")), pattern, 1), F.lit("")
    )


def _estimate_beta_prior(
    host_counts: DataFrame, min_weight: float, max_weight: float
) -> tuple[float, float]:
    """Estimate the mean and weight (alpha + beta) of a beta prior by the method of moments.

    The more overdispersed the hosts' failure rates are, the lower the prior's weight.
    """
    n_docs = F.col("host_docs").cast("double")
    n_failures = F.col("host_failures").cast("double")
    sums = (
        F.sum(value)
        for value in (
            n_docs,
            n_failures,
            n_docs * n_docs,
            n_failures * n_failures / n_docs,
        )
    )
    n_hosts, total_docs, total_failures, sum_sq_sizes, sum_sq_rates = host_counts.agg(
        F.count("*"), *sums
    ).first()
    mean = total_failures / total_docs if n_hosts else 0.0
    # Expected dispersion beyond sampling noise if each host's documents all passed or all failed.
    max_overdispersion = (
        total_docs - sum_sq_sizes / total_docs - (n_hosts - 1) if n_hosts else 0.0
    )
    if max_overdispersion < 1e-9 or mean in (0.0, 1.0):
        return mean, max_weight
    chi_squared = (sum_sq_rates - total_docs * mean**2) / (mean * (1 - mean))
    correlation = max(
        (chi_squared - (n_hosts - 1)) / max_overdispersion, 1 / (max_weight + 1)
    )
    return mean, max(1 / correlation - 1, min_weight)


def _with_quality_metrics(docs: DataFrame, source_col: str) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add its host and quality metrics."""
    ship_library(docs.sparkSession)

    @F.arrow_udf(", ".join(f"{name} long" for name in METRIC_COLUMNS))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        values = np.zeros((len(METRIC_COLUMNS), len(texts)), np.int64)
        for batch_slice in slice_by_bytes(texts):
            values[:, batch_slice] = _compute_text_metrics(texts[batch_slice])
        return pa.StructArray.from_arrays(list(values), METRIC_COLUMNS)

    # Mark the UDF nondeterministic so the optimizer does not copy it into each filter on its result.
    metrics = compute_metrics.asNondeterministic()(text_or_empty("doc.text"))
    host = extract_host(F.col("doc")[source_col])
    with_metrics = wrap_in_struct(docs).select(
        "doc", host.alias("host"), metrics.alias("measures")
    )
    return with_metrics.select("doc", "host", "measures.*")


def _compute_text_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    return [
        words.counts,
        words.sum_per_text(lengths[words.ids]),
        pc.count_substring_regex(texts, SYMBOLS).to_numpy(),
        _count_duplicate_lines(texts),
        words.sum_per_text(_in_repeated_window(words)),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    lines_per_text = (
        list(filter(bytes.strip, content.split(b"\n"))) for content in contents
    )
    return np.array([len(lines) - len(set(lines)) for lines in lines_per_text])


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in their text."""
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_ids = factorize(
        words.window_ids(REPEAT_WINDOW) * len(words.counts) + words.owners[starts]
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(words.ids), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's metrics and report whether it and its host pass the quality rules."""
    return assess_quality(read_documents(spark, data_dir))
