"""Multi-label toxicity classification with a chain of linear classifiers.

Categories are predicted in order, and each model's features are the text's terms and the
probabilities of all earlier categories (Read et al., 2011). Training uses out-of-fold predictions
for those probabilities, so a later model weights an earlier one by its performance on unseen text,
matching the inputs it receives at inference time.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofre.llm.corpus import (
    wrap_in_struct,
    select_id_and_text,
    read_documents,
    read_table,
    unwrap_struct,
    text_or_empty,
)
from cofre.llm.linear import Features, fit, predict
from cofre.llm.terms import TermCounts, count_terms
from cofre.llm.workers import (
    rebatch_by_bytes,
    slice_by_bytes,
    lengths_to_offsets,
    ship_library,
)
from cofre.runtime import ScratchSpace

logger = logging.getLogger(__name__)

# Keywords that categorize texts already labelled toxic. They never flag a text on their own.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a classifier chain.

    Attributes:
        max_rows: Maximum number of labelled documents to sample. Only their counts of the selected
            terms are collected, so this also bounds driver memory.
        max_terms: Maximum number of terms per model, averaged across folds.
        min_evidence: Minimum G statistic to select a term; one in 4,000 reaches 12 by chance.
        penalty: L2 (ridge) regularization strength.
    """

    max_rows: int = 20_000
    max_terms: int = 2_000
    min_evidence: float = 12.0
    folds: int = 4
    penalty: float = 0.1


@dataclass(frozen=True)
class ClassifierChain:
    """The selected terms and each category's model weights, in prediction order."""

    terms: Sequence[str]
    weights: Mapping[str, np.ndarray]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities with shape (categories, texts); texts without words score 0."""
        term_counts = count_terms(texts, pa.array(self.terms, texts.type))
        features = _build_features(term_counts)
        for weights in self.weights.values():
            features = features.with_column(predict(features, weights))
        return features.dense[:, -len(self.weights) :].T * (term_counts.n_words > 0)


def categories_from_flag(flag_col: str = "toxic") -> dict[str, Column]:
    """Derive category labels from a binary toxicity flag.

    Toxic texts are categorized by `CATEGORY_KEYWORDS`, or as ``other`` if no keyword matches. The
    flag itself comes last, so its model can use all category predictions as features.
    """
    is_toxic = F.col(flag_col).cast("boolean")
    keyword_matches = {
        category: F.col("text").rlike(rf"(?i)\b(?:{'|'.join(keywords)})s?\b")
        for category, keywords in CATEGORY_KEYWORDS.items()
    }
    labels = keyword_matches | {
        "other": ~F.greatest(*keyword_matches.values()),
        flag_col: F.lit(True),
    }
    return {
        name: F.when(is_toxic, label).when(~is_toxic, False)
        for name, label in labels.items()
    }


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit one model per category, in order, on a bounded sample of the labelled documents.

    A null label excludes the row from that category's model. If an id has several labels or texts,
    the maximum of each is used. Without any positive label, the chain flags nothing.

    Args:
        labels: ``doc_id`` and any columns referenced by ``categories``.
        categories: Each category's label expression over the columns of ``labels`` and ``text``.
    """
    ship_library(docs.sparkSession)
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.stash(
            _sample_training_examples(docs, labels, categories, config)
        )
        terms_by_fold = _select_terms(examples, config)
        terms = sorted(set().union(*terms_by_fold))
        folds, targets, features = _collect_training_data(
            examples, terms, len(categories)
        )
    if not (targets == 1).any():
        logger.warning("No document is labelled as toxic, so none will be flagged")
    term_masks = [
        np.array([term in selected for term in terms], bool)
        for selected in terms_by_fold
    ]
    weights = {}
    for category, target in zip(categories, targets.T, strict=True):
        # The last fold index matches no rows, so the last model is fitted on all folds.
        *fold_models, weights[category] = (
            fit(
                features.only(term_mask),
                target,
                (target >= 0) & (folds != fold),
                config.penalty,
            )
            for fold, term_mask in enumerate(term_masks)
        )
        out_of_fold = np.choose(
            folds, [predict(features, model) for model in fold_models]
        )
        features = features.with_column(out_of_fold)
    return ClassifierChain(terms, weights)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``is_toxic``, ``toxicity`` and ``p_CATEGORY`` columns for each row.

    ``toxicity`` is the maximum category probability for the full text, and a row is flagged if it
    exceeds ``threshold``. A null, empty or blank text scores 0. Rows are scored independently,
    without a shuffle, so duplicates are preserved and empty input yields empty output. Other
    columns are ignored.
    """
    prob_cols = (
        F.col("chances")[i].alias(f"p_{name}") for i, name in enumerate(chain.weights)
    )
    return _with_toxicity_scores(docs, chain, threshold).select(
        "doc.doc_id", "is_toxic", "toxicity", *prob_cols
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_toxicity` does not flag."""
    return unwrap_struct(
        _with_toxicity_scores(docs, chain, threshold).where(~F.col("is_toxic"))
    )


def _with_toxicity_scores(
    docs: DataFrame, chain: ClassifierChain, threshold: float
) -> DataFrame:
    ship_library(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def predict_proba(texts: pa.Array) -> pa.Array:
        probabilities = np.zeros((len(texts), len(chain.weights)))
        for batch_slice in slice_by_bytes(texts):
            probabilities[batch_slice] = chain.probabilities(texts[batch_slice]).T
        offsets = np.arange(len(texts) + 1) * len(chain.weights)
        return pa.ListArray.from_arrays(offsets, probabilities.ravel())

    scored = wrap_in_struct(docs).withColumn(
        "chances", predict_proba(text_or_empty("doc.text"))
    )
    toxicity = F.array_max("chances")
    return scored.withColumns({"toxicity": toxicity, "is_toxic": toxicity > threshold})


def _build_features(term_counts: TermCounts) -> Features:
    """Build features from log-scaled term counts, an intercept and the text length.

    Length is included because long texts match terms by chance.
    """
    dense = np.column_stack(
        [np.ones(len(term_counts.n_words)), np.log1p(term_counts.n_words / 100)]
    )
    values = np.log1p(term_counts.counts)
    return Features(
        term_counts.rows, term_counts.columns, values, len(term_counts.terms), dense
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    config: TrainingConfig,
) -> DataFrame:
    """Sample labelled documents and add ``fold`` and ``answers`` (1, 0, or -1 for unknown)."""
    labels = labels.drop("text").withColumn("doc_id", F.col("doc_id").cast("long"))
    ids = labels.select("doc_id").dropna().distinct()
    sampled_ids = F.broadcast(ids.orderBy(F.xxhash64("doc_id")).limit(config.max_rows))
    texts = select_id_and_text(docs).join(sampled_ids, "doc_id", "left_semi")
    texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    labelled = texts.join(labels.join(sampled_ids, "doc_id", "left_semi"), "doc_id")
    targets = (
        F.coalesce(F.max(label.cast("int")), F.lit(-1)) for label in categories.values()
    )
    return labelled.groupBy("doc_id").agg(
        F.first("text").alias("text"),
        F.pmod(F.hash("doc_id"), config.folds).alias("fold"),
        F.array(*targets).alias("answers"),
    )


def _select_terms(examples: DataFrame, config: TrainingConfig) -> list[set[str]]:
    """Select the terms most associated with toxicity, holding out each fold and finally none."""
    folds = range(config.folds)
    cells = [f"{label}_{fold}" for label in ("clean", "toxic") for fold in folds]

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            term_counts = count_terms(batch["text"])
            flat_indices = (
                batch["cell"].to_numpy()[term_counts.rows] * len(term_counts.terms)
                + term_counts.columns
            )
            contingency_table = np.bincount(
                flat_indices, minlength=len(cells) * len(term_counts.terms)
            )
            columns = contingency_table.astype(np.int32).reshape(len(cells), -1)
            yield pa.record_batch([term_counts.terms, *columns], ["term", *cells])

    cell_index = F.col("fold") + F.when(
        F.array_contains("answers", 1), config.folds
    ).otherwise(0)
    with_cell = examples.select("text", cell_index.alias("cell"))
    cell_sizes = {
        cells[index]: count
        for index, count in with_cell.groupBy("cell").count().collect()
    }
    schema = ", ".join(["term string", *(f"{name} int" for name in cells)])
    totals = (F.sum(name).alias(name) for name in cells)
    frequencies = (
        with_cell.mapInArrow(count_doc_frequencies, schema).groupBy("term").agg(*totals)
    )

    def score_terms(held_out: int) -> Column:
        toxic_cols, clean_cols = (
            [f"{label}_{f}" for f in folds if f != held_out]
            for label in ("toxic", "clean")
        )
        return _g_statistic(
            *(F.expr(" + ".join(names)) for names in (toxic_cols, clean_cols)),
            *(
                sum(cell_sizes.get(name, 0) for name in names)
                for names in (toxic_cols, clean_cols)
            ),
        )

    scores_by_fold = F.posexplode(F.array(*map(score_terms, range(config.folds + 1))))
    top_terms = (
        frequencies.select("term", scores_by_fold.alias("held_out", "evidence"))
        .where(F.col("evidence") >= config.min_evidence)
        .orderBy(F.desc("evidence"), "term", "held_out")
        .limit(config.max_terms * (config.folds + 1))
        .collect()
    )
    return [
        {row.term for row in top_terms if row.held_out == n}
        for n in range(config.folds + 1)
    ]


def _g_statistic(
    n_toxic: Column, n_clean: Column, total_toxic: int, total_clean: int
) -> Column:
    """Compute a term's G statistic; null unless it is overrepresented in toxic documents."""

    def weighted_log_ratio(observed: Column, class_total: int) -> Column:
        ratio = F.try_divide(
            observed * (total_toxic + total_clean), (n_toxic + n_clean) * class_total
        )
        return F.zeroifnull(observed * F.log(ratio))

    is_overrepresented = n_toxic * total_clean > n_clean * total_toxic
    return F.when(
        is_overrepresented,
        2
        * (
            weighted_log_ratio(n_toxic, total_toxic)
            + weighted_log_ratio(n_clean, total_clean)
        ),
    )


def _collect_training_data(
    examples: DataFrame, terms: Sequence[str], n_categories: int
) -> tuple[np.ndarray, np.ndarray, Features]:
    """Collect folds, targets and features to the driver; the texts stay on the executors."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            term_counts = count_terms(
                batch["text"], pa.array(terms, batch["text"].type)
            )
            offsets = lengths_to_offsets(
                np.bincount(term_counts.rows, minlength=len(batch))
            )
            yield (
                batch.select(["doc_id", "fold", "answers"])
                .append_column("n_words", pa.array(term_counts.n_words))
                .append_column(
                    "columns", pa.ListArray.from_arrays(offsets, term_counts.columns)
                )
                .append_column(
                    "counts", pa.ListArray.from_arrays(offsets, term_counts.counts)
                )
            )

    schema = (
        "doc_id long, fold int, answers array<int>, n_words long, "
        "columns array<long>, counts array<long>"
    )
    sample = examples.mapInArrow(vectorize_batches, schema).toArrow().sort_by("doc_id")
    targets, columns, counts = (
        pc.list_flatten(sample[name]).to_numpy()
        for name in ("answers", "columns", "counts")
    )
    rows = pc.list_parent_indices(sample["columns"]).to_numpy()
    term_counts = TermCounts(
        pa.array(terms), rows, columns, counts, sample["n_words"].to_numpy()
    )
    return (
        sample["fold"].to_numpy(),
        targets.reshape(-1, n_categories),
        _build_features(term_counts),
    )


def fit_chain_from_tables(spark: SparkSession, folder: str) -> ClassifierChain:
    """Fit a chain on the ``documents`` table and the ``toxic`` flag of ``labels`` in ``folder``."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return fit_chain(docs, labels.where(F.isnotnull("toxic")), categories_from_flag())


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and score all documents."""
    chain = fit_chain_from_tables(spark, data_dir)
    return score_toxicity(read_documents(spark, data_dir), chain, threshold)
