"""The classifier chain is accurate on held-out data, and later classifiers train on out-of-fold predictions.

The abusive words here are made up for the tests.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cofre.llm import toxicity
from cofre.llm.corpus import read_table
from cofre.llm.linear import fit
from cofre.llm.toxicity import (
    TrainingConfig,
    categories_from_flag,
    drop_toxic,
    fit_chain,
    score_toxicity,
    toxicity_scores,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, insult boolean, threat boolean, severe boolean"
CATEGORIES = ("insult", "threat", "severe")


def make_labeled_text(seed: int) -> tuple[str, bool, bool, bool]:
    """Return a text and its labels; it is severe if it contains both an insult and a threat."""
    insult, threat = seed % 4 == 0, seed % 5 == 0
    words = [
        generate_text(seed, 30 + seed % 200),
        *[f"Grokk{seed}!"] * insult,
        *["zapyou"] * threat,
    ]
    return " ".join(words), insult, threat, insult and threat


def fit_toxicity_chain(spark, texts, labels, config=TrainingConfig()):
    categories = {name: F.col(name) for name in CATEGORIES}
    return fit_chain(
        documents(spark, texts),
        create_df(spark, LABEL_SCHEMA, labels),
        categories,
        config,
    )


@pytest.fixture(scope="module")
def chain(spark):
    labels = [(doc_id, *make_labeled_text(doc_id)[1:]) for doc_id in range(400)]
    invalid_labels = [
        (None, True, True, True),
        (1, None, None, None),
        (9_999, True, True, True),
    ]
    return fit_toxicity_chain(
        spark,
        (make_labeled_text(n)[0] for n in range(400)),
        [*labels, *labels[:9], *invalid_labels],
    )


def test_predicts_every_category_correctly_on_unseen_texts(spark, chain):
    unseen = [make_labeled_text(seed) for seed in range(1_000, 1_100)]
    scores_df = score_toxicity(documents(spark, [text for text, *_ in unseen]), chain)
    predictions_df = scores_df.select(
        "doc_id", *(F.col(f"p_{name}") > 0.5 for name in CATEGORIES), "is_toxic"
    )
    assert collect_sorted_rows(predictions_df) == [
        (n, *labels, any(labels)) for n, (_, *labels) in enumerate(unseen)
    ]


def test_last_classifier_uses_both_earlier_categories_as_features(chain):
    assert len(chain.weights["severe"]) == len(chain.weights["insult"]) + 2
    assert chain.weights["severe"][-2:].min() > 0.5


def test_later_classifiers_train_on_out_of_fold_predictions(spark, monkeypatch):
    """Labels with no signal can be memorized but not predicted out of fold."""
    fit_calls = []
    monkeypatch.setattr(
        toxicity, "fit", lambda *args: fit_calls.append(args) or fit(*args)
    )
    labels = [(doc_id, *[doc_id % 2 == 0] * 3) for doc_id in range(300)]
    overfit_config = TrainingConfig(max_rows=200, min_evidence=0.5, max_terms=20_000)
    model = fit_toxicity_chain(
        spark, (generate_text(seed, 20) for seed in range(300)), labels, overfit_config
    )
    (first_features, targets, *_), (second_features, *_) = (
        fit_calls[0],
        fit_calls[overfit_config.folds + 1],
    )
    assert len(targets) == 200
    assert (
        np.mean((first_features.times(model.weights["insult"]) > 0) == targets) > 0.95
    )
    assert np.mean((second_features.dense[:, -1] > 0.5) == targets) < 0.65


def test_keeps_edge_case_texts_and_drops_long_text_with_toxic_suffix(spark, chain):
    long_text = generate_text(1, 400_000)
    rows = [*enumerate([*EDGE_CASE_TEXTS, long_text]), (None, "fine"), (None, "fine")]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*rows, (99, long_text + " zapyou" * 20)])
    )
    filtered_df = drop_toxic(docs_df, chain)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df.select("doc_id")) == collect_sorted_rows(
        create_df(spark, DOCUMENT_SCHEMA, rows).select("doc_id")
    )
    assert collect_sorted_rows(score_toxicity(documents(spark, []), chain)) == []


@pytest.mark.parametrize("labels", [[], [(0, False, False, None)]])
def test_flags_nothing_when_trained_without_toxic_examples(spark, labels):
    texts = ["zapyou", None]
    scores_df = score_toxicity(
        documents(spark, texts), fit_toxicity_chain(spark, texts, labels)
    )
    assert collect_sorted_rows(scores_df.select("is_toxic")) == [(False,), (False,)]


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = fit_chain(docs_df, labels_df.where(~is_held_out), categories_from_flag())
    scored_df = score_toxicity(docs_df.where(is_held_out), model).join(
        labels_df, "doc_id"
    )
    flag_rate_by_label = dict(
        scored_df.groupBy("toxic").agg(F.avg(F.col("is_toxic").cast("int"))).collect()
    )
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.005


def test_job_scores_every_document(spark, sample_data):
    scores_df = toxicity_scores(spark, str(sample_data / "sf0.001"))
    scored_count, flagged_count = scores_df.agg(
        F.count_distinct("doc_id"), F.count_if("is_toxic")
    ).first()
    assert scored_count == 200 and 5 < flagged_count < 40
