"""Tests for the quality classifier on held-out texts. All spam is synthetic."""

import random

import numpy as np
import pytest

from footfall.llm import quality
from footfall.llm.quality import QualityClassifier
from footfall.llm.training import sample_texts
from tests.helpers import collect_rows
from tests.llm.corpora import generate_text, table, words
from tests.llm.gradients import assert_gradients_correct

LABELS_SCHEMA = "doc_id bigint, quality int"


def text(rng, is_good, n_words):
    """Generate a text, inserting one spam passage at a random position unless ``is_good``."""
    spam = "" if is_good else " ".join(f"{word.upper()}$$$" for word in words(rng, 45))
    spam_offset = rng.randint(0, n_words)
    return f"{generate_text(rng, spam_offset)} {spam} {generate_text(rng, n_words - spam_offset)}"


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(4)
    documents = [
        (doc_id, text(rng, doc_id % 4, rng.randint(20, 500))) for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    documents += [(300, None), (301, " "), (None, "no id"), documents[0]]
    labels += [
        (300, 1),
        (301, 1),
        (200, None),
        (201, 7),
        (999, 0),
        (None, 0),
        labels[0],
    ]
    return QualityClassifier.fit(
        table(spark, documents, clashing=["label"]),
        table(spark, labels, LABELS_SCHEMA, ["text"]),
    )


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 5, 3])
    weights = quality._init_weights(5, rng)
    assert_gradients_correct(
        lambda weights: quality._ForwardPass(weights, features, bag_sizes),
        weights,
        np.array([1.0, 0, 1]),
    )


def test_detects_and_locates_single_spam_passage_in_held_out_text(spark, classifier):
    rng = random.Random(5)
    rows = [
        (doc_id, text(rng, doc_id % 2, rng.randint(20, 1000))) for doc_id in range(100)
    ]
    scored = classifier.score(table(spark, rows)).collect()
    assert np.mean([row.predicted == row.doc_id % 2 for row in scored]) >= 0.97
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert all(
        "$$$" in row.text[row.evidence_start : row.evidence_end]
        for row in scored
        if row.doc_id % 2 == 0
    )


def test_scores_edge_case_texts_and_filter_preserves_extra_columns(spark, classifier):
    good_text = generate_text(random.Random(6), 200)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "word " * 480_000),
        (None, good_text),
        (None, good_text),
    ]
    documents = table(spark, rows, clashing=["score", "_score"])
    scored = collect_rows(
        classifier.score(documents).select("doc_id", "score", "predicted", "n_passages")
    )
    assert (
        scored[:3] == [(1, 0.0, 0, 0), (2, 0.0, 0, 0), (3, 0.0, 0, 0)]
        and scored[3][3] == 10_000
    )
    filtered = classifier.keep_good(documents.filter("doc_id IS NULL OR doc_id < 4"))
    assert collect_rows(filtered) == [(None, good_text, "score", "_score")] * 2


def test_accepts_non_blank_text_when_fitted_without_labels(spark):
    documents = table(spark, [(1, "some words")])
    empty_model = QualityClassifier.fit(documents, table(spark, [], LABELS_SCHEMA))
    assert collect_rows(empty_model.score(documents)["score", "predicted"]) == [
        (0.5, 1)
    ]
    assert empty_model.score(documents.limit(0)).isEmpty()


def test_fit_does_not_process_sampled_texts_on_driver(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(doc_id, text(rng, doc_id % 2, 100), doc_id % 2) for doc_id in range(30)]
    labelled = spark.createDataFrame(
        rows, "id bigint, text string, label int"
    ).repartition(3)
    with monkeypatch.context() as patch:
        patch.setattr(quality, "TextBatch", None)
        fitted = QualityClassifier.fit(
            labelled, labelled, n_steps=20, id_column="id", label_column="label"
        )

    monkeypatch.setattr(quality, "_CHARS_PER_BATCH", 1_000)
    expected = QualityClassifier.fit_texts(
        *sample_texts(labelled, 6_000, 20_000, seed=0), n_steps=20, seed=0
    )
    assert np.array_equal(fitted.centre, expected.centre)
    assert all(
        np.allclose(fitted.weights[name], weights, atol=1e-6)
        for name, weights in expected.weights.items()
    )
