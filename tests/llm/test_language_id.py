"""Tests for the word-level language tagger, using brute-force label enumeration and held-out texts."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from footfall.llm.language_id import LanguageTagger, forward_backward
from tests.helpers import collect_rows
from tests.llm.corpora import SYLLABLES, generate_text, table

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(6)
    languages = rng.choices(list(SYLLABLES), (8, 3, 1), k=200)
    rows = [
        (doc_id, generate_text(rng, 40, language), language)
        for doc_id, language in enumerate(languages)
    ]
    edge_cases = [
        (200, None, "north"),
        (201, "123", "digits"),
        (202, "no label", None),
        (None, *rows[0][1:]),
        rows[1],
    ]
    return LanguageTagger.fit(
        table(spark, rows + edge_cases, LABELLED_SCHEMA, clashing=["label", "priority"])
    )


def test_forward_backward_sums_over_all_label_sequences():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 4, 1, 3])
    scores = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((10, 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(10), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(positions)))
        weights = np.exp(
            [
                scores[positions, path].sum()
                + sum(transitions[t] for t in pairwise(path))
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    for actual, expected in zip(
        forward_backward(scores, transitions, lengths), (marginals, transition_counts)
    ):
        assert actual == pytest.approx(expected)


def test_predicts_language_of_held_out_texts(spark, tagger):
    rng = random.Random(7)
    rows = [
        (0, generate_text(rng, rng.randint(3, 30), language), language)
        for language in [*SYLLABLES] * 50
    ]
    labelled = tagger.label(table(spark, rows, LABELLED_SCHEMA)).collect()
    assert np.mean([row.lang == row.lang_pred for row in labelled]) > 0.98
    assert all(1 / 3 < row.score <= 1 for row in labelled)
    assert (
        np.diag(tagger.weights["transitions"])
        == tagger.weights["transitions"].max(axis=1)
    ).all()


def test_splits_mixed_language_text_into_spans(spark, tagger):
    rng = random.Random(8)
    first = generate_text(rng, 12, "south")
    second = generate_text(rng, 30, "north")
    third = generate_text(rng, 8, "east")
    (row,) = tagger.label(table(spark, [(1, f"{first} {second} {third}")])).collect()
    assert [(row.text[span.start : span.end + 1], span.lang) for span in row.spans] == [
        (first, "south"),
        (second, "north"),
        (third, "east"),
    ]
    assert (row.lang_pred, row.score) == ("north", pytest.approx(0.6, abs=0.03))


def test_edge_case_texts_are_labelled_in_full_or_undetermined(spark, tagger):
    rng = random.Random(9)
    long_text = (
        f"{generate_text(rng, 500)} " * 100
        + f"{generate_text(rng, 500, 'south')} " * 300
    )
    texts = [None, "", "12 + 3 = ? ́", long_text, "я" * 300_000, "я" * 300_000]
    labelled = tagger.label(
        table(spark, enumerate(texts), clashing=["score", "_result"])
    )
    assert labelled.columns == [
        "doc_id",
        "text",
        "score",
        "_result",
        "lang_pred",
        "spans",
    ]
    rows = sorted(collect_rows(labelled.select("doc_id", "lang_pred", "score")))
    assert [row[1] for row in rows] == ["und", "und", "und", "south", "east", "east"]
    assert [row[2] for row in rows[:4]] == pytest.approx([0, 0, 0, 0.75], abs=0.01)


def test_tagger_fits_on_single_language_or_empty_input(spark):
    documents = table(spark, [(1, "some words", "only")], LABELLED_SCHEMA)
    assert collect_rows(
        LanguageTagger.fit(documents).label(documents)["lang_pred", "score"]
    ) == [("only", 1.0)]
    empty_model = LanguageTagger.fit(documents.limit(0))
    assert collect_rows(empty_model.label(documents)["lang_pred", "score"]) == [
        ("und", 0.0)
    ]
    assert empty_model.label(documents.limit(0)).isEmpty()
