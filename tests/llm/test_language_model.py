"""Tests for the language model: exact counts, probability normalization and held-out gain over the baseline."""

import math
import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from footfall.llm import language_model
from footfall.llm.language_model import LanguageModel
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import table

VOCABULARY = ["".join(letters) for letters in product("abcdef", repeat=3)]


def generate_sentence(rng):
    """Generate triples whose first word determines the third, so that only a skip-gram feature can predict it."""
    triples = (
        f"open{kind} {rng.choice(VOCABULARY)} close{kind}"
        for kind in rng.choices(range(6), k=20)
    )
    return " ".join(triples)


def tokens(text):
    return [
        *re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()),
        "end mark",
    ]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        *((doc_id, generate_sentence(rng)) for doc_id in range(1500)),
        (None, None),
        (7, "ÉA\xa0b ONCE"),
        (7, " "),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return LanguageModel.fit(table(spark, training, clashing=["word", "count"]))


@pytest.mark.parametrize("broadcast_words", [20, 2**20])
def test_base_scores_are_exact_regardless_of_broadcast_limit(
    spark, training, model, monkeypatch, broadcast_words
):
    monkeypatch.setattr(language_model, "MAX_BROADCAST_WORDS", broadcast_words)
    counts = Counter(token for _, text in training for token in tokens(text))
    rows = [
        (1, None),
        (2, ""),
        (3, "once Once éa\xa0b ÉA\xa0B unseen"),
        (3, "abc"),
        (None, "abc new " * 300_000),
    ]
    rows += [training[0], training[0]]

    def build_expected_row(doc_id, text):
        base_score = math.fsum(
            math.log10((counts[t] + 1) / (n_train_tokens + len(counts) + 1))
            for t in tokens(text)
        )
        return (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            n_train_tokens,
            base_score,
        )

    n_train_tokens = counts.total()
    scored = model.score(table(spark, rows, clashing=["row", "score"]))
    assert_same_rows(scored.drop("score"), [build_expected_row(*row) for row in rows])
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scored.select("score"))
    )


def test_next_token_probabilities_sum_to_one(training, model):
    counts = Counter(token for _, text in training for token in tokens(text))
    oov_words = [f"new{chr(0x4E00 + i)}" for i in range(3000)]
    oov_word_by_cell = dict(
        zip(
            language_model.Tokens(pa.array([" ".join(oov_words)])).shared_cells,
            oov_words,
        )
    )
    continuations = [word.decode() for word in counts if word != "end mark"] + [
        *oov_word_by_cell.values(),
        "",
    ]

    batch = language_model.Tokens(
        pa.array([f"open1 abc {word}" for word in continuations])
    )
    probabilities = 1 / model.network.masses[model.network.cells(batch)]
    for chunk, _, branch_probs, outcomes in model.network.decisions(batch):
        probabilities[chunk] *= branch_probs[outcomes, range(len(outcomes))]
    third_token_indices = batch.per_text.cumsum() - batch.per_text + 2
    smoothed_counts = [
        counts[word.encode() or "end mark"] + 1 for word in continuations
    ]
    assert probabilities[third_token_indices] @ smoothed_counts == pytest.approx(
        1, abs=1e-5
    )


def test_held_out_text_scores_above_baseline_and_corrupted_variants(spark, model):
    rng = random.Random(2)
    texts = [generate_sentence(rng) for _ in range(20)]
    shuffled = [" ".join(rng.sample(text.split(), 60)) for text in texts]
    mismatched = [
        re.sub(r"close(\d)", lambda match: f"close{(int(match[1]) + 1) % 6}", text)
        for text in texts
    ]
    scored = (
        model.score(table(spark, enumerate(texts + shuffled + mismatched)))
        .orderBy("doc_id")
        .collect()
    )
    for original_row, shuffled_row, mismatched_row in zip(
        scored[:20], scored[20:40], scored[40:]
    ):
        assert (
            original_row.score > original_row.base_score + 0.3 * original_row.n_tokens
        )
        assert original_row.score > max(shuffled_row.score, mismatched_row.score) + 5


def test_model_is_independent_of_partitioning(spark, training, model):
    refitted = LanguageModel.fit(table(spark, training).repartition(3))
    assert abs(refitted.network.weights - model.network.weights).max() < 1e-3


def test_fit_on_empty_input_gives_empty_vocabulary(spark):
    empty_model = LanguageModel.fit(table(spark, []), n_steps=1)
    assert collect_rows(
        empty_model.score(table(spark, [(1, "a b")])).drop("score")
    ) == [(1, 3, 0, 0, 0.0)]
    assert empty_model.score(table(spark, [])).isEmpty()
