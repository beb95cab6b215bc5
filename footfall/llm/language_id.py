"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a run of letters and combining marks. Its features are its prefixes, suffixes, character n-grams and
membership in each language's lexicon of frequent words. Transition weights model adjacent labels, and forward-backward
computes per-word language probabilities, so code-switched text is labelled span by span.

Training needs only document-level labels: it splices segments of different documents into code-switched chains.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.arrays import (
    embed,
    embedding_gradient,
    packed_step_indices,
    positions_in_run,
    run_element_indices,
    run_ids,
    run_starts,
    run_sums,
    split_runs,
)
from footfall.llm.columns import column
from footfall.llm.tasks import Columns, annotate, list_column
from footfall.llm.text import LETTER, MARK, SpanHasher, Spans, TextBatch
from footfall.llm.training import Adam, Weights, sample_texts

UNDETERMINED = "und"

# Maximum words per chain. Longer texts are split into consecutive chains, not truncated.
CHAIN_WORDS = 256

_FEATURE_BITS = 16
_AFFIX_LENGTHS = (1, 2, 3, 4)
_GRAM_LENGTHS = (1, 2, 3)
_LEXICON_WORDS = 500
_CHAINS_PER_STEP = 96
_SEGMENTS_PER_CHAIN = 2
_MAX_SEGMENT_LENGTH = 32

_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageTagger:
    """A CRF tagger holding the languages, their lexicons of frequent word hashes, and feature and transition weights."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: Weights

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_documents: int = 3_000,
        max_chars: int = 1_000,
        n_steps: int = 200,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        language_column: str = "lang",
    ) -> LanguageTagger:
        """Train on at most ``max_documents`` excerpts of up to ``max_chars`` characters, sampled by id.

        Rows with no language label or no letters are ignored. If no rows remain, the tagger has no languages.
        """
        labelled = documents.select(
            column(id_column).alias("id"),
            column(text_column).cast("string").alias("text"),
            column(language_column).cast("string").alias("label"),
        )
        texts, labels = sample_texts(labelled, max_documents, max_chars, seed)
        words = _Words(TextBatch(texts))
        has_words = words.spans.per_text > 0
        languages, targets = np.unique(
            np.array(labels, object)[has_words], return_inverse=True
        )
        lengths = words.spans.per_text[has_words]
        targets = np.repeat(targets, lengths)

        word_counts = (
            Counter(words.hashes[words.types[targets == index]].tolist())
            for index in range(len(languages))
        )
        frequent_words = (
            [word for word, n in counter.most_common(_LEXICON_WORDS) if n > 1]
            for counter in word_counts
        )
        lexicons = [np.array(hashes, np.uint64) for hashes in frequent_words]
        n_rows = {
            "features": 2**_FEATURE_BITS,
            "lexicons": len(languages),
            "transitions": len(languages),
        }
        weights = {
            name: np.zeros((count, len(languages)), np.float32)
            for name, count in n_rows.items()
        }
        tagger = cls(languages.tolist(), lexicons, weights)
        if len(languages) > 1:
            rng = np.random.default_rng(seed)
            optimiser = Adam(weights, 0.03, n_steps, decay=0.1)
            features = words.features(lexicons)
            for _ in range(n_steps):
                indices, chain_lengths = _sample_spliced_chains(lengths, rng)
                optimiser.step(
                    _gradients(
                        weights,
                        features.of(words.types[indices]),
                        chain_lengths,
                        targets[indices],
                    )
                )
        return tagger

    def label(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, its ``score``, and the ``spans`` (``start``, ``end``, ``lang``) of each language.

        ``lang_pred`` is the language with the highest mean probability over all words in the text, with ties broken by
        sort order, and ``score`` is that mean. Span offsets are zero-based, end-exclusive code point indices. Null texts
        and texts with no letters get ``und``, 0 and no spans, as does every text if the tagger has no languages.
        All rows, including duplicates, and other columns are preserved; existing output columns are overwritten.
        """
        tagger = documents.sparkSession.sparkContext.broadcast(self)
        return annotate(
            documents,
            column(text_column),
            lambda texts: tagger.value.label_texts(texts),
            _SCHEMA,
        )

    def label_texts(self, texts: pa.Array) -> Columns:
        """Compute the output columns of :meth:`label` for one batch."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": [0.0] * len(texts),
                "spans": [[]] * len(texts),
            }
        batch = TextBatch(texts)
        words = _Words(batch)
        n_words = words.spans.per_text
        scores = words.features(self.lexicons).scores(self.weights)[words.types]
        marginals, _ = forward_backward(
            scores, self.weights["transitions"], split_runs(n_words, CHAIN_WORDS)[0]
        )
        mean_probs = run_sums(marginals, n_words) / np.maximum(n_words, 1)[:, None]
        labels = pa.array([*self.languages, UNDETERMINED])

        predictions = marginals.argmax(axis=1)
        rows = run_ids(n_words)
        is_span_start = np.diff(rows * len(labels) + predictions, prepend=-1) != 0
        offsets = batch.offsets[rows[is_span_start]]
        bounds = (
            words.spans.starts[is_span_start] - offsets,
            words.spans.ends[np.roll(is_span_start, -1)] - offsets,
        )
        spans = pa.StructArray.from_arrays(
            [*bounds, labels.take(predictions[is_span_start])], ["start", "end", "lang"]
        )
        return {
            "lang_pred": labels.take(
                np.where(n_words > 0, mean_probs.argmax(axis=1), len(self.languages))
            ),
            "score": mean_probs.max(axis=1).clip(0, 1),
            "spans": list_column(
                spans, np.bincount(rows[is_span_start], minlength=len(texts))
            ),
        }


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, chain_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-word label marginals and expected transition counts for chains of the given lengths."""
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    transition_potentials = np.exp(transitions, dtype=np.float64)
    steps = packed_step_indices(chain_lengths)
    forwards = []
    for indices in steps:
        forward = potentials[indices] * (
            forwards[-1][: len(indices)] @ transition_potentials if forwards else 1
        )
        forwards.append(forward / forward.sum(axis=1, keepdims=True))

    marginals = np.empty_like(potentials)
    expected_transitions = np.zeros_like(transition_potentials)
    next_message = potentials[:0]
    for indices, forward in zip(reversed(steps), reversed(forwards)):
        backward = np.ones_like(forward)
        backward[: len(next_message)] = next_message @ transition_potentials.T
        norm = (forward * backward).sum(axis=1, keepdims=True)
        expected_transitions += (forward / norm)[: len(next_message)].T @ next_message
        backward /= norm
        marginals[indices], next_message = (
            forward * backward,
            potentials[indices] * backward,
        )
    return marginals, expected_transitions * transition_potentials


@dataclass(frozen=True)
class _Features:
    """Hashed features, per-word feature counts and lexicon membership for a list of words."""

    hashed: np.ndarray
    counts: np.ndarray
    listed: np.ndarray

    def of(self, indices: np.ndarray) -> _Features:
        return _Features(
            self.hashed[run_element_indices(self.counts, indices)],
            self.counts[indices],
            self.listed[indices],
        )

    def scores(self, weights: Weights) -> np.ndarray:
        return (
            embed(weights["features"], self.hashed, self.counts)
            + self.listed @ weights["lexicons"]
        )


class _Words:
    """The words in a batch. Features are computed once per word type (distinct word)."""

    def __init__(self, batch: TextBatch):
        runs = batch.runs(batch.has(LETTER | MARK))
        letter_cumsum = np.cumulative_sum(
            batch.has(LETTER), dtype=np.int32, include_initial=True
        )
        has_letter = letter_cumsum[runs.ends] > letter_cumsum[runs.starts]
        self.spans: Spans = batch.spans(runs.starts[has_letter], runs.ends[has_letter])

        codes = batch.lower()
        self.types, self.hashes = pd.factorize(
            SpanHasher(codes)(self.spans.starts, self.spans.ends)
        )
        examples = np.empty(len(self.hashes), np.int64)
        examples[self.types] = np.arange(len(self.types))
        self._lengths = (self.spans.ends - self.spans.starts)[examples]
        self._letters = codes[
            np.repeat(self.spans.starts[examples], self._lengths)
            + positions_in_run(self._lengths)
        ]

    def features(self, lexicons: list[np.ndarray]) -> _Features:
        hasher = SpanHasher(self._letters)
        lengths = self._lengths
        starts = run_starts(lengths)
        ends = np.cumsum(lengths)
        prefixes = [
            hasher(starts, np.minimum(starts + length, ends)) + 1
            for length in _AFFIX_LENGTHS
        ]
        suffixes = [
            hasher(np.maximum(ends - length, starts), ends) + 2
            for length in _AFFIX_LENGTHS
        ]
        affixes = np.stack([*prefixes, *suffixes], axis=1)
        positions = np.arange(len(self._letters))
        word_ends = np.repeat(ends, lengths)
        ngrams = np.stack(
            [
                hasher(positions, np.minimum(positions + n, word_ends))
                for n in _GRAM_LENGTHS
            ],
            axis=1,
        )

        counts = affixes.shape[1] + ngrams.shape[1] * lengths
        is_affix = positions_in_run(counts) < affixes.shape[1]
        hashed = np.empty(len(is_affix), np.int32)
        hashed[is_affix], hashed[~is_affix] = (
            part.ravel() % 2**_FEATURE_BITS for part in (affixes, ngrams)
        )
        in_lexicon = np.stack(
            [pd.Index(self.hashes).isin(lexicon) for lexicon in lexicons], axis=1
        )
        return _Features(hashed, counts, in_lexicon.astype(np.float32))


def _sample_spliced_chains(
    lengths: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate random text segments into chains, and return their word indices and the chain lengths."""
    text_indices = rng.integers(
        len(lengths), size=_CHAINS_PER_STEP * _SEGMENTS_PER_CHAIN
    )
    sizes = np.minimum(
        rng.integers(1, _MAX_SEGMENT_LENGTH + 1, len(text_indices)),
        lengths[text_indices],
    )
    starts = run_starts(lengths)[text_indices] + rng.integers(
        lengths[text_indices] - sizes + 1
    )
    return np.repeat(starts, sizes) + positions_in_run(sizes), sizes.reshape(
        -1, _SEGMENTS_PER_CHAIN
    ).sum(axis=1)


def _gradients(
    weights: Weights,
    features: _Features,
    chain_lengths: np.ndarray,
    targets: np.ndarray,
) -> Weights:
    """Compute the gradients of the negative log-likelihood: expected minus observed counts."""
    score_grad, transition_grad = forward_backward(
        features.scores(weights), weights["transitions"], chain_lengths
    )
    score_grad[np.arange(len(targets)), targets] -= 1
    successors = np.flatnonzero(positions_in_run(chain_lengths))
    np.subtract.at(transition_grad, (targets[successors - 1], targets[successors]), 1)
    feature_grad = embedding_gradient(
        score_grad, features.hashed, features.counts, 2**_FEATURE_BITS
    )
    return {
        "features": feature_grad,
        "lexicons": features.listed.T @ score_grad,
        "transitions": transition_grad,
    }
