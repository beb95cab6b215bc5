"""Document quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled at the document level only. Passages are encoded, gated attention learns
which ones predict the label, and the attention-weighted mean of the encodings is scored. This lets a small amount of
spam determine the score of a long text, whereas averaging over the whole text would dilute it.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    run_element_indices,
    run_ids,
    run_starts,
    run_sums,
    sigmoid,
    split_runs,
)
from footfall.llm.columns import column, select_id_and_text, unique_column_name
from footfall.llm.tasks import Columns, annotate
from footfall.llm.text import DIGIT, LETTER, MARK, UPPER, SpanHasher, TextBatch
from footfall.llm.training import (
    Adam,
    Weights,
    fit_on_sample,
    minibatches,
    init_layer_weights,
    sample_ids,
)

PASSAGE_WORDS = 48

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BAGS_PER_STEP = 64
_CHARS_PER_BATCH = 2**18

# Character histogram bins: lowercase letters, uppercase letters, digits, other, then one per listed character.
_LISTED_CHARACTERS = string.punctuation + " \n\t"
_N_CHARACTER_BINS = 4 + len(_LISTED_CHARACTERS)
_N_LENGTH_BINS = 16
_N_WORD_BINS = 128

_SCHEMA = "score double, predicted int, n_passages int, evidence_start bigint, evidence_end bigint"


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: the mean passage feature vector and the encoder, attention and output weights."""

    centre: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 6_000,
        max_chars: int = 20_000,
        n_steps: int = 600,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityClassifier:
        """Train on a sample of at most ``max_documents`` labelled texts, each cropped to a span of ``max_chars``.

        ``labels`` contains ids and a label of 1 (good) or 0. Other labels, null ids and texts without words are ignored.
        With no training data, every text that has words scores 0.5 and is therefore kept.
        """
        texts = select_id_and_text(documents, id_column, text_column)
        training_labels = labels.select(
            column(id_column).cast("bigint").alias("id"),
            column(label_column).try_cast("int").alias("label"),
        )
        training_labels = training_labels.where(col("label").isin(0, 1)).join(
            texts, "id", "semi"
        )
        sample = texts.join(
            broadcast(sample_ids(training_labels, max_documents, seed)), "id"
        )
        return fit_on_sample(
            sample,
            max_documents,
            max_chars,
            seed,
            partial(cls.fit_texts, n_steps=n_steps, seed=seed),
        )

    @classmethod
    def fit_texts(
        cls, texts: list[str], labels: list[int], n_steps: int, seed: int
    ) -> QualityClassifier:
        """Train on in-memory texts."""
        features, bag_sizes = _extract_bag_features(texts)
        bag_sizes, targets = (
            bag_sizes[bag_sizes > 0],
            np.array(labels, np.float32)[bag_sizes > 0],
        )

        rng = np.random.default_rng(seed)
        feature_mean = features.sum(axis=0) / max(1, len(features))
        features -= feature_mean
        weights = _init_weights(features.shape[1], rng)
        optimiser = Adam(weights, 0.005, n_steps, decay=0.3)
        for batch_indices in minibatches(
            len(bag_sizes), _BAGS_PER_STEP, n_steps if len(bag_sizes) else 0, rng
        ):
            forward = _ForwardPass(
                weights,
                features[run_element_indices(bag_sizes, batch_indices)],
                bag_sizes[batch_indices],
            )
            optimiser.step(forward.gradients(targets[batch_indices]))
        return cls(feature_mean, weights)

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` from 0 to 1 for each full text, and ``predicted`` (1 if the score is at least 0.5, else 0).

        Also adds ``n_passages`` and the span of the highest-attention passage, ``evidence_start`` to ``evidence_end``,
        in code points. Null or blank text scores 0 with span (0, 0). All rows, including duplicates, and all other
        columns are preserved; existing columns with any of these five names are overwritten.
        """
        return annotate(documents, column(text_column), self.score_texts, _SCHEMA)

    def keep_good(
        self, documents: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their original columns."""
        score_column = unique_column_name(documents, "score")
        scored = annotate(
            documents,
            column(text_column),
            lambda texts: {score_column: self.score_texts(texts)["score"]},
            f"{score_column} double",
        )
        return scored.where(col(score_column) >= threshold).drop(score_column)

    def score_texts(self, texts: pa.Array) -> Columns:
        """Compute the output columns of :meth:`score` for one batch."""
        passages = _Passages.of(TextBatch(texts))
        has_words = passages.per_text > 0
        bag_sizes = passages.per_text[has_words]
        forward = _ForwardPass(self.weights, passages.features - self.centre, bag_sizes)
        scores = np.zeros(len(texts))
        evidence = np.zeros((len(texts), 2), np.int64)
        scores[has_words] = forward.scores
        evidence[has_words] = passages.spans[
            np.lexsort((-forward.attention, run_ids(bag_sizes)))[run_starts(bag_sizes)]
        ]
        return {
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
            "n_passages": passages.per_text,
            "evidence_start": evidence[:, 0],
            "evidence_end": evidence[:, 1],
        }


@dataclass(frozen=True)
class _Passages:
    """Passage features for a batch, with each passage's span within its text and the passage count per text."""

    features: np.ndarray
    spans: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, batch: TextBatch) -> _Passages:
        """Extract passage features: square roots of character, word length, word hash and repetition frequencies."""
        words = batch.words()
        word_counts, per_text = split_runs(words.per_text, PASSAGE_WORDS)
        starts = words.starts[run_starts(word_counts)]
        ends = words.ends[np.cumsum(word_counts) - 1]
        segment_lengths = np.diff(
            np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(batch.codes)
        )
        in_passage = np.repeat(
            np.arange(len(segment_lengths)) % 2 == 1, segment_lengths
        )

        lowercased = batch.lower()
        hashes = SpanHasher(lowercased)(words.starts, words.ends)
        passage_ids, text_ids = (
            run_ids(counts).astype(np.uint64)
            for counts in (word_counts, words.per_text)
        )
        has_previous = np.diff(text_ids, prepend=np.uint64(len(words.per_text))) == 0
        previous_hashes = np.roll(hashes, 1) * has_previous
        initials = lowercased[words.starts]
        repetition_flags = [
            hashes == previous_hashes,
            (initials == np.roll(initials, 1)) & has_previous,
            pd.Index(hashes + passage_ids).duplicated(),
            pd.Index(
                (previous_hashes + text_ids) * GOLDEN_RATIO_64 + hashes
            ).duplicated(),
        ]
        frequencies = [
            _normalised_histograms(
                _character_bins(batch)[in_passage], ends - starts, _N_CHARACTER_BINS
            ),
            _normalised_histograms(
                np.minimum(words.ends - words.starts, _N_LENGTH_BINS) - 1,
                word_counts,
                _N_LENGTH_BINS,
            ),
            _normalised_histograms(
                (hashes % _N_WORD_BINS).astype(np.int64), word_counts, _N_WORD_BINS
            )
            / 16,
            run_sums(np.stack(repetition_flags, axis=1).astype(np.int32), word_counts)
            / word_counts[:, None],
            word_counts[:, None] / PASSAGE_WORDS,
        ]
        spans = (
            np.stack([starts, ends], axis=1)
            - np.repeat(batch.offsets[:-1], per_text)[:, None]
        )
        return cls(
            4 * np.sqrt(np.concatenate(frequencies, axis=1, dtype=np.float32)),
            spans,
            per_text,
        )


def _extract_bag_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return all passage features and the passage count per text. Counts first to preallocate and avoid a second copy."""
    split_points = (
        np.flatnonzero(
            np.diff(np.cumsum([len(text) for text in texts]) // _CHARS_PER_BATCH)
        )
        + 1
    )
    batches = [
        texts[start:end] for start, end in pairwise([0, *split_points, len(texts)])
    ]
    bag_sizes = [
        split_runs(TextBatch(batch).words().per_text, PASSAGE_WORDS)[1]
        for batch in batches
    ]
    offsets = np.cumsum([0, *(sizes.sum() for sizes in bag_sizes)])
    features = np.empty(
        (offsets[-1], _Passages.of(TextBatch([])).features.shape[1]), np.float32
    )
    for batch, (start, end) in zip(batches, pairwise(offsets)):
        features[start:end] = _Passages.of(TextBatch(batch)).features
    return features, np.concatenate(bag_sizes)


def _character_bins(batch: TextBatch) -> np.ndarray:
    bin_by_kind = np.full(256, 3, np.uint8)
    bin_by_code = np.zeros(129, np.uint8)
    bin_by_kind[[LETTER, MARK, LETTER | UPPER, DIGIT]] = 0, 0, 1, 2
    bin_by_code[[*map(ord, _LISTED_CHARACTERS)]] = np.arange(4, _N_CHARACTER_BINS)
    return np.maximum(
        bin_by_kind.take(batch.kinds), bin_by_code.take(batch.codes, mode="clip")
    )


def _normalised_histograms(
    bins: np.ndarray, run_lengths: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the fraction of each run's elements that fall in each bin."""
    counts = np.bincount(
        np.repeat(np.arange(len(run_lengths)) * n_bins, run_lengths) + bins,
        minlength=len(run_lengths) * n_bins,
    )
    return counts.reshape(len(run_lengths), n_bins) / run_lengths[:, None]


def _init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    return {
        "encoder": init_layer_weights(rng, n_features, _ENCODING_SIZE),
        "encoder_bias": np.zeros(_ENCODING_SIZE, np.float32),
        "signal": init_layer_weights(rng, _ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_layer_weights(rng, _ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": init_layer_weights(rng, _ATTENTION_SIZE),
        "output": np.zeros(_ENCODING_SIZE, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


class _ForwardPass:
    """A forward pass of the network over bags of passages. Every bag must be non-empty."""

    def __init__(self, weights: Weights, features: np.ndarray, bag_sizes: np.ndarray):
        self._weights = weights
        self._features = features
        self._bags = bag_sizes
        self._encodings = np.tanh(
            features @ weights["encoder"] + weights["encoder_bias"]
        )
        self._signals = np.tanh(self._encodings @ weights["signal"])
        self._gates = sigmoid(self._encodings @ weights["gate"])
        # Signals and gates are both bounded, so the softmax is stable without subtracting the maximum logit.
        exp_logits = np.exp(
            (self._signals * self._gates) @ weights["attention"], dtype=np.float64
        )
        self.attention = exp_logits / np.repeat(
            run_sums(exp_logits, bag_sizes), bag_sizes
        )
        self._pooled = run_sums(self.attention[:, None] * self._encodings, bag_sizes)
        self.scores = sigmoid(self._pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, targets: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy loss. Each ``grad_x`` is the gradient with respect to ``x``."""
        weights = self._weights
        encodings = self._encodings
        signals = self._signals
        gates = self._gates
        grad_output = (self.scores - targets) / len(targets)
        weighted_grad = np.repeat(grad_output, self._bags) * self.attention
        grad_attention_logits = weighted_grad * (
            (encodings - np.repeat(self._pooled, self._bags, axis=0))
            @ weights["output"]
        )
        grad_product = grad_attention_logits[:, None] * weights["attention"]
        grad_signal = grad_product * gates * (1 - signals**2)
        grad_gate = grad_product * signals * gates * (1 - gates)
        grad_encoding = (
            weighted_grad[:, None] * weights["output"]
            + grad_signal @ weights["signal"].T
            + grad_gate @ weights["gate"].T
        )
        grad_encoder = grad_encoding * (1 - encodings**2)
        return {
            "encoder": self._features.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "signal": encodings.T @ grad_signal,
            "gate": encodings.T @ grad_gate,
            "attention": grad_attention_logits @ (signals * gates),
            "output": grad_output @ self._pooled,
            "output_bias": grad_output.sum(keepdims=True),
        }
