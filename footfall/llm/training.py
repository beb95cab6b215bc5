"""Shared training utilities for the small classifiers: bounded text sampling and an optimiser for NumPy weights."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from footfall.llm.tasks import Columns, map_batches
from footfall.llm.text import decode
from footfall.sources.workspace import materialize_table

Weights = dict[str, np.ndarray]
Model = TypeVar("Model")

MAX_LABELS = 1_000
_OVERSAMPLING_FACTOR = 1.2


def sample_ids(labelled: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Materialise up to ``max_rows`` (``id``, ``label``) rows, sampled as in :func:`sample_texts`."""
    sampled = (
        _oversample_with_priority(labelled, max_rows, seed)
        .orderBy("priority", "id", "label")
        .limit(max_rows)
    )
    return materialize_table(sampled.select("id", "label"))


def sample_texts(
    labelled: DataFrame, max_rows: int, max_chars: int, seed: int
) -> tuple[list[str], list]:
    """Sample distinct (``text``, ``label``) pairs by hashing ``id``, so the result is independent of partitioning.

    Returns at most ``max_rows`` texts. Texts longer than ``max_chars`` are cropped at a pseudo-random offset. Class
    proportions are preserved, except that rare labels are boosted to half of their share in a balanced sample. Rows
    with a null label or text are dropped.
    """
    return _deduplicate_texts(
        _sample_rows(labelled, max_rows, max_chars, seed).toArrow().to_batches()
    )


def fit_on_sample(
    labelled: DataFrame,
    max_rows: int,
    max_chars: int,
    seed: int,
    fit: Callable[[list[str], list], Model],
) -> Model:
    """Run ``fit`` on the :func:`sample_texts` sample in a single task, collecting only the model to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield {"model": [pickle.dumps(fit(*_deduplicate_texts(batches)))]}

    model_rows = map_batches(
        _sample_rows(labelled, max_rows, max_chars, seed).coalesce(1),
        fit_partition,
        "model binary",
    ).collect()
    return pickle.loads(model_rows[0].model) if model_rows else fit([], [])


def _sample_rows(
    labelled: DataFrame, max_rows: int, max_chars: int, seed: int
) -> DataFrame:
    n_start_positions = greatest(length("text") - max_chars + 1, lit(1))
    excerpt = substring(
        "text", pmod(F.hash("id"), n_start_positions) + 1, lit(max_chars)
    )
    sampled = _oversample_with_priority(labelled, max_rows, seed).filter(
        col("text").isNotNull()
    )
    sampled = sampled.select("priority", excerpt.alias("text"), "label")
    return sampled.orderBy("priority", "text", "label").limit(max_rows)


def _deduplicate_texts(batches: Iterable[pa.RecordBatch]) -> tuple[list[str], list]:
    distinct = dict.fromkeys(
        row
        for batch in batches
        for row in zip(decode(batch["text"]), batch["label"].to_pylist())
    )
    return [text for text, _ in distinct], [label for _, label in distinct]


def _oversample_with_priority(labelled: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Sample slightly more than ``n_rows`` rows and add a ``priority`` sort key for the final selection."""
    labelled = labelled.filter(col("label").isNotNull())
    counts = labelled.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier can learn at most {MAX_LABELS} labels")
    total = sum(count for _, count in counts)
    rates = [
        (label, n_rows * max(1 / total, 1 / (2 * len(counts) * count)))
        for label, count in counts
    ]
    rate = (
        create_map(*(lit(value) for entry in rates for value in entry))[col("label")]
        if rates
        else lit(1)
    )
    priority = pmod(xxhash64(lit(seed), "id"), lit(2**52)) / 2**52 / rate
    return labelled.withColumn("priority", priority).filter(
        col("priority") < _OVERSAMPLING_FACTOR
    )


def minibatches(
    n_examples: int, batch_size: int, n_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the example indices for each training step, reshuffling every epoch."""
    pending = np.empty(0, np.int64)
    for _ in range(n_steps):
        if len(pending) < batch_size:
            pending = np.concatenate([pending, rng.permutation(n_examples)])
        batch_indices = pending[:batch_size]
        pending = pending[batch_size:]
        yield batch_indices


def init_layer_weights(
    rng: np.random.Generator, n_inputs: int, *shape: int
) -> np.ndarray:
    """Initialise a layer's weights, scaled to preserve the input variance (LeCun normal)."""
    return (rng.standard_normal((n_inputs, *shape)) / np.sqrt(n_inputs)).astype(
        np.float32
    )


class Adam:
    """Adam with decoupled weight decay and a learning rate that decays linearly to zero. Updates weights in place."""

    def __init__(self, weights: Weights, rate: float, n_steps: int, decay: float = 0.0):
        self._weights = weights
        self._rate = rate
        self._n_steps = n_steps
        self._decay = decay
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }
        self._taken = 0

    def step(self, gradients: Weights) -> None:
        """Apply one optimisation step using the loss gradients."""
        learning_rate = self._rate * (1 - self._taken / self._n_steps)
        self._taken += 1
        bias_correction = (1 - 0.999**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name] *= 1 - learning_rate * self._decay
            self._weights[name] -= (
                learning_rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
