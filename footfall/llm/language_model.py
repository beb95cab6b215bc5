"""A hashed maximum-entropy language model with a class-factored softmax (Goodman 2001; Mikolov et al. 2011).

Tokens are the words between ASCII blanks, with A to Z in lower case, and one end mark per text. Each token belongs to a
*cell*: the most frequent have one each, and the others share cells by their endings. Cells are grouped into classes,
and

    P(token | history) = P(class | history) * P(cell | class, history) * P(token | cell).

The first two factors are softmaxes over the summed weights of hashed n-gram and skip features. The last comes from
exact counts plus one, with one more entry in each shared cell for unseen words. Without any weights this is a unigram
model.

Training reads every text. The texts are dealt into slices; for each, all tasks sum the gradient of the log-likelihood,
and the weights take one step. The result does not depend on the partitioning, apart from rounding. The vocabulary stays
a table of 64-bit word hashes: only its most frequent part is broadcast, and the rest is joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, takewhile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    get,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from footfall.llm.arrays import combine_hashes, positions_in_run, run_sums, softmax
from footfall.llm.columns import column, select_id_and_text
from footfall.llm.tasks import (
    Columns,
    annotate,
    list_column,
    map_batches,
    split_batches,
)
from footfall.llm.text import SpanHasher, TextBatch
from footfall.operators.joins import join_lookup_table
from footfall.sources.workspace import materialize_table

# So many classes, each of so many cells. The first half of the cells belong to one token each.
WIDTH = 16
N_OWN_CELLS = N_SHARED_CELLS = WIDTH**2 // 2

# What each feature sees: the words or the cells at these distances back. The last two skip over nearer tokens.
FEATURES = (
    ("words", (1,)),
    ("words", (1, 2)),
    ("cells", (1,)),
    ("cells", (2,)),
    ("cells", (3,)),
)

# A feature's hash table grows with the corpus up to a bound, at which the weights take 80 MB.
MIN_ROWS = 2**13
MAX_ROWS = 2**18
TOKENS_PER_ROW = 4_000
MAX_BROADCAST_WORDS = 2**20

_END = np.uint64(0)
_ENDING_CHARS = 2
_TOKENS_PER_TASK = 50_000_000
_TOKENS_PER_CHUNK = 2**16
_STEP_SIZE, _PRIOR_COUNT = 0.5, 20.0


@dataclass(frozen=True)
class LanguageModel:
    """The stored ``vocabulary`` (``word``, ``count``), the numbers of all and of distinct tokens, and the network."""

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    network: Network

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        n_steps: int = 6,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> LanguageModel:
        """Count all tokens, then make one pass over all texts in ``n_steps`` gradient steps.

        A null or blank text is just an end mark, and repeated rows count each time. Without rows, all words are unseen.
        """
        texts = select_id_and_text(documents, id_column, text_column)
        counts = map_batches(
            texts.select("text"), _count_words, "word bigint, cell int, count bigint"
        )
        vocabulary = materialize_table(
            counts.groupBy("word", "cell").agg(F.sum("count").alias("count"))
        )
        by_cell = vocabulary.groupBy("cell").agg(F.sum("count"), F.count("*")).collect()
        n_tokens = sum(row[1] for row in by_cell)
        n_types = sum(row[2] for row in by_cell)

        frequent = (
            vocabulary.orderBy(desc("count"), "word").limit(N_OWN_CELLS).collect()
        )
        masses = np.repeat([0.0, 1.0], [N_OWN_CELLS, N_SHARED_CELLS])
        for cell, total, distinct in by_cell:
            masses[cell] += total + distinct
        for own_cell, (_, shared_cell, count) in enumerate(frequent):
            masses[[own_cell, shared_cell]] += count + 1, -count - 1
        n_rows = min(MAX_ROWS, MIN_ROWS + n_tokens // TOKENS_PER_ROW)
        words = np.array([row.word for row in frequent], np.int64).view(np.uint64)
        network = Network(
            words, masses, np.zeros((len(FEATURES), WIDTH, n_rows), np.float32)
        )

        # Every task returns a gradient as large as the weights, so few large tasks are best.
        n_cores = texts.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(n_cores, n_tokens // max(1, n_steps) // _TOKENS_PER_TASK)
        for step in range(n_steps):
            in_slice = pmod(xxhash64("id"), lit(n_steps)) == step
            _train_step(
                network,
                texts.where(in_slice).select("text").coalesce(n_tasks),
                _STEP_SIZE / math.sqrt(1 + step),
            )
        return cls(vocabulary, n_tokens, n_types, network)

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """One row per input row: its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

        ``score`` is the model's log10 probability of the whole text, and ``base_score`` that of a unigram model with
        one added to each count. A null or blank text is scored as its end mark alone. Repeated rows and rows with a
        null id each get their result. Other columns are ignored, and an empty table gives an empty result.
        """
        least_count = self._least_broadcast_count()
        common = (
            self.vocabulary.where(col("count") >= least_count)
            .select("word", "count")
            .toArrow()
        )
        scorer = _Scorer(
            self.network,
            common["word"].to_numpy().view(np.uint64),
            common["count"].to_numpy(),
        )
        shared = documents.sparkSession.sparkContext.broadcast(scorer)
        schema = (
            "n_tokens bigint, log_counts double, log_rest double, rare array<bigint>"
        )
        texts = select_id_and_text(documents, id_column, text_column)
        scored = annotate(
            texts, column("text"), lambda batch: shared.value.score(batch), schema
        ).drop("text")
        scored = materialize_table(
            scored.withColumn("row", monotonically_increasing_id())
        )

        rare_words = self.vocabulary.where(col("count") < least_count)
        found = join_lookup_table(
            scored.select("row", explode("rare").alias("word")),
            rare_words,
            ["word"],
            "inner",
        )
        rare = found.groupBy("row").agg(
            F.count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("log_rare"),
        )
        n_common = col("n_tokens") - size("rare")
        totals = (
            scored.withColumn("n_common", n_common)
            .drop("rare")
            .join(rare, "row", "left")
        )
        log_counts = col("log_counts") + zeroifnull("log_rare")
        return totals.select(
            col("id").alias(id_column),
            "n_tokens",
            (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
            lit(self.n_tokens).cast("bigint").alias("train_tokens"),
            (
                log_counts
                - col("n_tokens") * math.log10(self.n_tokens + self.n_types + 1)
            ).alias("base_score"),
            (log_counts + col("log_rest")).alias("score"),
        )

    def _least_broadcast_count(self) -> int:
        """The smallest power of two that at most :data:`MAX_BROADCAST_WORDS` words' counts reach."""
        n_bits = length(F.bin("count"))
        bands = sorted(
            self.vocabulary.groupBy(n_bits).agg(F.count("*")).collect(), reverse=True
        )
        n_fitting = len(
            [
                *takewhile(
                    MAX_BROADCAST_WORDS.__ge__,
                    accumulate(n_words for _, n_words in bands),
                )
            ]
        )
        return 2 ** bands[n_fitting][0] if n_fitting < len(bands) else 1


class Tokens:
    """The tokens of a batch: ``words`` as hashes, the ``shared_cells`` of their endings, and how many ``per_text``."""

    def __init__(self, texts: pa.Array):
        batch = TextBatch(texts)
        spans = batch.words()
        hasher = SpanHasher(batch.lower_ascii())
        text_ends = np.cumsum(spans.per_text)
        endings = hasher(
            np.maximum(spans.starts, spans.ends - _ENDING_CHARS), spans.ends
        )
        self.per_text = spans.per_text + 1
        self.words = np.insert(hasher(spans.starts, spans.ends), text_ends, _END)
        self.shared_cells = (
            np.insert(endings, text_ends, _END) % N_SHARED_CELLS
        ).astype(np.int32) + N_OWN_CELLS


@dataclass(frozen=True)
class Network:
    """The words with a cell of their own, each cell's smoothed count, and the weights by feature, outcome and row."""

    frequent: np.ndarray
    masses: np.ndarray
    weights: np.ndarray

    def cells(self, tokens: Tokens) -> np.ndarray:
        """Each token's cell."""
        own = pd.Index(self.frequent).get_indexer(tokens.words)
        return np.where(own >= 0, own, tokens.shared_cells)

    def decisions(
        self, tokens: Tokens
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Both softmaxes for a chunk of tokens at a time: the chunk, its feature rows, probabilities and outcomes."""
        cells = self.cells(tokens)
        places = positions_in_run(tokens.per_text)
        seen = {"words": tokens.words, "cells": cells.astype(np.uint64) + 1}
        contexts = np.stack(
            [
                _context_keys(seen[kind], distances, places)
                for kind, distances in FEATURES
            ]
        )
        classes, members = np.divmod(cells, WIDTH)
        for start in range(0, len(cells), _TOKENS_PER_CHUNK):
            chunk = slice(start, start + _TOKENS_PER_CHUNK)
            class_choice = np.full_like(classes[chunk], WIDTH)
            for choice, outcomes in (
                (class_choice, classes[chunk]),
                (classes[chunk], members[chunk]),
            ):
                keys = contexts[:, chunk] * (WIDTH + 1) + choice.view(np.uint64)
                rows = (keys % self.weights.shape[2]).view(np.int64)
                scores = self._biases.take(choice, axis=1)
                for table, own_rows in zip(self.weights, rows):
                    for outcome_scores, outcome_weights in zip(scores, table):
                        outcome_scores += outcome_weights.take(own_rows)
                yield chunk, rows, softmax(scores, axis=0), outcomes

    @cached_property
    def _biases(self) -> np.ndarray:
        """Log counts by outcome, for the choice within each class and, last, for the choice of the class."""
        by_class = self.masses.reshape(WIDTH, WIDTH)
        return np.log(
            np.maximum(np.vstack([by_class, by_class.sum(axis=1)]), 1e-12)
        ).T.astype(np.float32, order="C")


def _context_keys(
    values: np.ndarray, distances: tuple[int, ...], places: np.ndarray
) -> np.ndarray:
    """A key for the values at the distances before each token, which are zero before the start of its text."""
    key, *earlier = (
        np.roll(values, distance) * (places >= distance) for distance in distances
    )
    for following in earlier:
        key = combine_hashes(key, following)
    return key


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches):
        tokens = Tokens(batch["text"])
        types, words = pd.factorize(tokens.words)
        cells = np.empty(len(words), np.int32)
        cells[types] = tokens.shared_cells
        yield {"word": words.view(np.int64), "cell": cells, "count": np.bincount(types)}


def _train_step(network: Network, texts: DataFrame, step_size: float) -> None:
    """Take one step along the gradient, observed minus expected counts, scaled by an estimate of the curvature.

    A prior count in the curvature keeps the weights of features that were seen only a few times small.
    """
    shared = texts.sparkSession.sparkContext.broadcast(network)
    parts = map_batches(
        texts,
        partial(_count_outcomes, shared),
        "feature int, row int, counts array<float>",
    )
    sums = array(
        *(F.sum(get("counts", place)).cast("float") for place in range(2 * WIDTH))
    )
    totals = parts.groupBy("feature", "row").agg(sums.alias("counts")).toArrow()
    shared.destroy()
    counts = (
        totals["counts"].combine_chunks().flatten().to_numpy().reshape(-1, 2, WIDTH)
    )
    observed, expected = counts[:, 0], counts[:, 1]
    change = (
        step_size * (observed - expected) / ((observed + expected) / 2 + _PRIOR_COUNT)
    )
    network.weights[totals["feature"].to_numpy(), :, totals["row"].to_numpy()] += change


def _count_outcomes(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """For each feature row in use, how often each outcome was observed and then how often it was expected."""
    network = shared.value
    observed, expected = counts = np.zeros((2, *network.weights.shape), np.float32)
    n_rows = network.weights.shape[2]
    for batch in split_batches(batches):
        for _, rows, probabilities, outcomes in network.decisions(
            Tokens(batch["text"])
        ):
            for feature, own_rows in enumerate(rows):
                np.add.at(
                    observed[feature].reshape(-1),
                    outcomes * n_rows + own_rows,
                    np.float32(1),
                )
                for outcome in range(WIDTH):
                    np.add.at(
                        expected[feature, outcome], own_rows, probabilities[outcome]
                    )
    for feature in range(len(FEATURES)):
        used = np.flatnonzero(observed[feature].any(axis=0))
        values = list_column(
            counts[:, feature, :, used].ravel(), np.full(len(used), 2 * WIDTH)
        )
        yield {"feature": np.full(len(used), feature), "row": used, "counts": values}


@dataclass(frozen=True)
class _Scorer:
    """The network with the counts of the common words. It leaves the other words to be looked up."""

    network: Network
    words: np.ndarray
    counts: np.ndarray

    @cached_property
    def _lookup(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.words), np.log10(np.append(self.counts, 0) + 1)

    def score(self, texts: pa.Array) -> Columns:
        """``log_counts`` sums log10(count + 1) over the common tokens, and ``log_rest`` the other factors over all."""
        tokens = Tokens(texts)
        log_rest = -np.log10(self.network.masses[self.network.cells(tokens)])
        for chunk, _, probabilities, outcomes in self.network.decisions(tokens):
            log_rest[chunk] += np.log10(
                probabilities[outcomes, np.arange(len(outcomes))]
            )
        index, log_counts = self._lookup
        places = index.get_indexer(tokens.words)
        is_rare = places < 0
        return {
            "n_tokens": tokens.per_text,
            "log_counts": run_sums(log_counts[places], tokens.per_text),
            "log_rest": run_sums(log_rest, tokens.per_text),
            "rare": list_column(
                tokens.words[is_rare].view(np.int64),
                run_sums(is_rare.astype(int), tokens.per_text),
            ),
        }
