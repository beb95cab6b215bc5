"""The block labeller, after Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model".

A block is described by the tags and class words on its path, by its hashed words and by a few measures of its shape. A
bidirectional LSTM reads all blocks of a page, so a one-word paragraph is judged by the article around it, and a long
reader's comment by the heading and names before it.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, when

from footfall.llm.arrays import embed, embedding_gradient, run_element_indices, sigmoid
from footfall.llm.columns import column
from footfall.llm.html.blocks import INLINE_TAGS, Block, Element, parse_blocks
from footfall.llm.html.examples import (
    Example,
    generate_synthetic_examples,
    build_weakly_labelled_examples,
)
from footfall.llm.html.lstm import LSTMPass
from footfall.llm.tasks import Columns, annotate
from footfall.llm.text import SpanHasher, TextBatch, decode
from footfall.llm.training import (
    Adam,
    Weights,
    minibatches,
    init_layer_weights,
    sample_texts,
)

_PATH_VOCABULARY_SIZE = 1_024
_MIN_PAGES_PER_TOKEN = 3
_WORD_BINS = 4_096
_N_NUMERIC_FEATURES = 11
_PATH_SIZE, _WORD_SIZE, _STATE_SIZE = 16, 4, 24
_PAGES_PER_STEP = 24
_FILLER_WORDS = 200_000
_DIRECTIONS = ("forwards", "backwards")


@dataclass(frozen=True)
class BlockLabeller:
    """The number of each known path token, and the weights of the network."""

    vocabulary: dict[str, int]
    weights: Weights

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = 300,
        max_chars: int = 200_000,
        n_composed: int = 2_000,
        n_steps: int = 600,
        seed: int = 0,
        id_column: str = "page_id",
        html_column: str = "html",
    ) -> BlockLabeller:
        """Learn from at most ``max_pages`` pages of up to ``max_chars``, and ``n_composed`` layouts of their words."""
        html = column(html_column).cast("string")
        whole = when(length(html) <= max_chars, html)
        rows = pages.select(
            column(id_column).alias("id"), whole.alias("text"), lit(0).alias("label")
        )
        sample = [
            parse_blocks(page)
            for page in sample_texts(rows, max_pages, max_chars, seed)[0]
        ]
        words = list(
            islice(
                (word for block in chain(*sample) for word in block.text.split()),
                _FILLER_WORDS,
            )
        )
        return cls.fit_examples(
            [
                *build_weakly_labelled_examples(sample),
                *generate_synthetic_examples(words, n_composed, seed),
            ],
            n_steps,
            seed,
        )

    @classmethod
    def fit_examples(
        cls, examples: list[Example], n_steps: int = 600, seed: int = 0
    ) -> BlockLabeller:
        """Learn from pages in memory, each as its blocks and whether they are main text."""
        pages = [blocks for blocks, _ in examples]
        counts = Counter(
            token
            for blocks in pages
            for token in sorted({*chain(*(b.element.path for b in blocks))})
        )
        tokens = [
            token
            for token, n in counts.most_common(_PATH_VOCABULARY_SIZE)
            if n >= _MIN_PAGES_PER_TOKEN
        ]
        random = np.random.default_rng(seed)
        labeller = cls(
            {token: number for number, token in enumerate(tokens)},
            _init_weights(len(tokens), random),
        )

        inputs = _Inputs.of(pages, labeller.vocabulary)
        targets = np.array(
            [label for _, labels in examples for label in labels], np.float32
        )
        optimiser = Adam(labeller.weights, 0.02, n_steps, decay=0.05)
        for chosen in minibatches(len(pages), _PAGES_PER_STEP, n_steps, random):
            result = _ForwardPass(labeller.weights, inputs.pages(chosen))
            optimiser.step(
                result.gradients(targets[run_element_indices(inputs.n_blocks, chosen)])
            )
        return labeller

    def extract(self, pages: DataFrame, html_column: str = "html") -> DataFrame:
        """Add the main ``text``, its blocks joined by blank lines, with ``n_chars``, ``n_blocks`` and ``n_kept``.

        Character references are decoded, and white space inside a block becomes one space. Null html, and html without
        main text, give empty text. Pages of any length are read whole, and broken markup is mended. Every row is kept,
        repeats too, with its other columns; any of these four names is replaced.
        """
        schema = "text string, n_chars bigint, n_blocks int, n_kept int"
        return annotate(pages, column(html_column), self.extract_texts, schema)

    def extract_texts(self, html: pa.Array) -> Columns:
        """The columns of :meth:`extract` for one batch."""
        pages = [parse_blocks(page) for page in decode(html)]
        is_main = iter(
            (
                _ForwardPass(self.weights, _Inputs.of(pages, self.vocabulary)).scores
                >= 0.5
            ).tolist()
        )
        kept = [[block.text for block in blocks if next(is_main)] for blocks in pages]
        texts = ["\n\n".join(blocks) for blocks in kept]
        counted = {"n_chars": texts, "n_blocks": pages, "n_kept": kept}
        return {"text": texts} | {
            name: list(map(len, values)) for name, values in counted.items()
        }


@dataclass(frozen=True)
class _Inputs:
    """The blocks of some pages as flat arrays, with the number of blocks per page and of tokens and words per block."""

    n_blocks: np.ndarray
    tokens: np.ndarray
    n_tokens: np.ndarray
    words: np.ndarray
    n_words: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, pages: list[list[Block]], vocabulary: dict[str, int]) -> _Inputs:
        @cache
        def numbered(path: frozenset[str], page_wide: frozenset[str]) -> list[int]:
            # A token on all paths of a page, such as a form around everything, means less and has a vector of its own.
            return sorted(
                2 * vocabulary[token] + (token in page_wide)
                for token in path
                if token in vocabulary
            )

        paths = []
        for blocks in filter(None, pages):
            page_wide = frozenset.intersection(
                *(block.element.path for block in blocks)
            )
            paths += [numbered(block.element.path, page_wide) for block in blocks]
        batch = TextBatch([block.text for block in chain(*pages)])
        words = batch.words()
        return cls(
            np.array([*map(len, pages)], np.int64),
            np.fromiter(chain(*paths), np.int64),
            np.array([*map(len, paths)], np.int64),
            (SpanHasher(batch.lower())(words.starts, words.ends) % _WORD_BINS).astype(
                np.int64
            ),
            words.per_text,
            np.array(
                [row for blocks in pages for row in _extract_numeric_features(blocks)],
                np.float32,
            ).reshape(-1, _N_NUMERIC_FEATURES),
        )

    def pages(self, chosen: np.ndarray) -> _Inputs:
        blocks = run_element_indices(self.n_blocks, chosen)
        return _Inputs(
            self.n_blocks[chosen],
            self.tokens[run_element_indices(self.n_tokens, blocks)],
            self.n_tokens[blocks],
            self.words[run_element_indices(self.n_words, blocks)],
            self.n_words[blocks],
            self.measures[blocks],
        )


def _extract_numeric_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Each block's length, share of links and ending, and how its group of sibling blocks lies in the page."""
    groups = [_find_container(block.element) for block in blocks]
    prose, sizes = Counter(), Counter(groups)
    for group, block in zip(groups, blocks):
        prose[group] += len(block.text) - block.n_linked
    total = max(1, prose.total())
    headed = {
        group for group, block in zip(groups, blocks) if "h1" in block.element.path
    }
    return [
        (
            math.log(len(block.text)) / 2 - 2,
            block.n_linked / len(block.text),
            block.text[-1] in ".!?。",
            prose[group] / total,
            prose[group.container] / total,
            1 / sizes[group],
            group in headed,
            group is before,
            group is after,
            group.container is before.container,
            math.tanh(group.depth - before.depth),
        )
        for block, before, group, after in zip(
            blocks, groups[:1] + groups, groups, groups[1:] + groups[-1:]
        )
    ]


def _find_container(element: Element) -> Element:
    """The element that holds a block and its siblings."""
    own = element.container if element.tag in INLINE_TAGS else element
    return own.container or own


def _init_weights(n_tokens: int, random: np.random.Generator) -> Weights:
    n_inputs = _PATH_SIZE + _WORD_SIZE + _N_NUMERIC_FEATURES + 1
    weights = {
        "paths": np.zeros((2 * n_tokens, _PATH_SIZE), np.float32),
        "words": np.zeros((_WORD_BINS, _WORD_SIZE), np.float32),
        "output": init_layer_weights(random, 2 * _STATE_SIZE + n_inputs),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction} drive"] = init_layer_weights(
            random, n_inputs, 4 * _STATE_SIZE
        )
        weights[f"{direction} feedback"] = init_layer_weights(
            random, _STATE_SIZE, 4 * _STATE_SIZE
        )
    return weights


class _ForwardPass:
    """The network applied to some pages. ``scores`` is each block's probability of being main text."""

    def __init__(self, weights: Weights, inputs: _Inputs):
        self._weights, self._inputs = weights, inputs
        self._per_word = 1 / np.maximum(inputs.n_words, 4, dtype=np.float32)[:, None]
        paths = embed(weights["paths"], inputs.tokens, inputs.n_tokens)
        words = embed(weights["words"], inputs.words, inputs.n_words) * self._per_word
        self._vectors = np.concatenate(
            [paths, words, inputs.measures, np.ones_like(self._per_word)], axis=1
        )
        self._recurrences = []
        for name in _DIRECTIONS:
            drive = self._vectors @ weights[f"{name} drive"]
            feedback = weights[f"{name} feedback"]
            self._recurrences.append(
                LSTMPass(
                    drive, feedback, inputs.n_blocks, backwards=name == "backwards"
                )
            )
        self._evidence = np.concatenate(
            [*(each.states for each in self._recurrences), self._vectors], axis=1
        )
        self.scores = sigmoid(self._evidence @ weights["output"])

    def gradients(self, targets: np.ndarray) -> Weights:
        """The gradients of the mean cross-entropy. Each ``at_`` value is the derivative by the quantity it names."""
        weights, inputs = self._weights, self._inputs
        at_output = (self.scores - targets) / len(targets)
        at_evidence = at_output[:, None] * weights["output"]
        *at_states, at_vectors = np.split(
            at_evidence, [_STATE_SIZE, 2 * _STATE_SIZE], axis=1
        )
        gradients = {"output": at_output @ self._evidence}
        for name, recurrence, at_own_states in zip(
            _DIRECTIONS, self._recurrences, at_states
        ):
            at_drive, gradients[f"{name} feedback"] = recurrence.gradients(
                at_own_states
            )
            gradients[f"{name} drive"] = self._vectors.T @ at_drive
            at_vectors = at_vectors + at_drive @ weights[f"{name} drive"].T
        at_paths, at_words, _ = np.split(
            at_vectors, [_PATH_SIZE, _PATH_SIZE + _WORD_SIZE], axis=1
        )
        gradients["paths"] = embedding_gradient(
            at_paths, inputs.tokens, inputs.n_tokens, len(weights["paths"])
        )
        gradients["words"] = embedding_gradient(
            at_words * self._per_word, inputs.words, inputs.n_words, _WORD_BINS
        )
        return gradients
