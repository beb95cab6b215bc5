"""Train gradient-boosted trees and random forests on large tables by aggregating histograms over packed columns.

Spark ML caches several objects per row and scans every row and feature for each level of each tree. Here, each level
reads only a row's bundled features, its target and its sample counts for the active trees. Histograms are computed
only for the smaller child of a split; the sibling's histogram is derived by subtraction from the parent.

Thresholds, row sampling and split selection match Spark ML, so the trees are identical except where splits tie.
Only histograms are collected to the driver, and their size is bounded by the model's hyperparameters.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial, reduce
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, CPickleSerializer, StorageLevel
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, rand, shiftleft

from footfall.models.bundles import Bundle, BinnedColumns, bundle_features
from footfall.models.matrix import TrainingSet, feature_array
from footfall.models.trees import (
    ROOT,
    Node,
    Split,
    Tree,
    to_spark_model,
    split_thresholds,
    with_bootstrap_counts,
)
from footfall.sources.workspace import distribute_package

# Approximate number of rows per block. Each task processes one block at a time.
_BLOCK_ROWS = 2**17
_TREES_PER_CHECKPOINT = 10
_DRAWS_PER_WORD = 31

# Above this many tasks, histograms are partially aggregated on the executors first.
_TASKS_ADDED_AT_ONCE = 16

# Relative tolerance for treating gains as tied, to allow for floating-point error.
_TIE = 1e-12


class _Block(NamedTuple):
    """A columnar block of rows: binned features, per-tree samples and labels."""

    bundles: list[Bundle]
    samples: np.ndarray
    label: np.ndarray


# Training targets for one boosted tree: a bitmask of the sampled rows and the residuals of all rows.
_Targets = tuple[np.ndarray, np.ndarray]
_TrainingBlock = tuple[list[Bundle], _Targets]

# Maps the index of each tree that is still growing to the tree and the leaves that need histograms.
_ActiveTrees = dict[int, tuple[Tree, list[int]]]


def fit_boosted(estimator: GBTRegressor, data: TrainingSet) -> GBTRegressionModel:
    """Fit boosted trees with the params of ``estimator``, using squared loss and all features at every split."""
    spark = data.rows.sparkSession
    thresholds = split_thresholds(estimator, data.fitting)
    distribute_package(spark)
    starts = np.cumsum([0, *(len(edges) + 1 for edges in thresholds)])
    sampled_df = data.fitting.select(
        *_label_and_feature_columns(data), *_sample_mask_columns(estimator)
    )
    n_trees = estimator.getMaxIter()
    blocks = _pack_blocks(
        sampled_df, thresholds, n_trees, partial(_unpack_sample_masks, n_trees)
    )
    features, samples = (
        _cache_unbatched(blocks.map(attrgetter(name)))
        for name in ("bundles", "samples")
    )
    targets = blocks.map(lambda block: (block.samples[0], block.label))
    previous_rdd = blocks
    trees, weights = [], []
    try:
        for tree_idx in range(n_trees):
            targets = _cache_unbatched(targets)
            if tree_idx and tree_idx % _TREES_PER_CHECKPOINT == 0:
                targets.checkpoint()
            # The first tree is fitted to the label, and later ones to twice the residual.
            factor, weight = (2.0, estimator.getStepSize()) if tree_idx else (1.0, 1.0)
            training_blocks = features.zip(targets)
            trees += _grow_trees(
                partial(
                    _aggregate_residual_histograms, training_blocks, factor, starts
                ),
                1,
                starts,
                estimator.getMaxDepth(),
            )
            weights.append(weight)
            if previous_rdd is blocks:
                # Materialize the samples before the packed blocks are unpersisted.
                samples.count()
            previous_rdd.unpersist()
            previous_rdd, targets = targets, training_blocks.zip(samples).map(
                partial(_next_targets, trees[-1], weight, tree_idx + 1)
            )
    finally:
        for rdd in (features, samples, previous_rdd, targets):
            rdd.unpersist()
    return to_spark_model(spark, estimator, trees, weights, thresholds)


def fit_forest(
    estimator: RandomForestRegressor, data: TrainingSet
) -> RandomForestRegressionModel:
    """Fit a forest with the params of ``estimator``, growing its trees together with all features at every split."""
    spark = data.rows.sparkSession
    thresholds = split_thresholds(estimator, data.fitting)
    distribute_package(spark)
    starts = np.cumsum([0, *(len(edges) + 1 for edges in thresholds)])
    sampled_df = with_bootstrap_counts(
        estimator, data.fitting, _label_and_feature_columns(data)
    )
    n_trees = estimator.getNumTrees()
    blocks = _pack_blocks(
        sampled_df, thresholds, n_trees, partial(np.array, dtype=np.uint8)
    )
    try:
        trees = _grow_trees(
            partial(_aggregate_label_histograms, blocks, starts),
            n_trees,
            starts,
            estimator.getMaxDepth(),
        )
    finally:
        blocks.unpersist()
    return to_spark_model(spark, estimator, trees, [1.0] * len(trees), thresholds)


def _cache_unbatched(rdd: RDD) -> RDD:
    """Persist an RDD without batching, since ``zip`` would send batches through Python again on every pass."""
    return rdd._reserialize(CPickleSerializer()).persist(StorageLevel.MEMORY_AND_DISK)


def _label_and_feature_columns(data: TrainingSet) -> list[Column]:
    """Return the label column followed by one column per feature."""
    features = feature_array(data.feature_names)
    return [
        col("label").cast("double"),
        *(features[i] for i in range(len(data.feature_names))),
    ]


def _pack_blocks(
    rows: DataFrame,
    thresholds: Sequence[np.ndarray],
    n_trees: int,
    encode_samples: Callable[[list], np.ndarray],
) -> RDD:
    """Pack rows into cached columnar blocks, preserving partitions.

    Expects the columns of :func:`_label_and_feature_columns` followed by the sampling columns.
    """
    dtypes = [np.min_scalar_type(len(edges)) for edges in thresholds]
    block_rows = _BLOCK_ROWS

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, block_rows):
            label, *arrays = (column.to_numpy() for column in table.columns)
            bins = [
                edges.searchsorted(x).astype(dtype).tobytes()
                for edges, x, dtype in zip(thresholds, arrays, dtypes)
            ]
            samples = encode_samples(arrays[len(dtypes) :])
            yield pa.RecordBatch.from_pylist(
                [{"label": label.tobytes(), "samples": samples.tobytes(), "bins": bins}]
            )

    def deserialize_block(row: Row) -> _Block:
        label = np.frombuffer(row.label)
        bins = list(map(np.frombuffer, row.bins, dtypes))
        return _Block(
            bundle_features(bins),
            np.frombuffer(row.samples, np.uint8).reshape(n_trees, -1),
            label,
        )

    renamed_df = rows.toDF(*(f"_{i}" for i in range(len(rows.columns))))
    return _cache_unbatched(
        renamed_df.mapInArrow(
            serialize_blocks, "label binary, samples binary, bins array<binary>"
        ).rdd.map(deserialize_block)
    )


def _sample_mask_columns(estimator: GBTRegressor) -> Iterator[Column]:
    """Yield bitmasks of the trees that sample each row. These transfer to Python much faster than a column per tree."""
    # Each tree's sample depends on the seed and the row's position within its partition.
    seed = estimator.getSeed()
    subsampling_rate = estimator.getSubsamplingRate()
    sample_flags = [
        (rand(seed + tree_idx + 1) < subsampling_rate).cast("int")
        for tree_idx in range(estimator.getMaxIter())
    ]
    for offset in range(0, len(sample_flags), _DRAWS_PER_WORD):
        yield reduce(
            lambda mask, bit: mask.bitwiseOR(bit),
            map(shiftleft, sample_flags[offset:], range(_DRAWS_PER_WORD)),
        )


def _unpack_sample_masks(n_trees: int, words: Sequence[np.ndarray]) -> np.ndarray:
    """Convert the per-row masks from :func:`_sample_mask_columns` to per-tree masks with one bit per row."""
    bit_positions = (divmod(tree_idx, _DRAWS_PER_WORD) for tree_idx in range(n_trees))
    return np.array(
        [
            np.packbits(words[word_idx] & (1 << bit) != 0)
            for word_idx, bit in bit_positions
        ]
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of approximately ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _grow_trees(
    count: Callable[[_ActiveTrees], dict[int, np.ndarray]],
    n_trees: int,
    starts: np.ndarray,
    max_depth: int,
) -> list[Tree]:
    """Grow trees level by level, calling ``count`` once per level to compute the histograms."""
    trees = [{} for _ in range(n_trees)]
    histograms_by_tree = {}
    growing = {tree_idx: (tree, [ROOT]) for tree_idx, tree in enumerate(trees)}
    for depth in range(max(1, max_depth)):
        for tree_idx, leaf_histograms in count(growing).items():
            tree, leaves = growing.pop(tree_idx)
            histograms = dict(zip(leaves, leaf_histograms))
            histograms |= {
                node ^ 1: histograms_by_tree[tree_idx][node // 2] - histograms[node]
                for node in leaves
                if node != ROOT
            }
            histograms_by_tree[tree_idx], leaves = histograms, []
            for node, histogram in histograms.items():
                tree[node] = Node(*histogram[:, : starts[1]].sum(axis=1).tolist())
                if depth < max_depth and (best := _find_best_split(histogram, starts)):
                    split, left, right = best
                    tree |= {
                        node: tree[node]._replace(split=split),
                        2 * node: left,
                        2 * node + 1: right,
                    }
                    leaves.append(2 * node + (right.n_rows < left.n_rows))
            if leaves:
                growing[tree_idx] = tree, leaves
        if not growing:
            break
    return trees


def _aggregate_residual_histograms(
    parts: RDD, factor: float, starts: np.ndarray, growing: _ActiveTrees
) -> dict[int, np.ndarray]:
    """Aggregate the histograms of one boosted tree over its sampled residuals, scaled by ``factor``."""
    reduce_depth = max(
        1, math.ceil(math.log(parts.getNumPartitions(), _TASKS_ADDED_AT_ONCE))
    )
    return {
        0: parts.mapPartitions(
            partial(_leaf_histograms, *growing[0], factor, starts)
        ).treeReduce(np.add, reduce_depth)
    }


def _aggregate_label_histograms(
    blocks: RDD, starts: np.ndarray, growing: _ActiveTrees
) -> dict[int, np.ndarray]:
    """Aggregate a forest's histograms by tree on the executors and collect the results."""
    partition_histograms = blocks.mapPartitions(
        partial(_forest_histograms, growing, starts)
    )
    return partition_histograms.reduceByKey(np.add, len(growing)).collectAsMap()


def _leaf_histograms(
    tree: Tree,
    leaves: Sequence[int],
    factor: float,
    starts: np.ndarray,
    parts: Iterable[_TrainingBlock],
) -> Iterator[np.ndarray]:
    """Yield the sampled row count and scaled residual sum per leaf, feature and bin."""
    _freeze_worker_gc()
    histograms = np.zeros((len(leaves), 2, starts[-1]))
    for bundles, (sample_mask, residual) in parts:
        columns = BinnedColumns(bundles)
        for leaf, leaf_mask in _members(
            tree, columns, np.unpackbits(sample_mask, count=len(residual)).view(bool)
        ):
            if leaf in leaves and len(row_indices := np.flatnonzero(leaf_mask)):
                columns.add_to(
                    histograms[leaves.index(leaf)],
                    starts,
                    row_indices,
                    None,
                    residual.take(row_indices),
                )
    histograms[:, 1] *= factor
    yield histograms


def _forest_histograms(
    growing: _ActiveTrees, starts: np.ndarray, blocks: Iterable[_Block]
) -> Iterable[tuple[int, np.ndarray]]:
    """Compute label histograms per tree as in :func:`_leaf_histograms`, weighting rows by their bootstrap counts."""
    _freeze_worker_gc()
    histograms = {
        tree_idx: np.zeros((len(leaves), 2, starts[-1]))
        for tree_idx, (_, leaves) in growing.items()
    }
    for bundles, samples, label in blocks:
        columns = BinnedColumns(bundles)
        for tree_idx, (tree, leaves) in growing.items():
            for leaf, leaf_mask in _members(tree, columns, samples[tree_idx] > 0):
                if leaf in leaves and len(row_indices := np.flatnonzero(leaf_mask)):
                    counts = samples[tree_idx].take(row_indices).astype(float)
                    columns.add_to(
                        histograms[tree_idx][leaves.index(leaf)],
                        starts,
                        row_indices,
                        counts,
                        counts * label.take(row_indices),
                    )
    return histograms.items()


def _find_best_split(
    histogram: np.ndarray, starts: np.ndarray
) -> tuple[Split, Node, Node] | None:
    """Return the split with the largest variance reduction and its child nodes, or None if there is no gain.

    Ties go to the first feature and bin.
    """
    # Histogram subtraction leaves floating-point error in the sums of empty bins.
    cumulative = [
        feature_hist.cumsum(axis=1)
        for feature_hist in np.split(
            histogram * (histogram[0] > 0), starts[1:-1], axis=1
        )
    ]
    left = np.hstack(cumulative)
    right = np.hstack(
        [feature_hist[:, -1:] - feature_hist for feature_hist in cumulative]
    )
    mean_diff = left[1] / left[0].clip(1) - right[1] / right[0].clip(1)
    gains = left[0] * right[0] * (mean_diff / (left[0] + right[0]).clip(1)) ** 2
    best_idx = np.argmax(gains >= gains.max() * (1 - _TIE))
    if gains[best_idx] < np.finfo(float).eps:
        return None
    feature = starts.searchsorted(best_idx, "right") - 1
    split = Split(int(feature), int(best_idx - starts[feature]), float(gains[best_idx]))
    return split, Node(*left[:, best_idx].tolist()), Node(*right[:, best_idx].tolist())


def _members(
    tree: Tree, columns: BinnedColumns, row_mask: np.ndarray, node: int = ROOT
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf under ``node`` with a mask of the rows in ``row_mask`` that reach it."""
    if node in tree and (split := tree[node].split):
        left_mask = row_mask & (columns[split.feature] <= split.last_left_bin)
        yield from _members(tree, columns, left_mask, 2 * node)
        yield from _members(tree, columns, row_mask ^ left_mask, 2 * node + 1)
    else:
        yield node, row_mask


def _next_targets(
    tree: Tree, weight: float, number: int, rows: tuple[_TrainingBlock, np.ndarray]
) -> _Targets:
    """Return the sample mask for tree ``number`` and all residuals minus the previous tree's weighted predictions."""
    (bundles, (_, residual)), samples = rows
    leaf_indices = np.zeros(len(residual), np.min_scalar_type(len(tree)))
    predictions = []
    for leaf, leaf_mask in _members(
        tree, BinnedColumns(bundles), np.ones(len(leaf_indices), bool)
    ):
        leaf_indices += leaf_mask.view(np.uint8) * leaf_indices.dtype.type(
            len(predictions)
        )
        predictions.append(weight * tree[leaf].mean)
    return samples[number], residual - np.take(predictions, leaf_indices)


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from the garbage collection after each task, which can take longer than a short task."""
    gc.collect()
    gc.freeze()
