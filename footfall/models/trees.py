"""Regression trees as plain values, the thresholds and samples they grow from, and their form as a Spark ML model."""

import json
import math
import time
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from footfall.sources import files
from footfall.sources.literals import create_local_dataframe
from footfall.sources.workspace import get_shared_folder

ROOT = 1

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


class Split(NamedTuple):
    """Where a node divides its rows, and by how much that lowers their variance."""

    feature: int
    last_left_bin: int
    gain: float


class Node(NamedTuple):
    """The number and the total of the values that reach a node. A leaf has no split."""

    n_rows: float
    total: float
    split: Split | None = None

    @property
    def mean(self) -> float:
        """The node's estimate; 0 without rows."""
        return self.total / max(1, self.n_rows)


# Nodes by number. The children of node n are 2n and 2n + 1.
Tree = dict[int, Node]


def split_thresholds(
    settings: GBTRegressor | RandomForestRegressor, rows: DataFrame
) -> list[np.ndarray]:
    """For each feature, the ascending thresholds among which ``settings.fit(rows)`` would choose."""
    # Spark ML has no Python call for this step, and quantiles found in any other way would give other trees.
    ml = rows.sparkSession._jvm.org.apache.spark.ml
    estimator = settings._to_java()
    helpers, forest, summary = (
        getattr(getattr(package, f"{name}$"), "MODULE$")
        for package, name in (
            (ml.util, "DatasetUtils"),
            (ml.tree.impl, "RandomForest"),
            (ml.tree.impl, "DecisionTreeMetadata"),
        )
    )
    scala = rows.sparkSession._jvm.scala
    instances = helpers.extractInstances(estimator, rows._jdf, scala.Option.empty())
    strategy = rows.sparkSession._jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(settings.getMaxBins())
    splits = forest.findSplits(
        instances, summary.buildMetadata(instances, strategy), settings.getSeed()
    )
    return [np.array([split.threshold() for split in feature]) for feature in splits]


def with_bootstrap_counts(
    settings: RandomForestRegressor, rows: DataFrame, numbers: Sequence[Column]
) -> DataFrame:
    """The ``numbers`` of each row, and then for each tree how often ``settings.fit(rows)`` would draw that row."""
    # Spark ML has no Python call for this step either, and any other sampler would give another forest.
    spark = rows.sparkSession
    n_trees = settings.getNumTrees()
    jvm, session = spark._jvm, spark._jsparkSession
    doubles = session.implicits().newDoubleArrayEncoder()
    counts = session.implicits().newIntArrayEncoder()
    values = getattr(rows.select(array(*numbers))._jdf, "as")(doubles).rdd()
    sampler = jvm.org.apache.spark.ml.tree.impl.BaggedPoint
    unweighted = getattr(sampler, "convertToBaggedRDD$default$5")()
    share = settings.getSubsamplingRate()
    seed = settings.getSeed()
    drawn = sampler.convertToBaggedRDD(
        values, share, n_trees, settings.getBootstrap(), unweighted, seed
    )

    sql = jvm.org.apache.spark.sql
    option = jvm.scala.Option
    encoders = sql.catalyst.encoders.AgnosticEncoders
    fields = [
        encoders.EncoderField(
            name,
            kind,
            False,
            sql.types.Metadata.empty(),
            option.apply(name),
            option.empty(),
        )
        for name, kind in (("datum", doubles), ("subsampleCounts", counts))
    ]
    tag = jvm.scala.reflect.ClassTag.apply(sampler._java_lang_class)
    table = session.createDataset(
        drawn, encoders.JavaBeanEncoder(tag, jvm.PythonUtils.toSeq(fields))
    ).toDF()
    return DataFrame(table, spark).select(
        *(col("datum")[place] for place in range(len(numbers))),
        *(col("subsampleCounts")[number] for number in range(n_trees)),
    )


def to_spark_model(
    spark: SparkSession,
    settings: GBTRegressor | RandomForestRegressor,
    trees: Sequence[Tree],
    weights: Sequence[float],
    thresholds: Sequence[np.ndarray],
) -> GBTRegressionModel | RandomForestRegressionModel:
    """The weighted trees as a Spark ML model, by way of its saved form. The nodes' variances are unknown, so NaN."""
    model = (
        GBTRegressionModel
        if isinstance(settings, GBTRegressor)
        else RandomForestRegressionModel
    )
    chosen = {param.name: value for param, value in settings.extractParamMap().items()}

    def metadata(kind: str, params: dict, **sizes: int) -> str:
        origin = {
            "uid": settings.uid,
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
        }
        contents = {
            "class": f"org.apache.spark.ml.regression.{kind}",
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(origin | contents | sizes)

    of_model = metadata(
        model.__name__, chosen, numFeatures=len(thresholds), numTrees=len(trees)
    )
    of_tree = metadata(
        "DecisionTreeRegressionModel",
        {name: chosen[name] for name in ("maxDepth", "maxBins")},
    )
    listing = [(number, of_tree, weight) for number, weight in enumerate(weights)]
    nodes = [
        (number, node)
        for number, tree in enumerate(trees)
        for node in _serialize_nodes(tree, thresholds)
    ]
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        files.write_bytes(
            spark, files.join(folder, "metadata", "part-00000"), of_model.encode()
        )
        create_local_dataframe(spark, listing, _TREES_SCHEMA).write.parquet(
            files.join(folder, "treesMetadata")
        )
        create_local_dataframe(spark, nodes, _NODES_SCHEMA).write.parquet(
            files.join(folder, "data")
        )
        return model.load(folder)


def _serialize_nodes(tree: Tree, thresholds: Sequence[np.ndarray]) -> Iterator[tuple]:
    """The nodes as Spark ML saves them: numbered from 0 without gaps, parents first, with -1 for what a leaf lacks."""
    ids = {number: place for place, number in enumerate(sorted(tree))}
    for number, place in ids.items():
        node = tree[number]
        branch = (-1.0, -1, -1, (-1, [], -1))
        if split := node.split:
            threshold = thresholds[split.feature][split.last_left_bin]
            branch = (
                split.gain,
                ids[2 * number],
                ids[2 * number + 1],
                (split.feature, [threshold], -1),
            )
        yield place, node.mean, math.nan, [node.n_rows, node.total, math.nan], int(
            node.n_rows
        ), *branch
