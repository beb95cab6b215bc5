"""Gradient-boosted tree utilities: per-iteration error, early stopping and feature importance."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from footfall.functions.numbers import sum_or_zero
from footfall.sources import files
from footfall.sources.workspace import resolve_output_folder


def rmse_by_tree(model: GBTRegressionModel, df: DataFrame) -> list[float]:
    """Compute the RMSE after each boosting iteration in a single pass over the data."""
    return [math.sqrt(mse) for mse in model.evaluateEachIteration(df, "squared")]


def running_best_iterations(errors: Sequence[float]) -> list[int]:
    """For each iteration, return the earliest iteration (1-based) with the lowest error so far."""
    iterations = range(1, len(errors) + 1)
    return list(
        accumulate(
            iterations, lambda best, i: i if errors[i - 1] < errors[best - 1] else best
        )
    )


def early_stopping_iteration(errors: Sequence[float], patience: int) -> int:
    """Return the first iteration that completes ``patience`` rounds without improvement, or else the last iteration."""
    return next(
        (
            i
            for i, best in enumerate(running_best_iterations(errors), 1)
            if i - best >= patience
        ),
        len(errors),
    )


def truncate_ensemble(model: GBTRegressionModel, n_trees: int) -> GBTRegressionModel:
    """Return a model containing only the first ``n_trees`` trees, without refitting."""
    if n_trees >= model.getNumTrees:
        return model
    # The constructor is public on the JVM but is not exposed in PySpark.
    gateway = SparkContext._gateway
    java_model = model._java_obj
    regression = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(regression.DecisionTreeRegressionModel, n_trees)
    weights = gateway.new_array(gateway.jvm.double, n_trees)
    for source, target in (
        (java_model.trees(), trees),
        (java_model.treeWeights(), weights),
    ):
        gateway.jvm.System.arraycopy(source, 0, target, 0, n_trees)
    return GBTRegressionModel(
        regression.GBTRegressionModel(model.uid, trees, weights, model.numFeatures)
    )


def feature_importance(
    spark: SparkSession, model: GBTRegressionModel, feature_names: Sequence[str]
) -> DataFrame:
    """Return each feature's ``split_count`` and ``gain_share``, its fraction of the total squared error reduction."""
    # Spark only exposes individual splits through the saved model, which is a table of tree nodes.
    path = resolve_output_folder(spark)
    model.write().save(path)
    splits = spark.read.parquet(files.join(path, "data")).filter(
        col("nodeData.leftChild") >= 0
    )

    # The first tree's gain is unscaled. Later trees are fitted to twice the residual and added with weight w, so they
    # reduce the error by w * (1 - w) times their reported gain.
    weight = model.treeWeights[-1]
    gain_scale = when(col("treeID") == 0, 1.0).otherwise(weight * (1 - weight))
    gain = col("nodeData.gain") * col("nodeData.impurityStats")[0] * gain_scale
    feature = col("nodeData.split.featureIndex")
    summaries = [
        struct(
            lit(name).alias("feature_name"),
            lit(index).alias("feature_no"),
            count_if(feature == index).alias("split_count"),
            zeroifnull(
                try_divide(sum_or_zero(when(feature == index, gain)), F.sum(gain))
            ).alias("gain_share"),
        )
        for index, name in enumerate(feature_names)
    ]
    return splits.agg(array(*summaries).alias("features")).select(inline("features"))
