"""Supported model types and their hyperparameters. All models predict ln(1 + slot value)."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column

from footfall.models.boosting import (
    truncate_ensemble,
    rmse_by_tree,
    early_stopping_iteration,
)
from footfall.models.histograms import fit_boosted, fit_forest
from footfall.models.matrix import SEED, VALIDATION_SHARE, TrainingSet, in_hash_sample

# Spark splits a feature only at its quantiles. With the default of 32 bins, the few busy slots that account for most
# of the squared error would all fall into one bin.
_BINS = 1024

# Per-task memory limit for a forest's node histograms. Spark makes extra passes to stay within it.
_HISTOGRAM_MEGABYTES = 64

# Minimum row count at which the speedup from packed columns outweighs the startup cost of the Python tasks.
_MIN_PACKED_ROWS = 1_000_000

# With packed columns, each task holds the histograms for a whole forest level, so larger forests fall back to Spark ML.
_MAX_PACKED_LEAVES = 4096


@dataclass(frozen=True, kw_only=True)
class Learner(ABC):
    """Base class for model trainers.

    ``scale`` multiplies the predicted passenger counts before truncation. ``validation_share`` is the fraction of rows
    held out for validation.
    """

    scale: float = 1.0
    validation_share: float = VALIDATION_SHARE

    def validation_rows(self) -> Column:
        """Return a predicate that selects the slots held out for validation."""
        return in_hash_sample(self.validation_share)

    @abstractmethod
    def fit(self, data: TrainingSet) -> Model:
        """Fit a model that reads the ``features`` column and adds a ``prediction`` column."""


@dataclass(frozen=True, kw_only=True)
class BoostedTrees(Learner):
    """Squared-loss gradient boosting that stops after ``patience`` consecutive trees without validation improvement."""

    max_trees: int = 60
    max_depth: int = 6
    rate: float = 0.3
    row_sample: float = 0.8
    patience: int | None = 10
    seed: int = SEED

    def fit(self, data: TrainingSet) -> GBTRegressionModel:
        """Fit the ensemble and truncate it at the early stopping iteration."""
        estimator = GBTRegressor(
            lossType="squared",
            maxIter=self.max_trees,
            maxDepth=self.max_depth,
            # Spark fits trees after the first to twice the residual, so halve the step for a learning rate of ``rate``.
            stepSize=self.rate / 2,
            subsamplingRate=self.row_sample,
            featureSubsetStrategy="all",
            maxBins=_BINS,
            seed=self.seed,
        )
        model = (
            fit_boosted(estimator, data)
            if data.n_fitting >= _MIN_PACKED_ROWS
            else estimator.fit(data.fitting)
        )
        if self.patience is None or data.n_validation == 0:
            return model
        # Spark's early stopping has no patience parameter. No tree depends on later ones, so truncating is equivalent.
        return truncate_ensemble(
            model,
            early_stopping_iteration(
                rmse_by_tree(model, data.validation), self.patience
            ),
        )


@dataclass(frozen=True, kw_only=True)
class Forest(Learner):
    """Random forest that considers all features at every split. Predicted counts are scaled by 1.5 by default."""

    n_trees: int = 20
    max_depth: int = 7
    seed: int = SEED
    scale: float = 1.5

    def fit(self, data: TrainingSet) -> Model:
        """Fit the random forest."""
        estimator = RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="all",
            maxBins=_BINS,
            maxMemoryInMB=_HISTOGRAM_MEGABYTES,
            seed=self.seed,
        )
        if (
            data.n_fitting >= _MIN_PACKED_ROWS
            and self.n_trees * 2**self.max_depth <= _MAX_PACKED_LEAVES
        ):
            return fit_forest(estimator, data)
        return estimator.fit(data.fitting)


@dataclass(frozen=True, kw_only=True)
class LeastSquares(Learner):
    """Linear regression with an intercept and no regularization, fitted on all labelled rows."""

    validation_share: float = 0.0

    def fit(self, data: TrainingSet) -> Model:
        """Solve the normal equations in a single pass over the data."""
        # maxIter and tol apply when Spark falls back to an iterative solver for constant or collinear features.
        return LinearRegression(
            solver="normal", regParam=0.0, maxIter=10_000, tol=1e-14
        ).fit(data.fitting)


@dataclass(frozen=True)
class SparkRegressor(Learner):
    """Adapter for any Spark ML regressor that uses the default column names."""

    estimator: Estimator

    def fit(self, data: TrainingSet) -> Model:
        """Fit the estimator."""
        return self.estimator.fit(data.fitting)


LEARNERS = {"boosted": BoostedTrees(), "forest": Forest(), "linear": LeastSquares()}
TREE_MODELS = ("boosted", "forest")


def resolve_learner(model: str | Learner) -> Learner:
    """Look up a learner by name, or return a :class:`Learner` instance unchanged."""
    if isinstance(model, Learner):
        return model
    if model not in LEARNERS:
        raise ValueError(f"unknown model {model!r}; choose from {', '.join(LEARNERS)}")
    return LEARNERS[model]
