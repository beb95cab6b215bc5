"""Select the best of the three forecast rules, or their best weighted blend, based on holdout error.

With weights that sum to 1, the blend's error is the weighted sum of the rules' errors. Its sum of squared errors (SSE)
is therefore ``w' G w``, where ``G`` is the Gram matrix of those errors, computed in a single aggregation. The minimum
over the simplex of non-negative weights lies on one of its three edges or in its interior. Each case has a closed-form
solution, so no iterative solver is needed.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from footfall.functions.numbers import exact_error, squared_error
from footfall.functions.places import extract_area
from footfall.operators.joins import join_lookup_table
from footfall.operators.rules import FORECAST_COLUMNS, RULES, forecast_with_all_rules
from footfall.operators.scoring import held_out_trials, pool_slots
from footfall.periods import Horizon
from footfall.sources.workspace import materialize

_RULES = sorted(RULES)
_WEIGHT_COLUMNS = [f"w_{rule}" for rule in _RULES]


def forecast_with_best_rules(
    slots_df: DataFrame, held_out: Horizon, horizon: Horizon
) -> DataFrame:
    """Forecast the horizon from all slots, using the rule with the lowest ``held_out`` error for each access point."""
    trials_df, forecasts_df = _trials_and_forecasts(slots_df, held_out, horizon)
    scores_df = trials_df.groupBy("ap_tag").agg(
        *(F.sum(squared_error(rule, "truth")).alias(rule) for rule in RULES)
    )
    best_rule = coalesce(
        *(when(col(rule) == least(*RULES), rule) for rule in RULES), lit(RULES[0])
    )
    selected_df = forecasts_df.join(scores_df, "ap_tag", "left").filter(
        col("rule_name") == best_rule
    )
    return selected_df.select(*FORECAST_COLUMNS, "rule_name")


def forecast_with_blends(
    slots_df: DataFrame, held_out: Horizon, horizon: Horizon
) -> DataFrame:
    """Forecast the horizon from all slots, using the blend with the lowest ``held_out`` error for each area.

    As in scoring, a missing rule prediction counts as 0. Areas with no data in ``held_out`` fall back to the main rule.
    """
    trials_df, forecasts_df = (
        df.withColumn("area", extract_area("ap_tag"))
        for df in _trials_and_forecasts(slots_df, held_out, horizon)
    )
    fitted_weights = [
        when(col("rule_name") == rule, col(column))
        for rule, column in zip(_RULES, _WEIGHT_COLUMNS)
    ]
    weight = coalesce(*fitted_weights, (col("rule_name") == RULES[0]).cast("double"))
    grouped = join_lookup_table(
        forecasts_df, fit_blend_weights(trials_df, by="area"), ["area"]
    ).groupBy("ap_tag", "slot")
    return grouped.agg(
        F.sum(weight * col("passenger_count")).alias("passenger_count")
    ).select(*FORECAST_COLUMNS)


def _trials_and_forecasts(
    slots_df: DataFrame, held_out: Horizon, horizon: Horizon
) -> tuple[DataFrame, DataFrame]:
    pooled_df = materialize(
        pool_slots(slots_df, held_out.covers_tod("slot") | horizon.covers_tod("slot"))
    )
    return held_out_trials(pooled_df, held_out), forecast_with_all_rules(
        pooled_df, horizon
    )


def fit_blend_weights(trials_df: DataFrame, by: str) -> DataFrame:
    """Fit the optimal blend per ``by`` group, returning ``n_truth``, each rule's weight and the blend's ``sse``.

    ``trials_df`` must have a ``truth`` column and one prediction column per rule.
    """
    errors_df = trials_df.select(
        by, *(exact_error(rule, "truth").alias(rule) for rule in _RULES)
    )
    gram_entries = [
        F.sum(col(_RULES[i]) * col(_RULES[j])).cast("double").alias(f"g{i}{j}")
        for i, j in combinations_with_replacement(range(3), 2)
    ]
    gram_df = errors_df.groupBy(by).agg(count("*").alias("n_truth"), *gram_entries)

    candidates = [
        _best_pairwise_weights(i, j) for i, j in combinations(range(3), 2)
    ] + [_stationary_point_weights()]
    feasible = F.filter(
        array(*(array(*weights) for weights in candidates)), lambda w: array_min(w) >= 0
    )
    best_blend = array_min(
        transform(feasible, lambda w: struct(_sse(w).alias("sse"), w.alias("weights")))
    )
    weights = [
        col("best.weights")[index].alias(name)
        for index, name in enumerate(_WEIGHT_COLUMNS)
    ]
    return gram_df.withColumn("best", best_blend).select(
        by, "n_truth", *weights, "best.sse"
    )


def _gram_entry(i: int, j: int) -> Column:
    i, j = sorted((i % 3, j % 3))
    return col(f"g{i}{j}")


def _sum_columns(terms: Sequence[Column]) -> Column:
    return reduce(operator.add, terms)


def _sse(weights: Column) -> Column:
    return greatest(
        _sum_columns(
            [
                weights[i] * weights[j] * _gram_entry(i, j)
                for i in range(3)
                for j in range(3)
            ]
        ),
        lit(0.0),
    )


def _best_pairwise_weights(i: int, j: int) -> list[Column]:
    """Return the optimal weights for blending two rules. If their predictions are identical, the first has weight 1."""
    unconstrained = try_divide(
        _gram_entry(j, j) - _gram_entry(i, j),
        _gram_entry(i, i) - 2 * _gram_entry(i, j) + _gram_entry(j, j),
    )
    weight = greatest(least(unconstrained, lit(1.0)), lit(0.0))
    return [{i: weight, j: 1 - weight}.get(index, lit(0.0)) for index in range(3)]


def _stationary_point_weights() -> list[Column]:
    """Return the weights at the stationary point: the row sums of G's cofactor matrix, normalized to sum to 1.

    The result may be null or lie outside the simplex.
    """
    row_sums = [
        _sum_columns(
            [
                _gram_entry(i + 1, j + 1) * _gram_entry(i + 2, j + 2)
                - _gram_entry(i + 1, j + 2) * _gram_entry(i + 2, j + 1)
                for j in range(3)
            ]
        )
        for i in range(3)
    ]
    return [try_divide(row_sum, _sum_columns(row_sums)) for row_sum in row_sums]
