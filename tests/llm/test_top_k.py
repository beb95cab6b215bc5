"""Test the bit-sliced top-k search against brute-force inner product search."""

import math
import random

import pytest

from footfall.llm import top_k
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows, queries, k):
    def quantise(vectors):
        valid_vectors = [
            (vec_id, v)
            for vec_id, v in vectors
            if vec_id is not None and v is not None and None not in v
        ]
        return [
            (vec_id, [math.floor(1024 * x) for x in v])
            for vec_id, v in valid_vectors
            if all(map(math.isfinite, v))
        ]

    candidates, result = quantise(rows), []
    for query_id, query in dict(quantise(queries)).items():
        scores = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in candidates
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return result


@pytest.mark.parametrize("kind", ["spread", "tied", "huge"])
def test_search_matches_brute_force(spark, set_conf, monkeypatch, kind):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "130"})
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 16)
    rng = random.Random(8)
    sample_component = {
        "spread": lambda: rng.gauss(0, 0.3),
        "tied": lambda: rng.choice([-1, 0, 0, 1]) / 1024,
        "huge": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-4, 5.7),
    }[kind]
    rows = [
        (vec_id, [sample_component() for _ in range(7)])
        for vec_id in rng.sample(range(-300, 900), 700)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 7,
        [0.5],
        [0.1] * 9,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [-math.inf, 0.0],
    ]
    rows += [
        *zip(range(1000, 2000, 10), edge_cases),
        (None, [9.0] * 7),
        rows[0],
        rows[0],
    ]
    vectors_df = table(
        spark, rows, VECTORS_SCHEMA, clashing=["id", "values", "score"]
    ).repartition(3)
    result_df = top_k.search(
        top_k.build_index(vectors_df), vectors_df.filter("vec_id % 10 = 0")
    )
    assert_same_rows(
        result_df,
        brute_force_top_k(
            rows, [row for row in rows if row[0] is not None and row[0] % 10 == 0], 10
        ),
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = table(spark, [(1, [1.0]), (2, [-0.5])], VECTORS_SCHEMA)
    index_df = top_k.build_index(vectors_df)
    query_df = vectors_df.filter("vec_id = 1")
    assert collect_rows(top_k.search(index_df, query_df)) == [(1, 1, 2, -512 * 1024)]
    assert_same_rows(
        top_k.search(index_df, query_df, skip_own_id=False),
        [(1, 1, 1, 1024**2), (1, 2, 2, -512 * 1024)],
    )
    assert top_k.search(index_df, vectors_df.limit(0)).isEmpty()
    assert top_k.search(top_k.build_index(vectors_df.limit(0)), vectors_df).isEmpty()


def test_large_components_are_scored_exactly_or_raise(spark):
    vectors_df = table(
        spark,
        [(1, [1.0, -1.0]), (2, [2.0**50 + 1, 2.0**50]), (3, [-(2.0**50), -(2.0**50)])],
        VECTORS_SCHEMA,
    )
    index_df = top_k.build_index(vectors_df.coalesce(1))
    assert_same_rows(
        top_k.search(index_df, vectors_df.filter("vec_id = 1")),
        [(1, 1, 2, 1024**2), (1, 2, 3, 0)],
    )
    with pytest.raises(Exception, match="OverflowError"):
        top_k.search(index_df, vectors_df).collect()
    with pytest.raises(Exception, match="vector 4 is too large"):
        top_k.build_index(table(spark, [(4, [1e30])], VECTORS_SCHEMA)).collect()
