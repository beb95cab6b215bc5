"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter

import pytest

from footfall.llm import jaccard_join, selection
from footfall.llm.components import connected_components
from footfall.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    jaccard_components,
)
from footfall.sources.workspace import materialize_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import table, words


def brute_force_jaccard_join(rows, width, percent):
    def get_shingles(text):
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        return {
            tuple(tokens[start : start + width])
            for start in range(max(1, len(tokens) - width + 1))
        } - {()}

    sets = [get_shingles(text) for _, text in rows]
    adjacency = [
        {
            j
            for j, b in enumerate(sets)
            if a and 100 * len(a & b) >= percent * len(a | b)
        }
        for a in sets
    ]
    result = []
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        result.append(
            (
                doc_id,
                len(sets[index]),
                min(ids, default=None),
                len(adjacency[index] - {index}),
            )
        )
    return result


@pytest.fixture(scope="module")
def rows():
    """Generate near-duplicate clusters of varying size, a sliding-window chain, shared boilerplate and edge cases."""
    rng = random.Random(3)
    texts = []
    for length, n_copies in [
        (2, 3),
        (5, 6),
        (12, 6),
        (25, 8),
        (60, 40),
        (150, 10),
        (900, 4),
    ]:
        original = words(rng, length)
        for _ in range(n_copies):
            variant = list(original)
            for _ in range(rng.randint(0, 1 + length // 50)):
                position = rng.choice([0, len(variant), rng.randrange(len(variant))])
                variant[position : position + rng.randint(0, 1)] = words(
                    rng, rng.randint(0, 1)
                )
            texts.append(" ".join(variant))
    chain_words = words(rng, 200)
    boilerplate = words(rng, 50)
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 4)]
    texts += [" ".join(boilerplate + words(rng, rng.randint(1, 12))) for _ in range(30)]
    # These pairs are exactly at the similarity threshold: 90% for 3-word shingles and 80% for 5-word shingles.
    texts += [
        " ".join(f"{prefix}{n}" for n in range(length))
        for prefix, length in zip("xxyy", (11, 12, 8, 9))
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one\n",
        "ÉA b",
        "éa b",
        "a\xa0b",
        "a b",
        "go " * 50,
        "go go go go go",
    ]
    ids = rng.sample(range(-50, 5000), len(texts))
    documents = list(zip(ids, texts))
    return [
        *documents,
        documents[30],
        documents[30],
        (ids[0], texts[70]),
        (None, texts[40]),
        (None, "all alone"),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "boundary"),
    [(3, 90, None), (5, 80, 0), (2, 50, 10**6)],
    ids=["by cost", "heavy", "light"],
)
def test_components_and_links_match_brute_force(
    spark, rows, monkeypatch, width, percent, boundary
):
    # Use tiny blocks so that links can only be found through the prefix join.
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8 if boundary is None else 0.01)
    documents = table(spark, rows, clashing=["id", "key", "component_id"]).repartition(
        3
    )
    result = jaccard_components(
        documents, Similarity(width, percent / 100), boundary=boundary
    )
    assert result.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_same_rows(result, brute_force_jaccard_join(rows, width, percent))


def test_keeps_one_row_per_component_regardless_of_text_length(spark, monkeypatch):
    monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", 1)
    tokens = [f"w{i}" for i in range(250_000)]
    expected = [
        (1, " ".join(tokens)),
        (3, " ".join(tokens[:150_000])),
        (4, "a b c"),
        (4, "other"),
        (6, None),
        (6, None),
    ]
    duplicates = [
        (2, " ".join(tokens[9_000:])),
        (4, "a b c"),
        (5, "A  B\nC"),
        (None, "a b c"),
    ]
    documents = table(spark, expected + duplicates, clashing=["_key", "_row", "a.b"])
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert Counter(row[:2] for row in collect_rows(deduplicated)) == Counter(expected)


def test_counts_template_duplicates_without_pairwise_comparison(spark, monkeypatch):
    original_compare = jaccard_join._compare
    n_block_pairs = []

    def compare_spy(block_pairs, *args):
        n_block_pairs.append(block_pairs.count())
        return original_compare(block_pairs, *args)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    template = " ".join(words(random.Random(5), 60))
    result = jaccard_components(
        table(spark, [(doc_id, f"{template} {doc_id}") for doc_id in range(6000)])
    )
    assert collect_rows(result.groupBy("component_id", "n_links").count()) == [
        (0, 5999, 6000)
    ]
    assert n_block_pairs == [0]


def test_empty_input_has_no_components(spark):
    assert jaccard_components(table(spark, [])).isEmpty()


def test_heavy_light_boundary_is_where_subset_cost_exceeds_list_cost(spark):
    singletons = [
        (length, list(range(length)), cost)
        for length, cost in [(2, 4.0), (4, 5.0), (6, 90.0), (40, 80.0)]
    ]
    same_block_rows = [(0, list(range(20)), 2000.0)] * 100
    prefixes = table(
        spark,
        singletons + same_block_rows,
        "block bigint, prefix array<bigint>, list_lengths double",
    )
    assert jaccard_join._choose_heavy_light_boundary(prefixes) == 6


def test_long_chain_and_star_each_form_one_component(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(1000, 1500)),
        (5, 5),
    ]
    components = connected_components(
        table(spark, edges, "a bigint, b bigint"), materialize_table
    )
    star = [9000, *range(1000, 1500)]
    assert_same_rows(
        components, [(node, 100) for node in chain] + [(node, 1000) for node in star]
    )
