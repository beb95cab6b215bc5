"""Tests for detecting benchmark items injected into documents. All questions are synthetic."""

import random

import pytest

from footfall.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import generate_text, table

QUESTION_TEMPLATE = "{0} walks {2} {4} to meet {1}, then {0} and {1} cycle {3} {4} together. How far has {0} gone, says {1}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ann", "Ben", 3, 12, "km")
STORY_TEMPLATE = """A baker packs {} buns and {} rolls into each of the baskets that stand along the wall behind the counter, and
sells them all before the market closes."""
SHORT_TEMPLATE = "How many legs do {} spiders of {} have?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "Wie groß ist die Straße?"),
    (3, "Yes or no"),
    (4, "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"),
    (5, None),
    (6, ""),
    (7, "wie groß ist die straße"),
    (8, STORY_TEMPLATE.format(3, 3)),
    (9, SHORT_TEMPLATE.format("two hundred", "New South Wales")),
]

# (text, ID of the benchmark item it contains, whether the item's slot values were changed)
CASES = [
    (ORIGINAL_QUESTION, 1, False),
    (ORIGINAL_QUESTION.upper().replace(" ", "\n  "), 1, False),
    (ORIGINAL_QUESTION.lower().replace(",", ""), 1, False),
    (QUESTION_TEMPLATE.format("Raj", "Émile", "1,250.5", "seven", "miles"), 1, True),
    (QUESTION_TEMPLATE.format("Ben", "Ann", 4, 4, "km"), 1, True),
    (ORIGINAL_QUESTION.replace("together", "all the way home"), 1, False),
    (
        "Raj walks 3 km to meet Sue, then Tom and Kim cycle 5 km together. How far has Lea gone, says Max?",
        None,
        None,
    ),
    (QUESTION_TEMPLATE.format("Raj", "Raj", 3, 12, "km"), None, None),
    ("Ann walks 3 km to meet Ben, then goes home.", None, None),
    ("WIE GROSS IST DIE STRASSE", 2, False),
    ("Yes or no", None, None),
    ("Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", 4, False),
    (
        QUESTION_TEMPLATE.format(
            "Mary Smith", "Jean-Luc Smith", "twenty-five", "3/4", "miles"
        ),
        1,
        True,
    ),
    (
        QUESTION_TEMPLATE.format(
            "Mary Smith", "Mary Smith", "twenty-five", "3/4", "miles"
        ),
        None,
        None,
    ),
    ("Yesterday " + QUESTION_TEMPLATE.format("Raj", "Sue", 5, 6, "km"), 1, True),
    ("Yesterday " + ORIGINAL_QUESTION, 1, False),
    (STORY_TEMPLATE.format(3, 7), 8, False),
    (STORY_TEMPLATE.format(7, 7), 8, True),
    (SHORT_TEMPLATE.format(6, "Peru"), 9, True),
    ("Scores 9 8 7 6 5 4 3 2 1 10 20 30 40 50 60", None, None),
]


@pytest.fixture
def benchmark(spark):
    return table(
        spark, BENCHMARK_ITEMS, "item_id bigint, text string", clashing=["key", "hash"]
    )


def test_flags_only_variants_with_consistent_slots(spark, benchmark):
    rng = random.Random(2)
    rows = [
        (n, f"{generate_text(rng, 30)} {case[0]} {generate_text(rng, 30)}")
        for n, case in enumerate(CASES)
    ]
    result = find_contamination(
        table(spark, rows, clashing=["item_id", "key", "contaminated"]), benchmark
    )
    expected = [
        (n, item_id is not None, item_id, changed)
        for n, (_, item_id, changed) in enumerate(CASES)
    ]
    assert_same_rows(
        result.select("doc_id", "contaminated", "item_id", "reparameterised"), expected
    )


def test_returns_one_result_per_edge_case_row(spark, benchmark):
    long_text = (
        f"{'filler words ' * 200_000} {ORIGINAL_QUESTION} Wie groß ist die Straße"
    )
    first_half = "Wie groß ist"
    second_half = "die Straße"
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, first_half),
        (5, second_half),
        (6, "fine"),
        (None, "fine"),
    ]
    documents = table(
        spark,
        [
            *clean_rows,
            (6, ORIGINAL_QUESTION),
            (6, ORIGINAL_QUESTION),
            (None, long_text),
        ],
        clashing=["_key"],
    )
    assert_same_rows(
        find_contamination(documents, benchmark).select(
            "doc_id", "n_items", "item_id", "coverage"
        ),
        [(doc_id, 0, None, None) for doc_id, _ in clean_rows]
        + [(6, 1, 1, 1.0), (6, 1, 1, 1.0), (None, 3, 1, 1.0)],
    )
    assert_same_rows(
        drop_contaminated(documents, benchmark), [(*row, "_key") for row in clean_rows]
    )


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert find_contamination(table(spark, []), benchmark).isEmpty()
    result = find_contamination(
        table(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
    )
    assert collect_rows(result) == [(1, False, 0, None, None, None)]
