"""Test the NumPy helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, md5, repeat, when

from footfall.llm import arrays, tasks
from footfall.llm.text import SpanHasher, TextBatch, decode, hash_words
from footfall.llm.training import sample_texts


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x00\xa0🧸", max_size=12), max_size=6)
)
def test_word_hashes_match_iff_words_match(texts):
    expected = [
        [
            word.lower()
            for word in re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode())
        ]
        for text in texts
    ]
    batch = TextBatch(pa.array(texts, pa.string()))
    spans = batch.words()
    assert spans.per_text.tolist() == [len(words) for words in expected]
    hashes = SpanHasher(batch.lower_ascii())(spans.starts, spans.ends).tolist()
    words = sum(expected, [])
    assert len(set(zip(hashes, words))) == len(set(hashes)) == len(set(words))


def test_thue_morse_word_hashes_do_not_collide():
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    assert (
        len(
            set(
                hash_words(f"{word} {word.translate(str.maketrans('ab', 'ba'))} {word}")
            )
        )
        == 2
    )


def test_decode_replaces_invalid_utf8():
    assert decode(pa.array([b"a\xffb", None]).view(pa.string())) == ["a�b", ""]


@given(st.lists(st.integers(0, 20), max_size=8))
def test_run_splitting_and_traversal_cover_all_elements(lengths):
    lengths = np.array(lengths, np.int64)
    chunk_sizes, chunks_per_run = arrays.split_runs(lengths, 6)
    assert arrays.run_sums(
        chunk_sizes, chunks_per_run
    ).tolist() == lengths.tolist() and all(0 < size <= 6 for size in chunk_sizes)
    for reverse in (False, True):
        visited = [
            index
            for step in arrays.packed_step_indices(lengths, reverse)
            for index in step
        ]
        assert sorted(visited) == list(range(lengths.sum()))


def test_batches_are_split_by_byte_size():
    texts = ["x" * (tasks.BATCH_BYTES // 3)] * 7 + [
        None,
        "y" * 3 * tasks.BATCH_BYTES,
        "",
    ]
    batches = [
        batch["text"].to_pylist()
        for batch in tasks.split_batches([pa.record_batch({"text": texts})])
    ]
    assert sum(batches, []) == texts and max(map(len, batches)) <= 3


def test_training_sample_is_bounded_deterministic_and_includes_rare_labels(spark):
    label = when(col("id") % 1000 == 0, "rare").when(col("id") % 7 > 0, "common")
    df = spark.range(20_000).withColumns(
        {"text": repeat(md5(col("id").cast("string")), 9), "label": label}
    )
    texts, labels = sample_texts(df, max_rows=100, max_chars=50, seed=1)
    assert len(texts) == 100 and set(map(len, texts)) == {50}
    assert set(labels) == {"rare", "common"} and labels.count("rare") >= 10
    assert sample_texts(df.repartition(5), max_rows=100, max_chars=50, seed=1) == (
        texts,
        labels,
    )
