"""Integration tests for the queries and the corpus pipeline on the sample tables."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from footfall.llm import queries, specifications
from footfall.sources.workspace import materialize_table
from tests.helpers import assert_same_rows
from tests.llm.corpora import run_sql, table


def in_fold(doc_id, fold, of):
    return zlib.crc32(str(doc_id).encode()) % of == fold


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "archived_pages", "nearest_embeddings"]
)
def test_query_matches_reference_sql(spark, larger_sample, name):
    expected = run_sql(larger_sample, getattr(specifications, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, larger_sample), expected)


def test_flags_documents_containing_benchmark_items(spark, larger_sample):
    sql = "SELECT doc_id, bool_or(contains(upper(d.text), upper(b.text))) FROM documents d, benchmark b GROUP BY 1"
    result = queries.benchmark_contamination(spark, larger_sample)
    assert_same_rows(result["doc_id", "contaminated"], run_sql(larger_sample, sql))


def test_language_id_accuracy_on_held_out_fold(spark, larger_sample):
    true_labels = dict(run_sql(larger_sample, "SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, larger_sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: in_fold(doc_id, 0, of=5) for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_quality_recall_per_class_on_held_out_fold(spark, larger_sample):
    true_labels = dict(run_sql(larger_sample, "SELECT doc_id, quality FROM labels"))
    rows = queries.document_quality(spark, larger_sample).collect()
    assert all(row.held_out == in_fold(row.doc_id, 1, of=3) for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_language_model_beats_baseline_on_held_out_fold(spark, sample):
    rows = queries.document_likelihoods(spark, sample).collect()
    assert all(row.held_out == in_fold(row.doc_id, 2, of=7) for row in rows)
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_main_text_matches_article_element(spark, larger_sample):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = run_sql(larger_sample, "FROM pages")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.main_texts(spark, larger_sample), expected)


def test_assigns_documents_to_eight_equal_shards(spark, sample):
    texts_by_id = dict(
        run_sql(sample, "SELECT doc_id, encode(coalesce(text, '')) FROM documents")
    )
    shards = queries.document_shards(spark, sample)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts_by_id.items()
    ]
    assert_same_rows(
        shards["doc_id", "size", "text_crc32", "law", "grown_shard"], expected
    )
    assert_same_rows(
        shards["shard", "slot"],
        [divmod(i, len(texts_by_id) // 8) for i in range(len(texts_by_id))],
    )


def test_interleaves_equal_size_sources_round_robin(spark, sample):
    mixture = queries.source_mixture(spark, sample).filter("selected")
    source_order = [row.source for row in mixture.orderBy("position").collect()]
    assert source_order == sorted(set(source_order)) * 10


def test_each_pipeline_stage_takes_effect(spark, sample):
    documents = queries.read(spark, sample, "documents")
    ((good_text, bad_text, item_text),) = run_sql(
        sample,
        """SELECT arg_max(text, n_chars) FILTER (quality = 1), arg_max(text, n_chars) FILTER (quality = 0),
            (SELECT max(text) FROM benchmark) FROM documents JOIN labels USING (doc_id)""",
    )
    expected_drops = {
        "quality": [None, "", bad_text],
        "near_duplicates": [good_text, f"{good_text} So."],
        "decontamination": [f"So. {item_text}"],
    }
    rows = [
        (1000 + n, text, None, "src0", None)
        for n, text in enumerate(sum(expected_drops.values(), []))
    ]
    injected = table(
        spark, rows, documents.schema.toDDL(), clashing=["score", "row", "key"]
    )
    docs = documents.unionByName(injected, allowMissingColumns=True).replace(
        ["src1", "src2", "src3"], "src0", "source"
    )

    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.collect(), materialize_table(stage(spark, docs, sample))
        after = docs.collect()
        assert (
            docs.columns == injected.columns
            and set(after) <= set(before)
            and len(after) > 0.6 * len(before)
        )
        if name in expected_drops:
            dropped = [
                row.text for row in set(before) - set(after) if row.doc_id >= 1000
            ]
            assert Counter(dropped) == Counter(expected_drops[name])
    sizes = Counter(row.source for row in before)
    weights = {
        source: min(size, (size * len(before) / len(sizes)) ** 0.5)
        for source, size in sizes.items()
    }
    for source, count in Counter(row.source for row in after).items():
        assert abs(count - len(after) * weights[source] / sum(weights.values())) < 1.01

    sharded = corpus_pipeline.cut_into_shards(spark, docs, sample)
    assert set(sharded.select(*docs.columns).collect()) == set(after)
    assert sharded.select("shard").distinct().count() == 8


def test_pipeline_runs_on_empty_tables(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read(spark, sample, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns[-2:] == ["shard", "slot"]
