"""Queries that run each operator with its production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality). Queries that train a model hold out a fixed
fold of the documents and flag it as ``held_out``, so accuracy can be evaluated directly from their output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    format_string,
    greatest,
    length,
    lit,
    raise_error,
    sha2,
    size,
    when,
)

from footfall.llm import mixing, top_k
from footfall.llm.columns import unique_column_name
from footfall.llm.decontamination import find_contamination
from footfall.llm.html.labeller import BlockLabeller
from footfall.llm.jaccard_join import Similarity, jaccard_components
from footfall.llm.language_id import LanguageTagger
from footfall.llm.language_model import LanguageModel
from footfall.llm.quality import QualityClassifier
from footfall.llm.sharding import assign_shards
from footfall.llm.warc.reader import read_archives
from footfall.llm.warc.writer import PAGE_ID_FIELD, write_archives
from footfall.operators.joins import join_lookup_table
from footfall.sources import files
from footfall.sources.workspace import materialize_table, resolve_output_folder

N_SHARDS = 8


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(files.join(folder, f"{table}.parquet"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read(spark, folder, "documents"), Similarity(width=3, threshold=0.9)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names and units."""
    return find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in the new folder ``output``, then read them back and list each record.

    Revisit records take the size and digest of the response they refer to. A corrupt record raises an error.
    """
    path = resolve_output_folder(spark, output)
    write_archives(read(spark, folder, "pages"), path)
    error_message = format_string("%s at byte %d of %s", "error", "offset", "path")
    records = read_archives(spark, path).select(
        col("headers")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        when(col("error").isNull(), col("record_type"))
        .otherwise(raise_error(error_message))
        .alias("record_type"),
        coalesce(col("headers")["warc-refers-to"], "record_id").alias("response"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    records = materialize_table(records)
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = join_lookup_table(
        records.filter(is_revisit).select("page_id", "record_type", "response"),
        originals,
        ["response"],
    )
    resolved_records = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved_records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours by quantised inner product for each embedding whose id is a multiple of 100."""
    embeddings = read(spark, folder, "embeddings")
    return top_k.search(
        top_k.build_index(embeddings), embeddings.filter(col("vec_id") % 100 == 0), k=10
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and count its language switches, training on four of five folds."""
    documents = read(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    labelled = LanguageTagger.fit(documents.filter(~held_out)).label(
        documents.select("doc_id", "text")
    )
    n_switches = greatest(size("spans") - 1, lit(0))
    return labelled.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        n_switches.alias("n_switches"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page, removing menus, adverts, comments and other boilerplate."""
    pages = read(spark, folder, "pages")
    return (
        BlockLabeller.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def shard_documents(
    documents: DataFrame, n_bytes: Column, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by language, source and size."""
    size_column = unique_column_name(documents, "n_bytes")
    return assign_shards(
        documents.withColumn(size_column, n_bytes),
        ["lang", "source", size_column],
        n_shards,
        ["doc_id"],
    ).drop(size_column)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum that readers can use to verify it."""
    content = coalesce("text", lit("")).cast("binary")
    integrity_columns = (length(content).cast("bigint") + 1).alias("size"), crc32(
        content
    ).alias("text_crc32")
    metadata = materialize_table(
        read(spark, folder, "documents").select(
            "doc_id", "lang", "source", *integrity_columns
        )
    )
    balancing_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = shard_documents(metadata, col("size"))
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balancing_strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Interleave documents so that any contiguous range matches the target mix, with oversized sources downweighted."""
    return mixing.schedule(read(spark, folder, "documents").select("doc_id", "source"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, training on the labels from two of three folds."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    classifier = QualityClassifier.fit(
        documents, read(spark, folder, "labels").filter(~held_out)
    )
    return classifier.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a language model and a unigram baseline, both trained on six of seven folds."""
    documents = read(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    scores = LanguageModel.fit(documents.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
