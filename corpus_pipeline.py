"""Build a sharded training corpus: quality filtering, near-duplicate removal, decontamination, mixing and sharding.

Each stage takes the session, the output of the previous stage, and the input table directory. Its result is written
as Parquet to the shared directory and read back for the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from footfall.llm import mixing
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.jaccard_join import Similarity, drop_near_duplicates
from footfall.llm.quality import QualityClassifier
from footfall.llm.queries import read, shard_documents
from footfall.sources.workspace import materialize_table, scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and filter out the documents it rejects."""
    return QualityClassifier.fit(docs, read(spark, sf_dir, "labels")).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity over five-word shingles, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select the largest mixture in which each source is weighted by the square root of its relative size."""
    return mixing.mix(docs, exponent=0.5)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot using a Hilbert curve over language, source and size."""
    return shard_documents(docs, octet_length("text"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's output files are kept."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read(spark, sf_dir, "documents")
    with scratch_tables(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize_table(last_stage(spark, docs, sf_dir))
