"""Filter documents by a table of keys, choosing the join strategy by key count to minimise shuffled text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from footfall.llm.columns import column, select_id_and_text, unique_column_name
from footfall.operators.joins import flag_possible_matches, join_lookup_table

KEY_TYPE = "struct<id: bigint, text_hash: bigint>"

# Each key is two 64-bit integers, so this caps the broadcast at about 40 MB.
MAX_BROADCAST_KEYS = 250_000

# At this many keys the bitmap's false positive rate is about 40%. Beyond that, it is not worth the extra scan.
MAX_BITMAP_KEYS = 2**25


def document_key(document_id: Column, text: Column) -> Column:
    """Build a composite key that is unique except for exact duplicates, even when ids are null or reused."""
    return struct(
        document_id.cast("bigint").alias("id"),
        xxhash64(text.cast("string")).alias("text_hash"),
    )


def select_key_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only the ``key`` and ``text`` of each document."""
    texts = select_id_and_text(documents, id_column, text_column)
    return texts.select(document_key(col("id"), col("text")).alias("key"), "text")


def filter_by_keys(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """Return the rows whose ``key`` is (``semi``) or is not (``anti``) in ``keys``, a materialized single-column table.

    The keys are counted first to choose a join strategy, which never affects the result. Up to
    :data:`MAX_BROADCAST_KEYS`, the keys are broadcast. Up to :data:`MAX_BITMAP_KEYS`, a fixed-size bitmap is broadcast
    as a prefilter and only candidate matches are shuffled. Beyond that, all rows are shuffled.
    """
    n_keys = keys.count()
    if n_keys <= MAX_BROADCAST_KEYS:
        key_column = unique_column_name(df, "key")
        return df.join(broadcast(keys.toDF(key_column)), key == column(key_column), how)

    lookup_keys = keys.toDF("key")
    packed = df.select(struct(*map(column, df.columns)).alias("row"), key.alias("key"))
    if n_keys > MAX_BITMAP_KEYS:
        return packed.join(lookup_keys, "key", how).select("row.*")

    flagged = flag_possible_matches(packed, lookup_keys, ["key"], "may_be_listed")
    # Use an outer join because Spark would push a semi or anti join down below the bitmap filter.
    candidates = join_lookup_table(
        flagged.filter("may_be_listed"),
        lookup_keys.distinct().withColumn("is_listed", lit(True)),
        ["key"],
    )
    if how == "semi":
        return candidates.filter("is_listed").select("row.*")
    non_candidates = flagged.filter(~col("may_be_listed")).select("row.*")
    return non_candidates.union(
        candidates.filter(col("is_listed").isNull()).select("row.*")
    )
