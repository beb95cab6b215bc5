"""Skew-tolerant joins that broadcast only data of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

MAX_BROADCAST_REQUESTS = 100_000

# Size of the key bitmap, stored as at most 2^20 rows of 64-bit words.
_BITMAP_BITS = 2**26


def get_num_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, before Spark coalesces any."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by the keys with a fixed partition count, since size-based coalescing hurts compute-heavy stages."""
    return df.repartition(get_num_shuffle_partitions(df), *keys)


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join raw rows, whose keys may be badly skewed, to a table aggregated on keys of the same names and types.

    Spark broadcasts the lookup table if its measured size is small. Otherwise adaptive execution splits a hot key over
    many tasks, but only if both sides come directly from a shuffle. A plain join would reuse the aggregate's
    partitioning and disable that. Adding a hash of the keys as a join key matches the same rows and prevents the reuse.
    """
    df, lookup = (side.withColumn("_key_hash", F.hash(*on)) for side in (df, lookup))
    return df.join(lookup, [*on, "_key_hash"], how).drop("_key_hash")


def flag_possible_matches(
    df: DataFrame, keys: DataFrame, on: Sequence[str], output_col: str
) -> DataFrame:
    """Add a flag that is true for every row whose key is in ``keys``, including null keys, and false for most others.

    The keys are broadcast as a fixed-size bitmap (a single-hash Bloom filter). Unflagged rows can skip an exact join.
    """
    bit = pmod(xxhash64(*on), lit(_BITMAP_BITS))
    word = shiftright(bit, 6)
    mask = call_function("shiftleft", lit(1).cast("bigint"), (bit % 64).cast("int"))
    bitmap = keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    joined = df.withColumn("_word", word).join(broadcast(bitmap), "_word", "left")
    return joined.select(
        *df.columns, (zeroifnull("_bits").bitwiseAND(mask) != 0).alias(output_col)
    )


def fan_out_to_requests(
    df: DataFrame,
    requests: DataFrame,
    spread_by: str,
    on: Sequence[str] = (),
    n_requests: int | None = None,
) -> DataFrame:
    """Join rows to requests ``on`` a low-cardinality key, or cross join them if no key is given.

    Requests are broadcast if their count is known and small. Otherwise the join is salted to avoid running in only a
    few tasks: rows are hashed into buckets by ``spread_by`` and each request is replicated to every bucket.
    """
    if n_requests is not None and n_requests <= MAX_BROADCAST_REQUESTS:
        n_buckets, strategy = 1, "broadcast"
    else:
        # Spark's size estimates ignore explode, so without the hint it could broadcast far more than estimated.
        n_buckets = get_num_shuffle_partitions(df)
        strategy = "merge"
    salted = df.withColumn("_bucket", pmod(F.hash(spread_by), lit(n_buckets)))
    replicated = requests.withColumn(
        "_bucket", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    return salted.join(replicated.hint(strategy), ["_bucket", *on]).drop("_bucket")
