"""Exact top-k search by inner product, on a bit-sliced index (O'Neil and Quass 1997; Rinfret, O'Neil and O'Neil 2001).

Vectors are quantised to integers and indexed in blocks. Each block stores one row bitmap per dimension and bit
position. Bitmap arithmetic computes a query's scores for all rows of a block, also as bit slices. Scanning these from
the most significant bit down separates the rows guaranteed to be in the top k from those tied at the cutoff, where ties
are broken by smallest id. The per-block results are then merged.

An equi-join pairs every query block with every index block, so neither side is broadcast or collected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from footfall.llm.arrays import positions_in_run, run_ids
from footfall.llm.columns import column
from footfall.llm.tasks import Columns, map_batches
from footfall.sources.workspace import materialize_table

SCALE = 1024
BLOCK_ROWS = 8_192
BLOCK_QUERIES = 256

# Working set size in 64-bit index words, summed over all queries in a chunk.
_WORKING_WORDS = 2**20


def build_index(
    vectors: DataFrame,
    scale: int = SCALE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build a bit-sliced index with one row per block, which can be persisted and reused across searches.

    Each component ``x`` is quantised to ``floor(scale * x)``. Rows with a null id, a null vector, or a null or
    non-finite component are dropped. Shorter vectors are zero-padded. A component that overflows 62 bits raises an
    error. Duplicate rows are kept, and other columns are ignored.
    """
    schema = "ids array<bigint>, lows array<bigint>, n_slices int, slices binary"
    return map_batches(
        _quantise_vectors(vectors, scale, id_column, vector_column),
        _build_index_blocks,
        schema,
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = SCALE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return each query's top ``k`` rows by integer inner product: ``query_id``, 1-based ``rank``, id and ``score``.

    Ties are broken by smallest id. With ``skip_own_id``, rows with the query's id are excluded. Queries are quantised
    as in :func:`build_index` and deduplicated by id, keeping the smallest vector. If there are fewer than ``k``
    candidates, all are returned. An empty index or query set gives an empty result. A top-k score that overflows
    64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    unique_queries = (
        _quantise_vectors(queries, scale, id_column, vector_column)
        .groupBy("id")
        .agg(F.min("values").alias("values"))
    )
    unique_queries = materialize_table(unique_queries)
    n_blocks = max(1, -(-unique_queries.count() // BLOCK_QUERIES))
    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_index_buckets = -(-4 * n_partitions // n_blocks)

    query_blocks = unique_queries.groupBy(
        pmod(F.hash("id"), lit(n_blocks)).alias("block")
    )
    query_blocks = query_blocks.agg(
        collect_list(struct("id", "values")).alias("queries")
    )
    join_sides = (
        index.withColumns(
            {
                "lane": pmod(F.hash("ids"), lit(n_index_buckets)),
                "block": _explode_range(n_blocks),
            }
        ),
        query_blocks.withColumn("lane", _explode_range(n_index_buckets)),
    )
    # Tiles (index/query block pairs) are small but compute-heavy, so fix the partition count regardless of data size.
    index_side, query_side = (
        side.repartition(n_partitions, "lane", "block") for side in join_sides
    )
    tiles = index_side.join(query_side.hint("merge"), ["lane", "block"])

    local_top_k = map_batches(
        tiles,
        partial(_search_tiles, k, skip_own_id),
        "query_id bigint, id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = local_top_k.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _quantise_vectors(
    vectors: DataFrame, scale: int, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    overflow_error = raise_error(
        format_string("vector %d is too large to quantise; use a smaller scale", "id")
    )
    values = transform(
        "vector",
        lambda x: when(F.abs(x * scale) < 2.0**62, floor(x * scale)).otherwise(
            overflow_error
        ),
    )
    return df.filter(col("id").isNotNull() & is_finite).select(
        "id", values.alias("values")
    )


def _to_padded_matrix(vectors: pa.ListArray, n_dimensions: int = 1) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to at least ``n_dimensions`` columns."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=n_dimensions)), np.int64)
    matrix[run_ids(lengths), positions_in_run(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into bitmaps of 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    ).view(np.uint64)


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _build_index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Build index blocks with rows sorted by id, bit-slicing each value's offset from its dimension's minimum."""
    for batch in batches:
        n_blocks = -(-len(batch) // BLOCK_ROWS)
        for row_indices in np.array_split(np.argsort(batch["id"].to_numpy()), n_blocks):
            values = _to_padded_matrix(batch["values"].take(row_indices))
            mins = values.min(axis=0)
            deltas = (values - mins).T
            n_slices = max(1, int(deltas.max()).bit_length())
            slices = np.stack(
                [_pack_bits(deltas >> bit & 1 == 1) for bit in range(n_slices)]
            )
            ids = batch["id"].to_numpy()[row_indices]
            yield {
                "ids": [ids],
                "lows": [mins],
                "n_slices": [n_slices],
                "slices": [slices.tobytes()],
            }


def _search_tiles(
    k: int, skip_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for tile in batch.to_struct_array():
            ids = tile["ids"].values.to_numpy()
            mins = tile["lows"].values.to_numpy()
            n_slices = tile["n_slices"].as_py()
            slices = np.frombuffer(tile["slices"].as_py(), np.uint64).reshape(
                n_slices, len(mins), -1
            )
            chunk_size = max(1, _WORKING_WORDS // slices.size)
            for start in range(0, len(tile["queries"]), chunk_size):
                query_ids, vectors = (
                    tile["queries"].values[start : start + chunk_size].flatten()
                )
                query_ids = query_ids.to_numpy()
                weights = _to_padded_matrix(vectors, len(mins))[:, : len(mins)]
                sums = _weighted_sums(slices, weights)
                query_idx, row_idx = _top_k_rows(
                    sums, _pack_bits((ids != query_ids[:, None]) | (not skip_own_id)), k
                )

                # The sums can overflow 64 bits even when the scores do not, so decode them as Python integers.
                bits = (
                    sums[:, query_idx, row_idx >> 6] >> (row_idx & 63).astype(np.uint64)
                    & 1
                ).astype(object)
                exact_weights = weights.astype(object)
                offsets = exact_weights @ mins.astype(object) + np.minimum(
                    exact_weights, 0
                ).sum(axis=1) * (2**n_slices - 1)
                scores = (
                    sum(bit << bit_pos for bit_pos, bit in enumerate(bits))
                    + offsets[query_idx]
                ).astype(np.int64)
                yield {
                    "query_id": query_ids[query_idx],
                    "id": ids[row_idx],
                    "score": scores,
                }


def _weighted_sums(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute bit-sliced scores up to a per-query constant, shaped (slice, query, word), least significant bit first.

    Negative weights use the bitwise complement of their dimension to avoid subtraction. Weights are applied by
    shift-and-add from the most significant bit: double the running sum, then add every dimension whose weight has that
    bit set.
    """
    n_dimensions = slices.shape[1]
    operands = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    operand_idx = np.arange(n_dimensions) + n_dimensions * (weights < 0)
    zero_idx = 2 * n_dimensions
    magnitudes = np.abs(weights)
    zero_slice = np.zeros((1, len(weights), slices.shape[2]), np.uint64)
    sums = zero_slice
    for bit in reversed(range(int(magnitudes.max()).bit_length())):
        has_bit = magnitudes >> bit & 1 == 1
        selected_idx = np.sort(np.where(has_bit, operand_idx, zero_idx))[
            :, : max(1, has_bit.sum(axis=1).max())
        ]
        sums = _add_bit_sliced(
            np.concatenate([zero_slice, sums]),
            _sum_bit_sliced(operands.take(selected_idx.T, axis=1)),
        )
    return sums


def _sum_bit_sliced(operands: np.ndarray) -> np.ndarray:
    """Sum bit-sliced integers along axis 1 by pairwise reduction."""
    while operands.shape[1] > 1:
        if operands.shape[1] % 2:
            operands = np.concatenate(
                [operands, np.zeros_like(operands[:, :1])], axis=1
            )
        operands = _add_bit_sliced(*np.split(operands, 2, axis=1))
    return operands[:, 0]


def _add_bit_sliced(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Add bit-sliced integers with a vectorised ripple-carry adder, dropping the carry-out slice if it is all zero."""
    longer, shorter = (first, second) if len(first) >= len(second) else (second, first)
    result = np.empty((len(longer) + 1, *longer.shape[1:]), np.uint64)
    carry = np.zeros_like(longer[0])
    for bit_pos, bits in enumerate(longer):
        other_bits = shorter[bit_pos] if bit_pos < len(shorter) else np.uint64(0)
        partial_sum = bits ^ other_bits
        np.bitwise_xor(partial_sum, carry, out=result[bit_pos])
        carry = bits & other_bits | partial_sum & carry
    result[-1] = carry
    return result if carry.any() else result[:-1]


def _top_k_rows(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's ``k`` largest sums, breaking ties by lowest row index."""
    confirmed = np.zeros_like(candidates)
    tied = candidates
    for bits in sums[::-1]:
        tentative = confirmed | tied & bits
        exceeds_k = _popcount(tentative) > k
        confirmed = np.where(exceeds_k, confirmed, tentative)
        tied = tied & np.where(exceeds_k, bits, ~bits)
    at_cutoff = _unpack_bits(tied)
    return np.nonzero(
        _unpack_bits(confirmed)
        | at_cutoff & (np.cumsum(at_cutoff, axis=1) <= k - _popcount(confirmed))
    )


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64, keepdims=True)
