"""Exact Jaccard similarity self-join of documents on word shingles, using a size-aware heavy-light join.

The join relies on prefix filtering. Under a global shingle order, two sets that meet the threshold have their first
``k`` common shingles within each set's first ``slack + k``, where ``slack`` is the most shingles that may go unmatched.
Candidate generation is then an overlap join on those prefixes, following Deng, Tao and Li, "Overlap Set Similarity
Joins with Theoretical Guarantees" (2018):

1. Deduplicate identical sets, and prune sets whose hash-ordered prefix has too many shingles found in no other prefix.
2. Sort each remaining set's shingles by ascending frequency, which keeps boilerplate out of the prefixes.
3. *Light* sets (short prefixes) enumerate their size-2 subsets and join on them. *Heavy* sets scan the posting lists
   of their prefix and count matches. The boundary is the prefix length with the lowest estimated cost.
4. Verify candidates on their full sets, and merge linked sets into connected components.

Document pairs are never materialized as rows. Similar sets are grouped into blocks of bounded size, step 3 finds block
pairs, and step 4 returns only link counts and a spanning forest per pair. In a large cluster of near duplicates, the
sets close to one centre are all linked by the triangle inequality and skip pairwise comparison. The rest of the cluster
is verified with many small matrix products, distributed across tasks. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.llm.arrays import positions_in_run, run_ids, run_starts, window_hashes
from footfall.llm.columns import column, unique_column_name
from footfall.llm.components import connected_components, local_connected_components
from footfall.llm.selection import (
    KEY_TYPE,
    document_key,
    select_key_and_text,
    filter_by_keys,
)
from footfall.llm.tasks import Columns, list_column, map_batches, split_batches
from footfall.llm.text import SpanHasher, TextBatch
from footfall.operators.joins import join_lookup_table
from footfall.sources.workspace import Store, materialize_table, scratch_tables

# Upper bounds on the average size of a block or clique partition. Each pair is compared in a single task.
BLOCK_SETS = 512
BLOCK_SHINGLES = 2**17

_SUBSET_SIZE = 2
_SCREENED_ONE_IN = 10
_LARGEST_LIGHT_PREFIX = 256
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Similarity:
    """Documents are linked if their ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words is a single shingle.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of each size needs to meet the threshold."""
        numerator, denominator = self.ratio
        return -(-sizes * numerator // denominator)


def jaccard_components(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    boundary: int | None = None,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` is the number of other rows
    directly linked to it. ``boundary`` is the maximum prefix length of a light set. It defaults to a cost-based choice
    and never affects the result.

    Null or blank texts have no shingles and no links. Texts are never truncated. Duplicate rows and rows that share an
    id count as separate documents. ``component_id`` is null only if every id in the component is null. Other columns
    are ignored, and empty input produces an empty result.
    """
    with scratch_tables(documents.sparkSession) as store:
        components = _assign_components(
            select_key_and_text(documents, id_column, text_column),
            similarity,
            boundary,
            store,
        )
        result = components.select(
            col("key.id").alias(id_column), "n_shingles", "component_id", "n_links"
        )
        return materialize_table(result)


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`jaccard_components`, preserving all columns.

    Exact duplicate rows are reduced to one. Rows with no words never count as duplicates and are all kept.
    """
    with scratch_tables(documents.sparkSession) as store:
        components = _assign_components(
            select_key_and_text(documents, id_column, text_column),
            similarity,
            None,
            store,
        )
        linked = components.filter(col("n_links") > 0).groupBy(
            "key", (col("key") == col("first")).alias("stays")
        )
        duplicate_keys = materialize_table(
            linked.count().filter(~col("stays") | (col("count") > 1))
        )
    key = document_key(column(id_column), column(text_column))
    deduplicated = filter_by_keys(documents, key, duplicate_keys.select("key"), "anti")
    keys_to_restore = duplicate_keys.filter("stays").select("key")
    if keys_to_restore.isEmpty():
        return deduplicated
    row_col = unique_column_name(documents, "row")
    by_key = filter_by_keys(documents, key, keys_to_restore, "semi").groupBy(key)
    return deduplicated.union(
        by_key.agg(
            first(struct(*map(column, documents.columns))).alias(row_col)
        ).select(f"{row_col}.*")
    )


def _assign_components(
    keyed_texts: DataFrame, similarity: Similarity, boundary: int | None, store: Store
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links``, ``component_id`` and component min key (``first``)."""
    schema = f"key {KEY_TYPE}, n_shingles bigint, slack int, digest binary, prefix array<bigint>"
    signatures = map_batches(
        keyed_texts, partial(_compute_signatures, similarity), schema
    )
    signatures = store(signatures.withColumn("row", monotonically_increasing_id()))
    sets = store(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest", "slack")
        .agg(
            F.min("row").alias("set"),
            _min_key("key").alias("key"),
            count("*").alias("copies"),
        )
    )

    candidates = store(_filter_candidates(sets, signatures))
    candidate_texts = filter_by_keys(
        keyed_texts, col("key"), candidates.select("key"), "semi"
    ).select("text")
    shingled = map_batches(
        candidate_texts,
        partial(_shingle_batches, similarity),
        "digest binary, shingles array<bigint>",
    )
    members = store(
        shingled.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .drop("digest", "key")
    )

    blocked_sets = store(
        _assign_blocks(store(_build_frequency_prefixes(members)), members, similarity)
    )
    block_pairs = store(
        _heavy_light_join(
            blocked_sets,
            (
                _choose_heavy_light_boundary(blocked_sets)
                if boundary is None
                else boundary
            ),
        )
    )
    block_members = members.join(blocked_sets.select("set", "block", "part"), "set")
    links = store(
        _compare(block_pairs, block_members, similarity, store).union(
            _clique_links(blocked_sets)
        )
    )

    roots = connected_components(links.select("set", "joins"), store).withColumnRenamed(
        "node", "set"
    )
    link_counts = (
        links.groupBy("set").agg(F.sum("n_links").alias("n_links")).join(roots, "set")
    )
    components = store(
        sets.join(link_counts, "set", "left").filter(
            (col("copies") > 1) | col("root").isNotNull()
        )
    )
    components = components.withColumn("root", coalesce("root", "set"))
    components = join_lookup_table(
        components,
        components.groupBy("root").agg(_min_key("key").alias("first")),
        ["root"],
    )
    components = components.select(
        "digest", "first", (zeroifnull("n_links") + col("copies") - 1).alias("n_links")
    )
    return join_lookup_table(signatures, components, ["digest"]).select(
        "key",
        "n_shingles",
        "first",
        coalesce("first.id", "key.id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def _min_key(key: str) -> Column:
    """Return an aggregate expression for the smallest key, ordering null ids last."""
    return F.min(struct(col(f"{key}.id").isNull(), col(key).alias("key")))["key"]


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    batch = TextBatch(texts)
    words = batch.words()
    word_hashes = SpanHasher(batch.lower_ascii())(words.starts, words.ends)
    widths = np.minimum(words.per_text, width)
    counts = np.where(widths > 0, words.per_text - widths + 1, 0)
    starts = np.repeat(run_starts(words.per_text), counts) + positions_in_run(counts)
    hashes = window_hashes(word_hashes, starts, np.repeat(widths, counts)).view(
        np.int64
    )
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    return [
        np.concatenate([part[:1], part[1:][part[1:] != part[:-1]]])
        for part in sorted_hashes
    ]


def _digests(sets: list[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]


def _compute_signatures(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each set's size, digest, hash-ordered prefix and ``slack`` (the most shingles that may go unmatched)."""
    for batch in split_batches(batches):
        sets = _shingle_sets(batch["text"], similarity.width)
        sizes = np.array([len(shingles) for shingles in sets])
        slack = sizes - similarity.least_overlap(sizes)
        # The filter requires one shared prefix shingle per ten in a set, so size prefixes for the largest possible match.
        numerator, denominator = similarity.ratio
        lengths = np.minimum(
            sizes, slack + sizes * denominator // numerator // _SCREENED_ONE_IN + 1
        )
        prefixes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, lengths)]
        )
        yield {
            "key": batch["key"],
            "n_shingles": sizes,
            "slack": slack,
            "digest": _digests(sets),
            "prefix": list_column(prefixes, lengths),
        }


def _shingle_batches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        sets = _shingle_sets(batch["text"], similarity.width)
        sizes = np.array([len(shingles) for shingles in sets])
        yield {
            "digest": _digests(sets),
            "shingles": list_column(np.concatenate(sets), sizes),
        }


def _filter_candidates(sets: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return the candidate sets: those with enough prefix shingles that also occur in another prefix.

    This avoids shuffling the full shingle lists of most sets in a corpus and has no false negatives.
    """
    postings = signatures.select("row", explode("prefix").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.min("row").alias("set"), count("*").alias("n_holders")
    )
    singleton_counts = (
        frequencies.filter(col("n_holders") == 1)
        .groupBy("set")
        .agg(count("*").alias("n_lonely"))
    )
    min_overlap = least(
        floor(col("n_shingles") / _SCREENED_ONE_IN) + 1,
        col("n_shingles") - col("slack"),
    )
    singleton_limits = signatures.select(
        col("row").alias("set"), (size("prefix") - min_overlap).alias("allowance")
    )
    pruned_sets = singleton_counts.join(singleton_limits, "set").filter(
        col("n_lonely") > col("allowance")
    )
    return sets.join(pruned_sets, "set", "anti")


def _build_frequency_prefixes(members: DataFrame) -> DataFrame:
    """Return each remaining candidate's ``prefix``, total posting list length (``list_lengths``) and ``family``.

    Shingles unique to a set sort first. They count towards the prefix length but need not be stored. ``family`` is the
    mode of the smallest set id per shared shingle, so near duplicates tend to have the same family.
    """
    postings = members.select("set", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        count("*").alias("length"), F.min("set").alias("first_holder")
    )
    shared_postings = join_lookup_table(
        postings, frequencies.filter(col("length") > 1), ["shingle"], "inner"
    )
    sorted_sets = shared_postings.groupBy("set").agg(
        sort_array(collect_list(struct("length", "shingle"))).alias("shared"),
        mode("first_holder", deterministic=True).alias("family"),
    )
    sorted_sets = sorted_sets.join(
        members.select("set", "slack", "copies", size("shingles").alias("size")), "set"
    )
    remaining_slack = col("slack") - (col("size") - size("shared"))
    prefixes = sorted_sets.filter(remaining_slack >= 0).withColumn(
        "shared", F.slice("shared", 1, remaining_slack + _SUBSET_SIZE)
    )
    return prefixes.select(
        "set",
        "size",
        "copies",
        "family",
        col("shared.shingle").alias("prefix"),
        aggregate(
            "shared.length", lit(0.0), lambda total, length: total + length
        ).alias("list_lengths"),
        (col("size") - col("slack") < _SUBSET_SIZE).alias("one_suffices"),
    )


def _assign_blocks(
    prefixes: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Hash-partition each family to fit the block size limits. Each ``part`` is its own ``block``, except in a clique.

    Jaccard distance is a metric, so all sets within half the maximum distance of a family's centre set are linked to
    each other. In a family with multiple partitions, these sets are flagged ``in_clique`` and share one block.
    """
    load_factor = greatest(count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)
    families = prefixes.groupBy("family").agg(ceil(load_factor).alias("n_parts"))
    centres = members.select(
        col("set").alias("family"), col("shingles").alias("centre")
    )
    centres = centres.join(families.filter(col("n_parts") > 1), "family", "semi")
    with_centres = join_lookup_table(
        members.join(prefixes.select("set", "family"), "set"),
        centres,
        ["family"],
        "inner",
    )

    numerator, denominator = similarity.ratio
    overlap = size(array_intersect("shingles", "centre")).cast("bigint")
    union_size = size("shingles") + size("centre") - overlap
    in_clique = 2 * denominator * overlap >= (denominator + numerator) * union_size
    clique_flags = with_centres.select("set", in_clique.alias("in_clique"))
    blocked_sets = (
        join_lookup_table(prefixes, families, ["family"])
        .join(clique_flags, "set", "left")
        .fillna({"in_clique": False})
    )
    blocked_sets = blocked_sets.withColumn(
        "part", pmod(xxhash64("set"), col("n_parts"))
    )
    return blocked_sets.withColumn(
        "block", xxhash64("family", when(col("in_clique"), -1).otherwise(col("part")))
    )


def _clique_links(blocked_sets: DataFrame) -> DataFrame:
    """Return the links within each clique, in the same column order as :func:`_compare`."""
    clique_members = blocked_sets.filter("in_clique")
    cliques = clique_members.groupBy("block").agg(
        F.min("set").alias("joins"), F.sum("copies").alias("n_rows")
    )
    return join_lookup_table(clique_members, cliques, ["block"]).select(
        "set", "joins", col("n_rows") - col("copies")
    )


def _choose_heavy_light_boundary(blocked_sets: DataFrame) -> int:
    """Return the prefix length cutoff that minimizes the estimated cost of subset enumeration plus posting list scans."""
    short_prefixes = blocked_sets.withColumn("length", size("prefix")).filter(
        col("length") <= _LARGEST_LIGHT_PREFIX
    )
    stats = short_prefixes.groupBy("block", "length").agg(
        count("*").alias("n_sets"), F.sum("list_lengths").alias("entries")
    )
    n_subsets = col("n_sets") * col("length") * (col("length") - 1) / 2
    # Posting lists store blocks and are scanned once per block. Each of these divides the cost by about the block size.
    n_scanned = col("entries") / F.sum("n_sets").over(Window.partitionBy("block")) ** 2
    cost_by_length = sorted(
        stats.withColumn("extra", n_subsets - n_scanned)
        .groupBy("length")
        .sum("extra")
        .collect()
    )
    cumulative_costs = accumulate((cost for _, cost in cost_by_length), initial=0.0)
    return min(zip(cumulative_costs, [0, *(length for length, _ in cost_by_length)]))[1]


def _heavy_light_join(blocked_sets: DataFrame, boundary: int) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) with enough prefix overlap, excluding clique self-pairs."""
    is_light = size("prefix") <= boundary
    postings = blocked_sets.select(
        "block",
        "prefix",
        "one_suffices",
        is_light.alias("is_light"),
        posexplode("prefix").alias("place", "shingle"),
    )

    later_shingle = explode(F.slice("prefix", col("place") + 2, size("prefix")))
    shingle_pairs = postings.filter("is_light").select(
        "block", "shingle", later_shingle.alias("later")
    )
    # Sets small enough to be linked by a single shared shingle also join on their size-1 subsets.
    subsets = shingle_pairs.select(
        "block", xxhash64("shingle", "later").alias("subset")
    ).union(postings.filter("one_suffices").select("block", "shingle"))
    subsets = subsets.groupBy("subset", "block").agg(count("*").alias("n_sets"))
    light_pairs = _join_blocks_on_key(
        subsets, subsets, "subset", col("left") <= col("right")
    )

    by_block = postings.groupBy("shingle", "block")
    index = by_block.agg(
        count("*").alias("n_sets"), every("is_light").alias("is_light")
    )
    match_counts = (
        _join_blocks_on_key(index.filter(~col("is_light")), index, "shingle", lit(True))
        .groupBy("left", "right")
        .count()
    )
    ordered_pair = least("left", "right"), greatest("left", "right")
    heavy_pairs = match_counts.filter(col("count") >= _SUBSET_SIZE).select(
        *ordered_pair
    )
    cliques = blocked_sets.filter("in_clique").select("block").distinct()
    return (
        light_pairs.union(heavy_pairs)
        .distinct()
        .subtract(cliques.select("block", "block"))
    )


def _join_blocks_on_key(
    probes: DataFrame, index: DataFrame, join_key: str, condition: Column
) -> DataFrame:
    """Return one (``left``, ``right``) block pair per shared key. A self-pair requires two sets with that key."""
    probes = probes.select(join_key, col("block").alias("left"), "n_sets")
    joined = probes.join(index.select(join_key, col("block").alias("right")), join_key)
    return joined.filter(
        condition & ((col("left") != col("right")) | (col("n_sets") > 1))
    ).select("left", "right")


def _compare(
    block_pairs: DataFrame, members: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Verify each block pair, returning each linked set's count of linked rows and local component root (``joins``)."""
    parts = members.groupBy("block", "part").agg(
        collect_list(struct("set", "copies", "shingles")).alias("members")
    )
    blocks = store(parts.drop("part"))
    tiles = block_pairs
    for side in ("left", "right"):
        tiles = tiles.join(blocks.toDF(side, f"{side}_members"), side)
    return map_batches(
        tiles,
        partial(_compare_tiles, similarity),
        "set bigint, joins bigint, n_links bigint",
    )


def _compare_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        tiles = zip(batch["left_members"], batch["right_members"])
        results = [
            _compare_blocks(left.values, right.values, similarity)
            for left, right in tiles
        ]
        yield dict(zip(("set", "joins", "n_links"), map(np.concatenate, zip(*results))))


def _compare_blocks(
    left: pa.StructArray, right: pa.StructArray, similarity: Similarity
) -> tuple[np.ndarray, ...]:
    left_ids, left_copies, left_sizes, left_shingles = _unpack_members(left)
    right_ids, right_copies, right_sizes, right_shingles = _unpack_members(right)
    overlaps = _intersection_sizes(
        left_shingles, left_sizes, right_shingles, right_sizes
    )
    numerator, denominator = similarity.ratio
    adjacency = (
        overlaps * denominator
        >= (left_sizes[:, None] + right_sizes - overlaps) * numerator
    )
    is_self_pair = left_ids[0] == right_ids[0]
    if is_self_pair:
        np.fill_diagonal(adjacency, False)
        set_ids = left_ids
        n_links = adjacency @ right_copies
        right_offset = 0
    else:
        set_ids = np.concatenate([left_ids, right_ids])
        right_offset = len(left_ids)
        n_links = np.concatenate([adjacency @ right_copies, left_copies @ adjacency])

    sorted_ids, ranks = np.unique(set_ids, return_inverse=True)
    rows, columns = np.nonzero(adjacency)
    roots = sorted_ids[
        local_connected_components(
            len(set_ids), ranks[rows], ranks[columns + right_offset]
        )
    ][ranks]
    return set_ids[n_links > 0], roots[n_links > 0], n_links[n_links > 0]


def _unpack_members(members: pa.StructArray) -> tuple[np.ndarray, ...]:
    set_ids, copies, shingles = members.flatten()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    return set_ids.to_numpy(), copies.to_numpy(), sizes, shingles.flatten().to_numpy()


def _intersection_sizes(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every left and right set pair as a product of incidence matrices."""
    n_left = len(left_sizes)
    n_sets = len(left_sizes) + len(right_sizes)
    shingles = np.concatenate([left, right])
    order = np.argsort(shingles, kind="stable")
    set_indices = run_ids(np.concatenate([left_sizes, right_sizes]))[order]
    is_first = np.concatenate([[True], shingles[order[1:]] != shingles[order[:-1]]])
    # The sort is stable, so a shingle is on both sides if it occurs first in a left set and last in a right set.
    on_both_sides = (set_indices[is_first] < n_left) & (
        set_indices[np.roll(is_first, -1)] >= n_left
    )
    is_shared = on_both_sides[np.cumsum(is_first) - 1]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    overlaps = np.zeros((n_left, n_sets - n_left), np.int64)
    n_columns = int(on_both_sides.sum())
    chunk_size = max(1, _MATRIX_CELLS // n_sets)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
    return overlaps
