"""Detect benchmark contamination in documents, including variants with different numbers, names and units.

Texts are tokenised, ignoring case, punctuation and whitespace, into two representations: *verbatim*, and a *template*
in which each number, name and unit is replaced by a typed placeholder. So "Ann walks 3 km" and "Raj Patel walks
twenty-five miles" share a template. Sliding windows (n-grams) of both are hashed and joined with the benchmark's.

Template windows that match at the same offset form an alignment, which binds the item's slot values to the document's.
A true variant has consistent bindings: Ann always maps to Raj, and distinct names stay distinct. Inconsistent
alignments are discarded. Verbatim windows always count, so one inconsistent value cannot hide a long copied passage.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    count,
    exists,
    expr,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    some,
    struct,
    transform,
    zeroifnull,
)

from footfall.llm.arrays import combine_hashes, positions_in_run, run_ids, run_sums
from footfall.llm.columns import column
from footfall.llm.selection import (
    KEY_TYPE,
    document_key,
    select_key_and_text,
    filter_by_keys,
)
from footfall.llm.tasks import Columns, list_column, map_batches, split_batches
from footfall.llm.text import (
    DIGIT,
    LETTER,
    MARK,
    UPPER,
    SpanHasher,
    TextBatch,
    hash_words,
)
from footfall.sources.workspace import materialize_table, scratch_tables

# Words that count as numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten
eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen
twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"""

# Words that are units when they follow a number: length, speed, mass, volume, time, money and others.
UNITS = """mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre centimetres meter
meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yd yard yards mi mile miles
mph kph knot knots mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
percent degree degrees celsius fahrenheit kelvin volt volts watt watts joule joules newton newtons kb mb gb tb"""

# Common sentence starters, which are not treated as names even when capitalised.
SENTENCE_STARTERS = """a an the this that these those each every all some any no not
i you he she it we they my your his her its our their there here
what which who whom whose when where why how if then and or but so because after before while
in on at of to for from with by as is are was were do does did has have had can could will would should
find calculate compute determine explain suppose assume given let consider solve choose question answer"""

_WORD, _NUMBER, _NAME, _UNIT, _OPENING = range(5)

# Returns a mask of the windows to keep, given their width, their hashes and the length of each one's token sequence.
_WindowFilter = Callable[[int, np.ndarray, np.ndarray], np.ndarray]

# The bitmap filter is capped at 2^27 bits (16 MB), regardless of the benchmark size.
_MAX_FILTER_BITS = 27
_FILTER_BITS_PER_WINDOW = 1024

# ``start`` and ``width`` count a placeholder as one position; ``first`` and ``last`` are the window's token range. The
# core of a name is its last word, since a preceding capitalised word may be unrelated. Other cores are the slot value.
_WINDOW_SCHEMA = f"""key {KEY_TYPE}, n_tokens int, start int, width int, first int, last int, hash bigint,
slots array<bigint>, cores array<bigint>, is_name array<boolean>"""


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination thresholds. A document contains an item when matching windows of ``window`` tokens cover
    ``min_tokens`` of the item's tokens, or ``min_share`` of them if that is fewer.

    Items shorter than a window must match in full. Items with fewer than ``shortest_item`` tokens are too short to
    identify and are ignored.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    shortest_item: int = 5

    def __post_init__(self):
        if not 1 <= self.shortest_item <= self.window or not 0 < self.min_share <= 1:
            raise ValueError(
                "shortest_item must be from 1 to window, and min_share above 0 and at most 1"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, a ``contaminated`` flag and the number of matched items, ``n_items``.

    ``benchmark`` must have the columns ``item_id`` and ``text``. In the result, ``item_id``, ``coverage`` (the fraction
    of item tokens matched) and ``reparameterised`` (whether any slot value differs) describe the item with the highest
    coverage, with ties broken by the smallest id. They are null for clean documents.

    Null and empty documents are clean, and null and empty items match nothing. Texts are never truncated. Duplicate
    rows and rows with a null id each get a result; duplicate items count once. Other columns are ignored. An empty
    benchmark leaves all documents clean, and empty ``documents`` give an empty result.
    """
    keyed_docs = select_key_and_text(documents, id_column, text_column)
    return (
        keyed_docs.select("key")
        .join(_find_contaminated_keys(keyed_docs, benchmark, rule), "key", "left")
        .select(
            col("key.id").alias(id_column),
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "best.item_id",
            "best.coverage",
            "best.reparameterised",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    flagged = _find_contaminated_keys(
        select_key_and_text(documents, id_column, text_column), benchmark, rule
    )
    return filter_by_keys(
        documents,
        document_key(column(id_column), column(text_column)),
        flagged.select("key"),
        "anti",
    )


def _find_contaminated_keys(
    keyed_docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return a materialised table with the ``key``, ``n_items`` and ``best`` item of each contaminated document."""
    spark = keyed_docs.sparkSession
    with scratch_tables(spark) as write_scratch:
        items = select_key_and_text(benchmark, "item_id", "text").distinct()
        item_windows = write_scratch(
            map_batches(items, partial(_item_windows, rule), _WINDOW_SCHEMA)
        )
        n_windows, widths = item_windows.agg(count("*"), collect_set("width")).first()
        bitmap = spark.sparkContext.broadcast(
            _build_bitmap_filter(item_windows, n_windows)
        )
        doc_windows = map_batches(
            keyed_docs, partial(_document_windows, set(widths), bitmap), _WINDOW_SCHEMA
        )
        matches = _find_covered_items(doc_windows, item_windows, rule)
        sort_key = struct(
            -col("coverage"),
            col("item.id").alias("item_id"),
            "coverage",
            "reparameterised",
        )
        flagged = materialize_table(
            matches.groupBy("key").agg(
                count("*").alias("n_items"), F.min(sort_key).alias("best")
            )
        )
    bitmap.unpersist()
    return flagged


def _build_bitmap_filter(item_windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a bitmap of the window hashes. It is only an optimisation to prune non-matching windows before the join."""
    n_bits = 2 ** min(
        _MAX_FILTER_BITS, max(6, (n_windows * _FILTER_BITS_PER_WINDOW).bit_length())
    )
    bits = item_windows.select(pmod("hash", lit(n_bits)).alias("bit"))
    bitmap_words = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return bitmap.view(np.uint64)


def _find_covered_items(
    doc_windows: DataFrame, item_windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the (document ``key``, ``item``) pairs whose consistent alignments meet the coverage threshold."""
    renames = {"start": "found_at", "slots": "found", "cores": "found_cores"}
    doc_windows = doc_windows.select("key", "hash", *renames).withColumnsRenamed(
        renames
    )
    matches = doc_windows.join(item_windows.withColumnRenamed("key", "item"), "hash")
    is_template = size("slots") > 0
    offset = col("found_at") - col("start")
    alignments = matches.groupBy("key", "item", "n_tokens", is_template, offset).agg(
        _array_union_agg(sequence("first", "last")).alias("tokens"),
        _array_union_agg(
            arrays_zip("slots", "cores", "found", "found_cores", "is_name")
        ).alias("bindings"),
    )

    bindings = col("bindings")
    name_bindings = F.filter(bindings, lambda binding: binding["is_name"])
    consistent = alignments.where(
        _has_functional_dependency(bindings, "slots", "found_cores")
        & _has_functional_dependency(name_bindings, "found", "cores")
    )
    slot_changed = exists(
        bindings,
        lambda binding: ~binding["slots"].isin(
            binding["found"], binding["found_cores"]
        ),
    )
    pairs = consistent.groupBy("key", "item", "n_tokens").agg(
        size(_array_union_agg(col("tokens"))).alias("n_covered"),
        some(slot_changed).alias("reparameterised"),
    )
    meets_threshold = col("n_covered") >= least(
        lit(rule.min_tokens), col("n_tokens") * rule.min_share
    )
    return pairs.where(meets_threshold).withColumn(
        "coverage", col("n_covered") / col("n_tokens")
    )


def _array_union_agg(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _has_functional_dependency(
    bindings: Column, determinant: str, dependent: str
) -> Column:
    """Check that each ``determinant`` value in the bindings maps to exactly one ``dependent`` value."""
    pairs = transform(
        bindings, lambda binding: array(binding[determinant], binding[dependent])
    )
    return size(array_distinct(pairs)) == size(array_distinct(bindings[determinant]))


class _Tokens:
    """A tokenised batch. A token is a run of letters, or a number including any periods and commas between digits."""

    def __init__(self, batch: pa.RecordBatch):
        # Normalise the sharp s to "ss" so that it matches its uppercase form, "SS".
        text = TextBatch(pc.replace_substring(batch["text"], "ß", "ss"))
        is_digit = text.has(DIGIT)
        is_separator = (text.codes == ord(".")) | (text.codes == ord(","))
        is_digit |= is_separator & np.roll(is_digit, 1) & np.roll(is_digit, -1)
        char_classes = text.has(LETTER | MARK).view(np.int8) - is_digit.view(np.int8)
        bounds = np.flatnonzero(np.diff(char_classes, prepend=np.int8(0)))
        token_runs = np.flatnonzero(char_classes[bounds])
        spans = text.spans(bounds[token_runs], bounds[token_runs + 1])

        self.keys = batch["key"]
        self.per_text = spans.per_text
        self.rows = run_ids(spans.per_text)
        self.places = positions_in_run(spans.per_text)
        self.values = SpanHasher(text.lower())(spans.starts, spans.ends)

        known_words, known_types = _lexicon()
        word_types = known_types[known_words.get_indexer(self.values)]
        is_number = is_digit[spans.starts] | (word_types == _NUMBER)
        is_unit = (word_types == _UNIT) & np.roll(is_number, 1) & (self.places > 0)
        is_title_case = (text.kinds[spans.starts] == LETTER | UPPER) & (
            text.kinds[spans.starts + 1] == LETTER
        )
        self.types = np.select(
            [is_number, is_unit, is_title_case & (word_types != _OPENING)],
            [_NUMBER, _UNIT, _NAME],
            _WORD,
        )

        # A name or number can span several tokens, e.g. "Jean-Luc", "3 million" and "3/4".
        prev_char = text.codes[spans.starts - 1]
        joins_digits, joins_words = (
            (prev_char == ord(a)) | (prev_char == ord(b)) for a, b in ("/:", " -")
        )
        is_joined = (spans.starts - np.roll(spans.ends, 1) == 1) & np.where(
            is_digit[spans.starts], joins_digits, joins_words
        )
        self.continues = (
            is_joined
            & (self.places > 0)
            & (self.types != _WORD)
            & (self.types == np.roll(self.types, 1))
        )

    def windows(
        self, widths: set[int], window_filter: _WindowFilter
    ) -> Iterator[Columns]:
        """Yield the verbatim and template windows that pass ``window_filter``, with their slot values.

        At least half of a template window must be literal words; otherwise any sequence of numbers would match.
        Template windows without placeholders are skipped because they duplicate the verbatim windows.
        """
        for is_template in (False, True):
            bounds = np.flatnonzero(np.append(~(self.continues & is_template), True))
            first_tokens = bounds[:-1]
            per_text = np.bincount(
                self.rows[first_tokens], minlength=len(self.per_text)
            )
            lengths = np.repeat(per_text, per_text)
            positions = positions_in_run(per_text)
            is_slot = (self.types[first_tokens] != _WORD) & is_template
            symbols = np.where(
                is_slot,
                self.types[first_tokens].astype(np.uint64),
                self.values[first_tokens],
            )
            hashes = np.zeros(len(symbols), np.uint64)
            n_slots = np.zeros(len(symbols), np.int16)
            for width in range(1, max(widths, default=0) + 1):
                hashes = combine_hashes(hashes, np.roll(symbols, 1 - width))
                n_slots += np.roll(is_slot, 1 - width)
                if width in widths:
                    is_valid = (
                        (lengths - positions >= width)
                        & (n_slots >= is_template)
                        & (2 * n_slots <= width)
                    )
                    starts = np.flatnonzero(
                        is_valid & window_filter(width, hashes, lengths)
                    )
                    symbol_indices = (starts[:, None] + np.arange(width)).ravel()
                    slots = symbol_indices[is_slot[symbol_indices]]
                    rows = self.rows[bounds[starts]]
                    yield {
                        "key": self.keys.take(rows),
                        "n_tokens": self.per_text[rows],
                        "start": positions[starts],
                        "width": np.full(len(starts), width),
                        "first": self.places[bounds[starts]],
                        "last": self.places[bounds[starts + width] - 1],
                        "hash": hashes[starts].view(np.int64),
                    } | self._slot_lists(
                        bounds[slots], bounds[slots + 1], n_slots[starts]
                    )

    def _slot_lists(
        self, starts: np.ndarray, ends: np.ndarray, slots_per_window: np.ndarray
    ) -> Columns:
        """Build each window's ``slots``, ``cores`` and ``is_name`` lists from the token ranges of its slots."""
        sizes = ends - starts
        offsets = positions_in_run(sizes)
        values = run_sums(
            self.values[np.repeat(starts, sizes) + offsets]
            * (2 * offsets + 1).astype(np.uint64),
            sizes,
        )
        is_name = self.types[starts] == _NAME
        cores = np.where(is_name, self.values[ends - 1], values)
        flat_columns = {
            "slots": values.view(np.int64),
            "cores": cores.view(np.int64),
            "is_name": is_name,
        }
        return {
            name: list_column(elements, slots_per_window)
            for name, elements in flat_columns.items()
        }


@cache
def _lexicon() -> tuple[pd.Index, np.ndarray]:
    """Return the hashes and token types of the known words. A trailing ``_WORD`` type covers unknown words."""
    hashes_by_type = {
        _NUMBER: hash_words(NUMBER_WORDS),
        _UNIT: hash_words(UNITS),
        _OPENING: hash_words(SENTENCE_STARTERS),
    }
    types = [
        token_type for token_type, hashes in hashes_by_type.items() for _ in hashes
    ]
    return pd.Index(np.concatenate(list(hashes_by_type.values()))), np.array(
        [*types, _WORD], np.int8
    )


def _item_windows(
    rule: ContaminationRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    widths = set(range(rule.shortest_item, rule.window + 1))
    for tokens in map(_Tokens, split_batches(batches)):
        yield from tokens.windows(
            widths, lambda width, _, lengths: np.minimum(lengths, rule.window) == width
        )


def _document_windows(
    widths: set[int], bitmap: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    bitmap_words = bitmap.value

    def may_match(_width: int, hashes: np.ndarray, _lengths: np.ndarray) -> np.ndarray:
        return (
            bitmap_words.take(((hashes >> 6) & (len(bitmap_words) - 1)).view(np.int64))
            >> (hashes & 63)
            & 1
            == 1
        )

    for tokens in map(_Tokens, split_batches(batches)):
        yield from tokens.windows(widths, may_match)
