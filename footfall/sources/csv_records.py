"""Parse the lines of input CSV files into typed rows, consistently at any scale, for both batch and streaming.

Files are read as text lines, so Spark may split them anywhere. Lines end with LF or CRLF, and empty lines are skipped.
Fields follow RFC 4180; a quote inside an unquoted field is literal text, and missing trailing fields are null.
No other data line is dropped: a malformed record produces a row with its ``problem`` and ``raw_record``.
"""

import csv
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    first,
    format_string,
    get,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    replace,
    sequence,
    size,
    some,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from footfall.functions.columns import prevent_pushdown
from footfall.sources.schemas import EXPORT_HEADERS, try_cast_string, match_columns
from footfall.sources.workspace import materialize_table

LINE_COLUMNS = ["file", "block", "line"]

# A quote that is not closed within this many lines is treated as unmatched, not as the start of a multiline value.
MAX_LINES_PER_RECORD = 1_000
MAX_HEADERS = 100
_MAX_LISTED_FILES = 10_000

_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!")[^,\n]*+)'
_OPENS_QUOTE = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_CLOSES_QUOTE = rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z'
_KEEPS_QUOTE_OPEN = rf'\A{_QUOTED_TEXT}(?:",(?:{_FIELD},)*+"{_QUOTED_TEXT})?\z'


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Return each ``line`` of a text source with its source ``file`` and ``block`` offset."""
    return text.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF(*LINE_COLUMNS)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into the schema's columns, setting ``problem`` and ``raw_record`` for malformed records.

    The problem is ``bad_record`` for invalid quoting or too many fields, and ``bad_value`` for a value that cannot be
    cast to its column's type. A first pass finds each file's header and raises if a column is missing. Files with the
    most common header and one record per line are then parsed directly. The lines of all other files are numbered
    and assembled into records first.
    """
    file_info = _inspect_files(_with_line_position(lines), schema).persist()
    try:
        headers = file_info.groupBy("header").agg(
            count("*").alias("n_files"), F.min("file").alias("file")
        )
        headers = (
            headers.orderBy(desc("n_files"), "header").limit(MAX_HEADERS + 1).collect()
        )
        if len(headers) > MAX_HEADERS:
            raise ValueError(
                f"the files have more than {MAX_HEADERS} different headers"
            )
        common_header = headers[0].header if headers else ",".join(schema.names)
        layouts = {
            row.header: _get_column_positions(row.header, schema, row.file)
            for row in headers
        }
        irregular_files = file_info.filter(
            ~col("is_plain") | (col("header") != common_header)
        ).select("file")
        irregular_files = [
            file for (file,) in irregular_files.limit(_MAX_LISTED_FILES + 1).collect()
        ]
    finally:
        file_info.unpersist()

    is_irregular = (
        col("file").isin(irregular_files)
        if len(irregular_files) <= _MAX_LISTED_FILES
        else lit(True)
    )
    regular_lines = lines.filter(~is_irregular).select(
        _strip_carriage_return("line").alias("record")
    )
    records = regular_lines.filter(col("record") != common_header).withColumn(
        "header", lit(common_header)
    )
    if irregular_files:
        records = records.unionByName(
            _assemble_records(
                materialize_table(_with_line_position(lines.filter(is_irregular)))
            )
        )
    return _split_fields(
        records.filter(col("record") != ""),
        layouts or {common_header: _get_column_positions(common_header, schema, "")},
        schema,
    )


def require_valid_records(parsed: DataFrame, source: str) -> DataFrame:
    """Return the schema's columns from :func:`parse_lines` output. Evaluation fails on the first malformed record."""
    error_message = format_string(
        "%s in %s: %.200s", "problem", lit(source), "raw_record"
    )
    validated = parsed.filter(
        when(col("problem").isNull(), True).otherwise(raise_error(error_message))
    )
    return validated.drop("problem", "raw_record")


def _with_line_position(lines: DataFrame) -> DataFrame:
    """Add a ``place`` column that increments by one per line within a block."""
    return lines.withColumn("place", monotonically_increasing_id())


def _inspect_files(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return each ``file``'s ``header`` and ``is_plain`` flag: no line leaves a quote open or repeats the header."""
    # Only a line containing a column name can be a valid header. All other lines share one group per file.
    names = [
        *schema.names,
        *(EXPORT_HEADERS[name] for name in schema.names if name in EXPORT_HEADERS),
    ]
    has_column_name = reduce(or_, (col("line").contains(name) for name in names))
    groups = lines.filter(_strip_carriage_return("line") != "").groupBy(
        "file", when(has_column_name, _strip_carriage_return("line")).alias("text")
    )
    group_stats = groups.agg(
        F.min(when(col("block") == 0, col("place"))).alias("first_place"),
        count("*").alias("n_lines"),
        some(_matches_quote_pattern(_OPENS_QUOTE)).alias("opens_quote"),
    )
    is_plain = (min_by("n_lines", "first_place") == 1) & ~some("opens_quote")
    header = coalesce(min_by("text", "first_place"), lit(""))
    return group_stats.groupBy("file").agg(
        header.alias("header"), is_plain.alias("is_plain")
    )


def _get_column_positions(header: str, schema: StructType, file: str) -> list[int]:
    """Return the index of each schema column in a header, followed by the header's field count."""
    try:
        names = next(csv.reader([header]))
    except csv.Error as error:
        raise ValueError(
            f"the first line of {file} is no CSV header; lines must end with LF or CRLF"
        ) from error
    return [*map(names.index, match_columns(names, schema, file).values()), len(names)]


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Build each ``record``, with its file's ``header``, from materialized lines, concatenating multiline values."""
    blocks = lines.groupBy("file", "block").agg(
        count("*").alias("n_lines"),
        F.min("place").alias("first_place"),
        F.min(
            when(
                _strip_carriage_return("line") != "",
                struct("place", _strip_carriage_return("line").alias("text")),
            )
        ).alias("head"),
    )
    window = Window.partitionBy("file").orderBy("block")
    offset = F.sum("n_lines").over(window) - col("n_lines") - col("first_place")
    blocks = blocks.select(
        "file",
        "block",
        offset.alias("shift"),
        first("head", True).over(window).alias("head"),
    )
    numbered = lines.join(materialize_table(blocks), ["file", "block"]).filter(
        col("place") != col("head.place")
    )
    numbered = numbered.withColumns(
        {"number": col("place") + col("shift"), "header": col("head.text")}
    )

    with_spans = numbered.join(
        materialize_table(_find_multiline_spans(numbered)), ["file", "number"], "left"
    )
    text = array_join(sort_array(collect_list(struct("number", "line")))["line"], "\n")
    multiline = (
        with_spans.filter(col("opening").isNotNull())
        .groupBy("file", "opening", "header")
        .agg(text.alias("line"))
    )
    records = with_spans.filter(col("opening").isNull()).unionByName(
        multiline, allowMissingColumns=True
    )
    return records.select(_strip_carriage_return("line").alias("record"), "header")


def _find_multiline_spans(numbered: DataFrame) -> DataFrame:
    """Return the ``number`` of each line in a multiline record, with the record's ``opening`` line number.

    A line that can only open or only close a quote sets the quote state. A line that could do either toggles it.
    An unmatched quote therefore corrupts only its own line, not the rest of the file.
    """
    opens = col("opens")
    closes = col("closes")
    window = Window.partitionBy("file").orderBy("number")
    quote_flags = numbered.select(
        "file",
        "number",
        *map(_matches_quote_pattern, (_OPENS_QUOTE, _CLOSES_QUOTE, _KEEPS_QUOTE_OPEN)),
    )
    quote_flags = quote_flags.toDF(
        "file", "number", "opens", "closes", "keeps_open"
    ).filter(opens | closes)
    quote_flags = quote_flags.withColumn(
        "n_flips", count_if(opens & closes).over(window)
    )
    base_state = last(
        when(opens != closes, opens.cast("int") - col("n_flips")), True
    ).over(window)
    quote_flags = quote_flags.withColumn(
        "is_open", (zeroifnull(base_state) + col("n_flips")) % 2 == 1
    )
    boundaries = quote_flags.withColumn(
        "is_inside", col("keeps_open") & lag("is_open", 1, False).over(window)
    )
    closing_line = lead(when(closes, col("number"))).over(window)
    spans = boundaries.filter(~col("is_inside")).withColumn("closing", closing_line)
    spans = spans.filter(
        col("is_open") & (col("closing") - col("number") < MAX_LINES_PER_RECORD)
    )
    return spans.select("file", "number", explode(sequence("number", "closing"))).toDF(
        "file", "opening", "number"
    )


def _split_fields(
    records: DataFrame, layouts: dict[str, Sequence[int]], schema: StructType
) -> DataFrame:
    record, fields = col("record"), col("fields")
    has_quotes = record.contains('"')
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"))
    all_fields = when(has_quotes, quoted_fields).otherwise(split(record, ","))
    tokenized = records.withColumn("fields", prevent_pushdown(all_fields))

    *positions, n_fields = (
        coalesce(
            *(
                when(col("header") == header, value)
                for header, value in zip(layouts, layout_values)
            )
        )
        for layout_values in zip(*layouts.values())
    )
    is_malformed = (size(fields) > n_fields) | (
        has_quotes & (array_join(fields, ",") != record)
    )
    # Extract and unquote the fields once. Otherwise the expression is inlined into every downstream check and filter,
    # and the generated code exceeds the JVM's compilation size limit.
    selected_fields = array(
        *(_unquote_field(get(fields, position)) for position in positions)
    )
    tokenized = tokenized.select(
        "record", is_malformed.alias("is_broken"), "fields", "header"
    )
    tokenized = tokenized.select(
        "record", "is_broken", prevent_pushdown(selected_fields).alias("texts")
    )
    raw_values = [get("texts", index) for index in range(len(positions))]
    values = [
        try_cast_string(raw, field.dataType).alias(field.name)
        for raw, field in zip(raw_values, schema)
    ]
    cast_failures = (
        raw.isNotNull() & value.isNull()
        for raw, value, field in zip(raw_values, values, schema)
        if field.dataType.typeName() != "string"
    )
    problem = when(col("is_broken"), "bad_record").when(
        reduce(or_, cast_failures, lit(False)), "bad_value"
    )
    flagged = tokenized.withColumn("problem", problem)
    return flagged.select(
        *values, "problem", when(col("problem").isNotNull(), record).alias("raw_record")
    )


def _matches_quote_pattern(pattern: str) -> Column:
    return col("line").contains('"') & col("line").rlike(pattern)


def _strip_carriage_return(column: str) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(col(column).endswith("\r"), left(column, length(column) - 1)).otherwise(
        col(column)
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
