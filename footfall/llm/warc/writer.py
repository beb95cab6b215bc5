"""Write web pages to ``.warc.zst`` archives with payload deduplication."""

from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    nullif,
    regexp_replace,
    sha2,
    struct,
    when,
)

from footfall.llm.columns import column
from footfall.llm.tasks import Columns, map_batches, split_batches
from footfall.llm.training import sample_texts
from footfall.llm.warc.reader import DICTIONARY_MAGIC
from footfall.operators.joins import join_lookup_table
from footfall.sources import files
from footfall.sources.workspace import scratch_tables

PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 100

# Limits on the dictionary training sample: number of records and characters per record.
DICTIONARY_RECORDS = 1_000
DICTIONARY_RECORD_CHARS = 8_192
_DICTIONARY_BYTES = 2**16

# Spark's text writer commits files safely on any file system, but appends a separator to each row. Use an empty
# skippable frame as the separator: the format allows it between records and every Zstandard decoder ignores it.
_EMPTY_EXTENSION_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per page to the new directory ``path``, with one archive per partition.

    The payload is the UTF-8 encoded HTML, and the page id is stored in the :data:`PAGE_ID_FIELD` header. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a ``response`` and the
    others are ``revisit`` records that reference it. ``captured_at`` sets the record date and defaults to now.

    Null HTML becomes an empty payload, and HTML is never truncated. A null or empty URL is written as ``about:blank``,
    and spaces and control characters in a URL as ``%20``. A page with a null id is always a response and is never
    referenced. Duplicate rows produce duplicate records. Other columns are ignored, and empty input writes no records.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = regexp_replace(column(url_column).cast("string"), r"[\x00-\x20\x7f]", "%20")
    captures = pages.select(
        column(id_column).cast("bigint").alias("id"),
        coalesce(nullif(url, lit("")), lit("about:blank")).alias("url"),
        coalesce(column(html_column).cast("string"), lit(""))
        .cast("binary")
        .alias("payload"),
    ).withColumn("digest", sha2("payload", 256))

    with scratch_tables(spark) as store:
        eligible = captures.filter(
            (length("payload") >= min_revisit_bytes) & col("id").isNotNull()
        )
        groups = eligible.groupBy("digest").agg(
            F.min(struct("id", "url")).alias("original"), count("*").alias("n")
        )
        joined = join_lookup_table(
            captures, store(groups.filter(col("n") > 1).drop("n")), ["digest"]
        )
        record = when(
            col("id") != col("original.id"), _build_revisit_record(date)
        ).otherwise(_build_response_record(date))
        compress = partial(_compress_partition, _train_dictionary(captures, date))
        frames = map_batches(
            joined.select(record.alias("record")), compress, "frame binary"
        )
        frames.select(col("frame").cast("string")).write.option(
            "maxRecordsPerFile", 0
        ).text(path, compression="none", lineSep=_EMPTY_EXTENSION_FRAME)
    for name in files.list_names(spark, path, "part-"):
        files.rename(
            spark,
            files.join(path, name),
            files.join(path, f"{name.removesuffix('.txt')}.warc.zst"),
        )


def _build_response_record(date: str) -> Column:
    return _build_record("response", date, {}, concat(_build_http_headers(), "payload"))


def _build_revisit_record(date: str) -> Column:
    fields = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(col("original.id"), col("original.url"), date),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": lit(date),
    }
    return _build_record("revisit", date, fields, _build_http_headers())


def _build_record(
    record_type: str, date: str, extra_fields: dict[str, Column], block: Column
) -> Column:
    """Serialise a complete WARC record to bytes, omitting header fields with null values."""
    fields = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": _record_id(col("id"), col("url"), date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        PAGE_ID_FIELD: col("id"),
        **extra_fields,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(block),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    blank_line = lit(b"\r\n\r\n")
    return concat(
        concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary"),
        blank_line,
        block,
        blank_line,
    )


def _build_http_headers() -> Column:
    prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return concat(lit(prefix), length("payload").cast("string"), lit("\r\n\r\n")).cast(
        "binary"
    )


def _record_id(page_id: Column, url: Column, date: str) -> Column:
    """Derive a deterministic UUIDv8 from the record's contents, so ids are stable across task retries."""
    hex_hash = sha2(concat_ws(" ", page_id, url, lit(date), "digest"), 256)
    groups = (
        ("<urn:uuid:", 1, 8),
        ("-", 9, 4),
        ("-8", 13, 3),
        ("-a", 16, 3),
        ("-", 19, 12),
    )
    return concat(
        *(
            concat(lit(prefix), hex_hash.substr(start, size))
            for prefix, start, size in groups
        ),
        lit(">"),
    )


def _train_dictionary(captures: DataFrame, date: str) -> bytes:
    """Train a compression dictionary on a sample of records. Return empty bytes if there are too few."""
    records = captures.select(
        "id",
        _build_response_record(date).cast("string").alias("text"),
        lit(0).alias("label"),
    )
    samples, _ = sample_texts(
        records, DICTIONARY_RECORDS, DICTIONARY_RECORD_CHARS, seed=0
    )
    with suppress(zstandard.ZstdError):
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, [text.encode() for text in samples], k=256, d=8
        ).as_bytes()
    return b""


def _compress_partition(
    dictionary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield a partition's archive in chunks: the dictionary frame, if any, followed by one frame per record."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
    dict_frame = b""
    if dictionary:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary
        )
        dict_frame = (
            DICTIONARY_MAGIC
            + len(compressed_dict).to_bytes(4, "little")
            + compressed_dict
        )
    for batch in split_batches(batches, "record"):
        yield {
            "frame": [
                b"".join(
                    [dict_frame, *map(compressor.compress, batch["record"].to_pylist())]
                )
            ]
        }
        dict_frame = b""
