"""Read and validate ``.warc.zst`` archives record by record, one file per task."""

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from footfall.llm.tasks import Columns, map_batches

# Magic numbers of a Zstandard frame and of the skippable frame that holds an archive's dictionary.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"

# Header fields required on every record, and the record types that also require a target URI.
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
TARGET_URI_RECORD_TYPES = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)

MAX_RECORD_BYTES = 2**30

_COLUMNS = {
    "path": "string",
    "offset": "bigint",
    "record_type": "string",
    "record_id": "string",
    "url": "string",
    "headers": "map<string, string>",
    "payload": "binary",
    "error": "string",
}
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_BATCH_BYTES = 2**22
_BYTES_PER_RECORD = 1024


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


def read_archives(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read the archives at a file, directory or glob path into a DataFrame with one row per record.

    The columns are the file ``path``, the frame ``offset``, ``record_type``, ``record_id``, ``url``, ``headers`` keyed
    by lowercase name, ``payload`` (the content block without HTTP headers) and ``error``, which is null for valid
    records. For invalid records it describes the problem with the frame, version, mandatory fields, lengths or digests,
    and only ``path`` and ``offset`` are also populated. Reading continues after a corrupt record; if the next frame
    cannot be found, a single error row covers the rest of the file. An empty file or directory produces no rows.

    By default Spark loads each compressed file into memory, from any file system, up to 2 GB. With ``stream``, tasks
    stream one record at a time through PyArrow instead, which suits larger files on local disks, HDFS, S3 and GCS.
    """
    archives = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", *([] if stream else ["content"]))
    )
    return map_batches(
        archives,
        _read_files,
        ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items()),
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for index, path in enumerate(batch["path"].to_pylist()):
            if "content" in batch.schema.names:
                file = pa.BufferReader(batch["content"][index].as_buffer())
            else:
                file_system, location = FileSystem.from_uri(quote(path, safe="/:@"))
                file = file_system.open_input_stream(location, compression=None)
            with io.BufferedReader(file) as archive:
                for record in read_records(archive):
                    records.append(record | {"path": path})
                    buffered_bytes += (
                        len(record.get("payload", b"")) + _BYTES_PER_RECORD
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield _records_to_columns(records)
                        records, buffered_bytes = [], 0
    yield _records_to_columns(records)


def _records_to_columns(records: list[dict]) -> Columns:
    return {name: [record.get(name) for record in records] for name in _COLUMNS}


def read_records(archive: BinaryIO) -> Iterator[dict]:
    """Yield the records of a single archive, as described in :func:`read_archives`."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := archive.read(4):
            if magic == FRAME_MAGIC:
                frame = _read_frame_remainder(archive)
                try:
                    record = _parse_record(_decompress(decompressor, frame))
                except (ArchiveError, zstandard.ZstdError) as error:
                    record = {"error": str(error)}
                yield record | {"offset": offset}
                offset += len(frame)
            elif magic[0] >> 4 == 5 and magic[1:] == DICTIONARY_MAGIC[1:]:
                content = _read_exactly(
                    archive, int.from_bytes(_read_exactly(archive, 4), "little")
                )
                if magic == DICTIONARY_MAGIC:
                    decompressor = _build_decompressor(content)
                offset += 8 + len(content)
            else:
                raise ArchiveError("no Zstandard frame starts here")
    except (ArchiveError, zstandard.ZstdError) as error:
        yield {
            "offset": offset,
            "error": f"the rest of the file is unreadable: {error}",
        }


def _build_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """Build a decompressor from a dictionary, which may itself be compressed."""
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_frame_remainder(archive: BinaryIO) -> bytes:
    """Read to the end of a frame using its block headers, so corrupt content does not affect the next frame."""
    prefix = FRAME_MAGIC + _read_exactly(archive, 1)
    parts = [
        prefix,
        _read_exactly(archive, zstandard.frame_header_size(prefix) - len(prefix)),
    ]
    is_last_block = False
    while not is_last_block:
        parts.append(_read_exactly(archive, 3))
        block_header = int.from_bytes(parts[-1], "little")
        is_last_block = block_header & 1
        is_rle_block = block_header >> 1 & 3 == 1
        parts.append(_read_exactly(archive, 1 if is_rle_block else block_header >> 3))
    has_checksum = prefix[4] & 4
    return b"".join([*parts, _read_exactly(archive, 4 if has_checksum else 0)])


def _read_exactly(archive: BinaryIO, n_bytes: int) -> bytes:
    content = archive.read(min(n_bytes, MAX_RECORD_BYTES))
    if len(content) < n_bytes:
        raise ArchiveError("the file ends inside a frame")
    return content


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    if zstandard.frame_content_size(frame) > MAX_RECORD_BYTES:
        raise ArchiveError(
            f"the frame claims to hold more than {MAX_RECORD_BYTES} bytes"
        )
    return decompressor.decompress(frame, max_output_size=MAX_RECORD_BYTES)


def _parse_record(record: bytes) -> dict:
    raw_header, separator, body = record.partition(b"\r\n\r\n")
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_header.decode("utf-8", "replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1") or not separator:
        raise ArchiveError("the frame does not start with a WARC 1.0 or 1.1 header")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not name or not colon:
            raise ArchiveError(f"the header line {line[:80]!r} is no field")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value

    record_type = headers.get("warc-type")
    required = (
        (*MANDATORY_FIELDS, "warc-target-uri")
        if record_type in TARGET_URI_RECORD_TYPES
        else MANDATORY_FIELDS
    )
    if missing := [name for name in required if not headers.get(name)]:
        raise ArchiveError(f"the record lacks {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise ArchiveError("warc-date is not a time in UTC")
    block = body[:-4]
    if not body.endswith(b"\r\n\r\n") or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise ArchiveError(
            "content-length does not reach to the end of the frame's one record"
        )

    payload = block
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(b"\r\n\r\n")[2]
    _check_digest(headers, "warc-block-digest", block)
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    if record_type != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(headers, "warc-payload-digest", payload)
    return {
        "record_type": record_type,
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "headers": list(headers.items()),
        "payload": payload,
    }


def _check_digest(headers: dict[str, str], field: str, content: bytes) -> None:
    """Verify a hex or Base32 digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content, usedforsecurity=False).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ArchiveError(f"{field} does not match")
