"""Tests for WARC round trips and for reading hand-built archives. All pages and corrupt records are synthetic."""

import base64
import hashlib
import random
from collections import Counter

import pytest
import zstandard

from footfall.llm import queries
from footfall.llm.warc.reader import DICTIONARY_MAGIC, read_archives
from footfall.llm.warc.writer import write_archives
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import generate_text, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(block=b"hello", version="WARC/1.0", **overrides):
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2024-05-01T08:00:00Z",
        "WARC-Target-URI": "https://example.org/",
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in overrides.items()}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{version}\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def make_skippable_frame(magic, content):
    return magic + len(content).to_bytes(4, "little") + content


@pytest.mark.parametrize("stream", [False, True])
def test_round_trip_preserves_pages(spark, tmp_path, stream):
    rng = random.Random(5)
    pages = [
        (page_id, f"https://example.org/{page_id}", f"<p>{generate_text(rng, 80)}")
        for page_id in range(300)
    ]
    pages += [
        (300, None, None),
        (301, "", ""),
        (None, "a b\r\nWARC-Type: x", "\r\n\r\n🧸\0"),
    ]
    pages += [(302, "long", "é" * 3_000_000), pages[0]]
    path = tmp_path / "100% of the pages"
    write_archives(
        table(spark, pages, PAGES_SCHEMA, clashing=["digest", "id"]).repartition(3),
        str(path),
    )

    archives = list(path.glob("*.warc.zst"))
    assert len(archives) == 3 and all(
        archive.read_bytes().startswith(DICTIONARY_MAGIC) for archive in archives
    )
    records = read_archives(spark, str(path), stream).collect()
    assert {(row.error, row.record_type) for row in records} == {(None, "response")}
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in pages)
    page_ids = [
        int(row.headers["warc-page-id"]) if "warc-page-id" in row.headers else None
        for row in records
    ]
    assert Counter(zip(page_ids, (bytes(row.payload) for row in records))) == expected
    assert {row.url for row in records} >= {
        "about:blank",
        "a%20b%20%20WARC-Type:%20x",
        "https://example.org/7",
    }


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, tmp_path
):
    large_html, small_html = "é" * 50, "x" * 99
    html_by_id = {
        7: large_html,
        3: large_html,
        9: large_html,
        1: small_html,
        2: small_html,
        4: None,
        5: "",
    }
    pages_df = table(
        spark,
        [(page_id, f"url {page_id}", html) for page_id, html in html_by_id.items()],
        PAGES_SCHEMA,
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    payloads = {page_id: (html or "").encode() for page_id, html in html_by_id.items()}
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)),
        [
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *(("revisit", 3) if page_id > 6 else ("response", None)),
            )
            for page_id, payload in payloads.items()
        ],
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "archives"))
    assert read_archives(spark, str(tmp_path / "archives")).isEmpty()


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    dictionary = make_warc_record() * 3
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    ).compress
    valid_frame = compress(make_warc_record(Note="folded\r\n  over two lines"))
    corrupt_frames = {
        "does not start with a WARC": compress(make_warc_record(version="WARC/9")),
        "lacks warc-date": compress(make_warc_record(WARC_Date=None)),
        "lacks warc-target-uri": compress(make_warc_record(WARC_Target_URI=None)),
        "not a time": compress(make_warc_record(WARC_Date="yesterday")),
        "is no field": compress(make_warc_record(Note="one\r\ntwo")),
        "content-length does": compress(make_warc_record(Content_Length=4)),
        "one record": compress(make_warc_record() * 2),
        "digest does not match": compress(
            make_warc_record(WARC_Block_Digest="sha1:AAAA")
        ),
        "checksum": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
    }
    frames = [
        make_skippable_frame(DICTIONARY_MAGIC, dictionary),
        *corrupt_frames.values(),
        make_skippable_frame(b"\x50\x2a\x4d\x18", b"note"),
        valid_frame,
    ]
    (tmp_path / "damaged.warc.zst").write_bytes(b"".join(frames) + valid_frame[:-6])
    (tmp_path / "plain.warc.zst").write_bytes(
        zstandard.compress(make_warc_record(b"\0" * 300_000)) + b"trailing bytes"
    )
    (tmp_path / "empty.warc.zst").touch()

    rows = read_archives(spark, str(tmp_path)).orderBy("path", "offset").collect()
    for row, expected_error in zip(
        rows,
        [*corrupt_frames, None, "ends inside a frame", None, "no Zstandard frame"],
        strict=True,
    ):
        assert (
            row.error is None if expected_error is None else expected_error in row.error
        )
    recovered = rows[len(corrupt_frames)]
    assert (recovered.offset, bytes(recovered.payload)) == (
        len(b"".join(frames[:-1])),
        b"hello",
    )
    assert recovered.headers["note"] == "folded over two lines"
    assert collect_rows(
        read_archives(spark, str(tmp_path), stream=True)
        .orderBy("path", "offset")
        .select("error")
    ) == [(row.error,) for row in rows]
