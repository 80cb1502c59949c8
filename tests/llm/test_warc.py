"""Tests for WARC round trips, on-disk format and corruption handling. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import re
import tracemalloc
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallylake.llm import warc, warc_stream
from tallylake.session import materialize, create_small_df
from tallylake.sources import storage
from tests.support import rows

NOW = "2025-01-01T00:00:00Z"
FAKE_HEADER_PAYLOAD = "a\0b\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (5, "http://example.com/copy", "<p>Ünï 😀</p>"),
    (2, "http://example.com/first", "<p>Ünï 😀</p>"),
    (None, "http://example.com/no-id", "<p>Ünï 😀</p>"),
    (3, None, None),
    (4, "http://example.com/a b\r\nWARC-Type: evil", ""),
    (6, "http://example.com/trap", FAKE_HEADER_PAYLOAD),
    (6, "http://example.com/trap", FAKE_HEADER_PAYLOAD),
    (7, "http://example.com/long", random.Random(1).randbytes(200_000).hex()),
    (8, "http://example.com/whole-chunks", "é" * 1000),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pages(spark, page_rows=PAGES):
    pages_df = create_small_df(
        spark, page_rows, "page_id long, url string, html string"
    ).repartition(2)
    return pages_df.withColumns(
        {name: F.lit("x") for name in ("payload", "record_id", "original", "size")}
    )


def record(payload, *extra_headers):
    headers = [
        "WARC/1.0",
        "WARC-Type: resource",
        "warc-record-id:\r\n <urn:x>",
        f"Content-Length: {len(payload)}",
    ]
    return (
        "\r\n".join([*headers, *extra_headers, "", ""]).encode() + payload + b"\r\n\r\n"
    )


@pytest.mark.parametrize(
    ("least", "revisits"), [(0, {5: 2, None: 2, 4: 3}), (1, {5: 2, None: 2})]
)
def test_round_trip_returns_size_digest_and_revisit_target(spark, least, revisits):
    result_df = warc.archive_pages(
        pages(spark), NOW, min_revisit_bytes=least, chunk_bytes=1000
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    assert result_df.count() == len(payloads)
    assert set(rows(result_df.drop("url", "record_id"))) == {
        (
            page,
            len(payload),
            digest(payload),
            "revisit" if page in revisits else "response",
            revisits.get(page),
            None,
        )
        for page, payload in payloads.items()
    }


@pytest.mark.parametrize("streamed", [True, False])
def test_chunks_have_cumulative_digests_and_reassemble_into_payloads(
    spark, tmp_path, monkeypatch, streamed
):
    chunks_df = warc.build_page_chunks(pages(spark), NOW, chunk_bytes=777)
    warc.write_archives(chunks_df.orderBy(F.rand(1)), str(tmp_path / "a b%20"))
    if not streamed:
        monkeypatch.setattr(storage, "is_reachable", "".__eq__)
    payloads = {}
    for chunk in (
        warc.read_chunks(spark, str(tmp_path / "a b%20"), 1000)
        .orderBy("chunk_no")
        .collect()
    ):
        prefix = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 1000 and (
            chunk.payload_bytes,
            chunk.payload_digest,
        ) == (len(prefix), digest(prefix))
    assert set(payloads.values()) == {(html or "").encode() for _, _, html in PAGES}


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    warc.archive_pages(pages(spark), NOW, str(tmp_path / "archives"), chunk_bytes=1000)
    ids = []
    for file in (tmp_path / "archives").glob("*.warc.gz"):
        compressed = file.read_bytes()
        while compressed:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(compressed).partition(
                b"\r\n\r\n"
            )
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            assert (
                decompressor.eof
                and header.startswith(b"WARC/1.1\r\n")
                and fields["WARC-Date"] == NOW
            )
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            assert (fields["WARC-Type"] == "revisit") == ("WARC-Profile" in fields)
            ids.append(fields["WARC-Record-ID"])
            compressed = decompressor.unused_data
    assert len(ids) == len(set(ids)) == 8 and all(
        re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", urn) for urn in ids
    )


def test_corruption_is_reported_without_affecting_other_records(spark, tmp_path):
    valid_record = record(b"sound", f"WARC-Payload-Digest: sha1:{digest(b'sound')}")
    # Deliberately corrupted archives.
    files = {
        "plain.warc": valid_record,
        "altered.warc": valid_record.replace(b"sound", b"wrong") + valid_record,
        "cut.warc": valid_record + record(b"cut off")[:-8],
        "cut.warc.gz": gzip.compress(valid_record) + gzip.compress(valid_record)[:30],
        "other.warc": b"no archive",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    chunks_df = warc.read_chunks(spark, str(tmp_path)).withColumn(
        "name", F.substring_index("file", "/", -1)
    )
    assert rows(
        chunks_df.groupBy("name").agg(
            F.count_if(F.col("problem").isNull()), F.count("problem")
        )
    ) == [
        ("altered.warc", 1, 1),
        ("cut.warc", 1, 1),
        ("cut.warc.gz", 1, 1),
        ("other.warc", 0, 1),
        ("plain.warc", 1, 0),
    ]


def unpack_archive(archive):
    """Return the valid record payloads and the error count for a gzipped archive."""
    chunks = list(
        warc_stream.unpack_records(
            io.BufferedReader(pa.BufferReader(archive)), 1 << 20, is_gzipped=True
        )
    )
    return [row["data"] for row in chunks if not row["problem"]], sum(
        bool(row["problem"]) for row in chunks
    )


def test_corruption_at_any_byte_is_reported_and_isolated_to_one_record():
    payloads = [
        b"first",
        FAKE_HEADER_PAYLOAD.encode(),
        random.Random(2).randbytes(150),
        b"",
        b"last",
    ]
    members = [gzip.compress(record(payload)) for payload in payloads]
    for i, member in enumerate(members):
        prefix = b"".join(members[:i])
        suffix = b"".join(members[i + 1 :])
        intact = payloads[:i] + payloads[i + 1 :]
        for offset in range(len(member)):
            # Corrupt the member by inverting a byte (harmless in the gzip MTIME field) or truncating it.
            corrupted = (
                member[:offset] + bytes([member[offset] ^ 0xFF]) + member[offset + 1 :]
            )
            assert unpack_archive(prefix + corrupted + suffix) in (
                (intact, 1),
                (payloads, 0 if 4 <= offset < 10 else 1),
            )
            if offset:
                assert unpack_archive(prefix + member[:offset] + suffix) in (
                    (intact, 1),
                    (payloads, 1),
                )


def test_reader_resyncs_after_invalid_content_length_or_long_gap():
    valid = gzip.compress(record(b"sound"))
    # Deliberately corrupted: a Content-Length past the end of the file, then garbage bytes between members.
    invalid_length = gzip.compress(record(b"x").replace(b"Length: 1", b"Length: 9999"))
    assert unpack_archive(invalid_length + valid + valid) == ([b"sound"] * 2, 1)
    for gap in range((1 << 14) - len(valid) - 4, (1 << 14) - len(valid) + 4):
        assert unpack_archive(
            valid + b"j" * gap + valid + bytes(gap) + valid + b"j"
        ) == ([b"sound"] * 3, 2)


def test_indexed_fetch_matches_full_scan(spark, tmp_path):
    records = [
        record(b"%d" % n * 40 * n).replace(b"urn:x", b"urn:%d" % n) for n in range(12)
    ]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    scan_df = warc.read_chunks(spark, str(tmp_path), 100)
    id_filter = F.col("record_id").rlike(":(0|4|11)>")
    index_df = materialize(warc.index_records(scan_df))
    duplicated_df = index_df.filter(id_filter).withColumn(
        "data", F.explode(F.lit([1, 2]))
    )
    assert index_df.count() == 36 and rows(
        warc.fetch_chunks(duplicated_df, 100, range_bytes=200)
    ) == rows(scan_df.filter(id_filter))
    file = f"file:{tmp_path}/members.warc.gz"
    stale_entries = [
        (file, 0, "<urn:4>"),
        (file, 3, "<urn:0>"),
        (file, 10**9, None),
        (file, None, "<urn:0>"),
        (None, 0, None),
    ]
    failed_df = warc.fetch_chunks(
        create_small_df(
            spark, stale_entries, "file string, offset long, record_id string"
        )
    )
    assert rows(failed_df, "offset", "data", F.col("problem").isNotNull()) == [
        (offset, None, True) for offset in (0, 3, 10**9)
    ]


def test_large_record_round_trips_with_bounded_memory():
    count, data = 1024, b"x" * warc.CHUNK_BYTES
    header = f"WARC/1.1\r\nContent-Length: {count * len(data)}\r\n\r\n"
    chunks = (
        dict(zip(warc.CHUNK_COLUMNS, ("id", n, n == count - 1, header, b"", data)))
        for n in range(count)
    )
    tracemalloc.start()
    compressed = b"".join(
        segment + b"\0"
        for segment in warc_stream.split_at_zero_bytes(
            warc_stream.pack_records(chunks, 6)
        )
    )
    digests = [
        row["payload_digest"]
        for row in warc_stream.unpack_records(
            io.BufferedReader(io.BytesIO(compressed)), len(data)
        )
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        len(digests) == count
        and digests[-1] == digest(data * count)
        and peak_bytes < count * len(data) / 20
    )


def test_write_rejects_record_with_missing_chunk(spark, tmp_path):
    with pytest.raises(Exception, match="incomplete"):
        warc.write_archives(
            warc.build_page_chunks(pages(spark), NOW).filter("chunk_no <> 1"),
            str(tmp_path / "archives"),
        )


def test_empty_input_produces_no_records(spark):
    assert warc.archive_pages(pages(spark, []), NOW).isEmpty()
