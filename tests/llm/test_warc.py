import base64
import hashlib
import io
import random
import struct
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallyhouse.llm import warc_format
from tallyhouse.llm.file_bytes import FileBytes
from tallyhouse.llm.warc import read_archives, write_archives
from tests.compare import collect_rows
from tests.llm.corpora import (
    PAGE_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-01-01",
}
RECORD = warc_format.format_record(FIELDS, b"hello")
compress = zstandard.ZstdCompressor(write_checksum=True).compress

PAYLOADS = [
    None,
    "",
    *["é" * 50, "x" * 99] * 2,
    "a\r\n\r\nWARC/1.1\0",
    generate_text(10**6, 0),
]
PAYLOADS += [
    f"<html><body><p>{generate_text(200, seed % 300)}</p></body></html>"
    for seed in range(400)
]


def read_payloads_and_errors(archive):
    entries = (
        entry
        for _, _, entry in warc_format.read_archive(archive, max_record_bytes=100_000)
    )
    return [
        entry.payload if isinstance(entry, warc_format.Record) else str(entry)
        for entry in entries
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    urls = {0: None, 1: "http://a/é b\r\nWARC-Type: x"}
    rows = [
        (page_id, urls.get(page_id, f"http://a/{page_id}"), html)
        for page_id, html in enumerate(PAYLOADS)
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, [*rows, rows[2], (None, "u", "h")])
    )
    archive_dir = tmp_path_factory.mktemp("archives") / "crawl"
    write_archives(
        pages_df, str(archive_dir), captured_at=datetime(2024, 5, 6, tzinfo=UTC)
    )
    return archive_dir


def test_pages_round_trip_with_duplicate_payloads_as_revisit_records(spark, folder):
    rows = read_archives(spark, str(folder)).collect()
    records = {row.fields["warc-record-id"]: row for row in rows}
    assert len(rows) == len(PAYLOADS)
    for page_id, html in enumerate(PAYLOADS):
        payload = (html or "").encode()
        record = records[f"<urn:page:{page_id}>"]
        if len(payload) >= 100 and PAYLOADS.index(html) < page_id:
            assert (
                record.fields["warc-refers-to"] == f"<urn:page:{PAYLOADS.index(html)}>"
            )
            assert (record.fields["warc-type"], record.payload) == ("revisit", b"")
        else:
            assert (record.fields["warc-type"], record.payload) == ("response", payload)
    assert {row.fields["warc-date"] for row in rows} == {"2024-05-06T00:00:00Z"}
    target_uris = [
        records[f"<urn:page:{page_id}>"].fields["warc-target-uri"] for page_id in (0, 1)
    ]
    assert target_uris == ["about:blank", "http://a/%C3%A9%20b%0D%0AWARC-Type:%20x"]


def test_standard_decompressor_reads_full_archive_and_records_by_offset(spark, folder):
    path = max(
        folder.glob("*.warc.zst"),
        key=lambda file: file.read_bytes().count(b"(\xb5/\xfd"),
    )
    archive = path.read_bytes()
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    decompressed = decompressor.stream_reader(
        io.BytesIO(archive), read_across_frames=True
    ).read()
    spans = collect_rows(read_archives(spark, str(path)), "offset", "length")
    assert decompressed == b"".join(
        decompressor.decompress(archive[offset : offset + length])
        for offset, length in spans
    )
    assert decompressed.startswith(b"WARC/1.1\r\n")


def test_archive_over_binary_file_limit_is_read_in_splits(
    spark, folder, tmp_path, configure
):
    largest = max(
        folder.glob("*.warc.zst"),
        key=lambda file: file.read_bytes().count(b"(\xb5/\xfd"),
    )
    (tmp_path / "a 100% é+.warc.zst").write_bytes(largest.read_bytes())
    (tmp_path / "small.warc.zst").write_bytes(compress(RECORD))
    expected = sorted(read_archives(spark, str(tmp_path)).collect())
    configure("spark.sql.sources.binaryFile.maxLength", 4000)
    split_df = read_archives(spark, str(tmp_path), split_bytes=4000)
    assert split_df.rdd.getNumPartitions() > 3
    assert sorted(split_df.collect()) == expected


@settings(deadline=None)
@given(
    split_bytes=st.integers(1, 600), at=st.integers(0, 9000), lost=st.integers(0, 200)
)
def test_split_reads_match_full_read_despite_nested_archives_and_corruption(
    split_bytes, at, lost
):
    random_bytes = random.Random(0).randbytes
    nested = random_bytes(3000) + compress(RECORD) + random_bytes(3000)
    blocks = [b"", nested, bytes(300_000), *[b"hello"] * 15]
    frames = [compress(warc_format.format_record(FIELDS, block)) for block in blocks]
    assert compress(RECORD) in frames[1]
    # Deliberately remove a byte range to simulate corruption.
    archive = (warc_format.skippable_header(1) + b"\n").join(frames)
    archive = archive[:at] + archive[at + lost :]

    def read_entries(source, *bounds):
        entries = warc_format.read_archive(source, 10**6, *bounds)
        return [(start, end, repr(entry)) for start, end, entry in entries]

    view = FileBytes(pa.BufferReader(archive), window_bytes=700)
    ranges = pairwise(warc_format.find_split_points(view, split_bytes, 10**6))
    assert [
        entry for bounds in ranges for entry in read_entries(view, *bounds)
    ] == read_entries(archive)


def test_write_rejects_existing_directory_and_handles_empty_input(spark, folder, out):
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(table(spark, PAGE_SCHEMA, []), str(folder))
    write_archives(table(spark, PAGE_SCHEMA, []), str(out))
    assert read_archives(spark, str(out)).collect() == []


# These records are deliberately malformed.
@pytest.mark.parametrize(
    ("record", "problem"),
    [
        (RECORD.replace(b"WARC/1.1", b"WARC/9"), "no WARC version line"),
        (RECORD.replace(b"WARC-Date:", b"WARC-Date"), "malformed header line"),
        (RECORD.replace(b"WARC-Date", b"Other"), "missing warc-date"),
        (RECORD.replace(b"Length: 5", b"Length: 4"), "wrong content-length"),
        (RECORD + RECORD, "wrong content-length"),
        (RECORD[:-2], "no end of record"),
        (
            RECORD.replace(b"1.1", b"1.1\r\nWARC-Block-Digest: md5:00"),
            "wrong warc-block-digest",
        ),
        (bytes(200_000), "larger than 100000 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "record",
)
def test_invalid_record_is_reported_without_affecting_adjacent_records(record, problem):
    archive = b"".join(map(compress, [RECORD, record, RECORD]))
    assert read_payloads_and_errors(archive) == [b"hello", problem, b"hello"]


def test_corrupt_frames_produce_error_rows_and_reading_continues(spark, tmp_path):
    # The archive is deliberately corrupted.
    frame = compress(RECORD)
    bad_checksum = frame[:-1] + bytes([frame[-1] ^ 1])
    (tmp_path / "a.warc.zst").write_bytes(frame + bad_checksum + frame + frame[:-9])
    rows = sorted(read_archives(spark, str(tmp_path)).collect())
    assert [row.offset for row in rows] == [n * len(frame) for n in range(4)]
    assert [row.payload for row in rows] == [b"hello", None, b"hello", None]
    assert "checksum" in rows[1].problem and rows[3].problem == "cut off"


def test_reads_uncompressed_dictionary_folded_headers_and_base32_digests():
    samples = [
        warc_format.format_record(FIELDS, generate_text(50, seed).encode())
        for seed in range(200)
    ]
    dictionary = zstandard.train_dictionary(2000, samples)
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    folded_fields = FIELDS | {"warc-block-digest": f"\r\n sha1:{digest}"}
    record = warc_format.format_record(folded_fields, b"hello")
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(record)
    assert read_payloads_and_errors(dictionary_frame + frame) == [b"hello"]
    assert read_payloads_and_errors(dictionary_frame[:100]) == ["dictionary: cut off"]
    assert "ictionary" in read_payloads_and_errors(frame)[0]
