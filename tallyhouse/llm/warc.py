"""Read and write web archives in the ``.warc.zst`` format.

An archive starts with a skippable frame that holds a compression dictionary, followed by one
Zstandard frame per record, so a record can be fetched by its offset. I/O goes through Spark's
built-in readers and writers, so any file system works and a failed task leaves no partial archive.
Only archives that are too large for one task are opened directly and read in frame-aligned ranges.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise
from urllib.parse import quote, urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import warc_format
from tallyhouse.llm.corpus import join_sparse, find_exact_duplicates, deduplicate_by_id
from tallyhouse.llm.file_bytes import ARROW_SCHEMES, open_bytes
from tallyhouse.llm.words import SLICE_BYTES, split_batches
from tallyhouse.scratch import checkpoint
from tallyhouse.sources import files

SUFFIX = ".warc.zst"
SPLIT_BYTES = 64 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_FIELDS_TYPE = pa.map_(pa.utf8(), pa.utf8())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.utf8(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": _HEADER_FIELDS_TYPE,
        "http_fields": _HEADER_FIELDS_TYPE,
        "payload": pa.binary(),
        "problem": pa.utf8(),
    }
)
_RANGE_SCHEMA = pa.schema(
    {"file": pa.utf8(), "uri": pa.utf8(), "start": pa.int64(), "stop": pa.int64()}
)


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 1 << 30,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read and validate the ``.warc.zst`` files at or below `path`, returning one row per record.

    Each row has the ``file``, the frame's ``offset`` and ``length``, the record's ``fields`` and
    ``http_fields`` keyed by lowercase name, and its ``payload``. Corrupt data is reported without
    failing the job: a byte range that cannot be decoded, decompresses to more than
    `max_record_bytes` or is not a valid record produces a row with only its location and a
    ``problem`` message. An empty file produces no rows.

    Archives larger than `split_bytes` are split at frame boundaries and decoded in parallel, with
    the same result. This requires a file system in `ARROW_SCHEMES` that the executors' Python
    workers can access. On other file systems, each compressed archive is loaded whole by a single
    task, which Spark limits to 2 GiB.
    """
    reader = spark.read.format("binaryFile")
    archives = reader.load(path, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)

    def decode_records(parts: DataFrame, opener: Callable) -> DataFrame:
        decode_fn = partial(
            _decode_parts, opener=opener, max_record_bytes=max_record_bytes
        )
        return parts.mapInArrow(decode_fn, from_arrow_schema(_RECORD_SCHEMA))

    is_large = F.col("length") > split_bytes
    can_seek = urlparse(files.qualify_path(spark, path)).scheme in ARROW_SCHEMES
    large_bytes = can_seek and archives.where(is_large).agg(F.sum("length")).first()[0]
    if not large_bytes:
        return decode_records(archives.select("path", "content"), _iter_whole_archives)
    large_archives = archives.where(is_large).select("path", "_metadata.file_path")
    split_fn = partial(
        _split_archives, split_bytes=split_bytes, max_record_bytes=max_record_bytes
    )
    ranges = large_archives.mapInArrow(split_fn, from_arrow_schema(_RANGE_SCHEMA))
    range_records = decode_records(
        ranges.repartition(math.ceil(large_bytes / split_bytes)), _open_ranges
    )
    small_archives = archives.where(~is_large).select("path", "content")
    return range_records.union(decode_records(small_archives, _iter_whole_archives))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) to a new `folder`, one archive per task.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is
    stored as a response record and its duplicates as revisit records that refer to it. Records are
    timestamped with `captured_at`, which defaults to the current time. Use `parse_page_id` to
    recover the page id from a record id.

    Null HTML is written as an empty payload, and a null or empty URL as ``about:blank``. Characters
    that are not allowed in a header are percent-encoded. Null and duplicate ids are handled by
    `deduplicate_by_id`, and other columns are ignored. Each page is a single record regardless of
    its size, and empty input produces a folder with no records.
    """
    spark = pages.sparkSession
    pages = deduplicate_by_id(pages.select("page_id", "html", "url"), "page_id")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("text"))
    digest = F.sha2("text", 256).alias("digest")
    large_pages = pages.where(F.octet_length("text") >= min_revisit_bytes)
    revisits = find_exact_duplicates(
        checkpoint(large_pages.select("page_id", digest)), "page_id"
    )
    records = join_sparse(pages, revisits, "left", "page_id").select(
        "page_id", "url", "original", digest, F.col("text").cast("binary")
    )
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    chunks = records.mapInArrow(partial(_encode_archive, date=date), "chunk binary")
    writer = chunks.select(F.col("chunk").cast("string")).write.option(
        "maxRecordsPerFile", 0
    )
    writer.text(folder, compression="none", lineSep="\n")
    for name in files.list_names(spark, folder):
        if name.endswith(".txt"):
            files.publish(spark, f"{folder}/{name}", f"{folder}/{name[:-4]}{SUFFIX}")


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `write_archives`; null for other ids."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _split_archives(
    batches: Iterable[pa.RecordBatch], split_bytes: int, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    for file, uri in _iter_rows(batches):
        with open_bytes(uri) as archive:
            split_points = warc_format.find_split_points(
                archive, split_bytes, max_record_bytes
            )
        ranges = [(file, uri, *bounds) for bounds in pairwise(split_points)]
        yield pa.record_batch(list(zip(*ranges)), schema=_RANGE_SCHEMA)


def _iter_whole_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return ((file, content, 0, len(content)) for file, content in _iter_rows(batches))


def _open_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for file, uri, start, stop in _iter_rows(batches):
        with open_bytes(uri) as archive:
            yield file, archive, start, stop


def _decode_parts(
    batches: Iterable[pa.RecordBatch], opener: Callable, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Decode the records of each ``(file, archive, start, stop)`` part that `opener` yields."""
    rows, buffered_bytes = [], 0
    for file, archive, *bounds in opener(batches):
        for start, end, result in warc_format.read_archive(
            archive, max_record_bytes, *bounds
        ):
            is_record = isinstance(result, warc_format.Record)
            row = result._asdict() if is_record else {"problem": str(result)}
            rows.append({"file": file, "offset": start, "length": end - start, **row})
            buffered_bytes += end - start + len(row.get("payload", b""))
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _encode_archive(
    batches: Iterable[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Encode a partition as one archive, yielded in chunks.

    Spark's text writer appends a line feed to each chunk, so every chunk ends with a skippable
    frame header that makes decompressors ignore that byte.
    """
    compressor = None
    for batch in split_batches(batches):
        records = [_format_page_record(date, **page) for page in batch.to_pylist()]
        dictionary_frame = b""
        if compressor is None:
            dictionary_frame, compressor = warc_format.start_archive(records)
        frames = [
            dictionary_frame,
            *map(compressor.compress, records),
            warc_format.skippable_header(1),
        ]
        yield pa.record_batch({"chunk": [b"".join(frames)]})


def _format_page_record(
    date: str,
    page_id: int,
    url: str | None,
    original: int | None,
    digest: str,
    text: bytes,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(text)
    )
    if original is None:
        return warc_format.format_record(fields, http_header + text)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original}>",
    }
    return warc_format.format_record(fields, http_header)
