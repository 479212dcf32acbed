"""Serialize and parse WARC records and their Zstandard container (one frame per record)."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

from tallyhouse.llm.file_bytes import FileBytes

Archive = bytes | FileBytes

# Skippable frame magic numbers vary in their lowest four bits; one marks the dictionary frame.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DICTIONARY_BYTES = 32 * 1024

_BLANK_LINE = b"\r\n\r\n"
_SKIPPABLE_HEADER = "<II"
_READ_BYTES = 4096

# From the Zstandard frame format (RFC 8878).
_MAX_FRAME_HEADER_BYTES = 18
_BLOCK_HEADER_BYTES = 3
_CHECKSUM_BYTES = 4
_RLE_BLOCK_TYPE = 1


class ArchiveError(ValueError):
    """Raised when part of an archive is corrupt or malformed."""


class Record(NamedTuple):
    """A parsed record: its WARC and HTTP headers, keyed by lowercase name, and its payload."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def skippable_header(size: int, magic: int = SKIPPABLE_MAGIC) -> bytes:
    """Build a skippable frame header, which makes decompressors skip the next `size` bytes."""
    return struct.pack(_SKIPPABLE_HEADER, magic, size)


def start_archive(samples: Sequence[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records and return the dictionary frame and a compressor.

    If there are too few samples to train on, the frame is empty and no dictionary is used.
    """
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=256, d=8
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return (
        skippable_header(len(compressed_dict), DICTIONARY_MAGIC) + compressed_dict,
        compressor,
    )


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize header fields and a content block as a WARC record, adding ``Content-Length``."""
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    return (
        "\r\n".join([VERSIONS[-1], *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def read_archive(
    archive: Archive, max_record_bytes: int, start: int = 0, stop: int | None = None
) -> Iterator[tuple[int, int, Record | ArchiveError]]:
    """Yield each frame's start offset, end offset and record, or the error for that byte range.

    After a frame that cannot be decoded, reading resumes at the next frame magic number.
    `start` and `stop` limit reading to the frames between two offsets from `find_split_points`.
    """
    stop = len(archive) if stop is None else stop
    try:
        decompressor = _load_dictionary(archive, max_record_bytes)
    except ArchiveError as error:
        yield start, stop, ArchiveError(f"dictionary: {error}")
        return
    while start < stop:
        end = None
        try:
            if not (end := _find_skippable_end(archive, start)):
                content, end = _decode_frame(
                    decompressor, archive, start, max_record_bytes
                )
                yield start, end, parse_record(content)
        except ArchiveError as error:
            end = end or _find_next_frame(archive, start)
            yield start, end, error
        start = end


def find_split_points(
    archive: Archive, split_bytes: int, max_record_bytes: int
) -> list[int]:
    """Return frame offsets about `split_bytes` apart, including the archive's start and end.

    Frames are skipped using their block sizes, and decoded only if that does not land on another
    frame. Scanning for the magic number would also match inside a record with a nested archive.
    """
    try:
        decompressor = _load_dictionary(archive, max_record_bytes)
    except ArchiveError:
        return [0, len(archive)]
    split_points, start = [0], 0
    while start < len(archive):
        try:
            end = _find_skippable_end(archive, start) or _find_frame_end(archive, start)
            end = (
                end or _decode_frame(decompressor, archive, start, max_record_bytes)[1]
            )
        except ArchiveError:
            end = _find_next_frame(archive, start)
        else:
            if start - split_points[-1] >= split_bytes:
                split_points.append(start)
        start = end
    return [*split_points, len(archive)]


def parse_record(content: bytes) -> Record:
    """Parse one record, validating its version, mandatory fields, length and digests."""
    header, _, rest = content.partition(_BLANK_LINE)
    version, *lines = _unfold_header_lines(header)
    if version not in VERSIONS:
        raise ArchiveError("no WARC version line")
    if not all(":" in line for line in lines):
        raise ArchiveError("malformed header line")
    fields = _parse_header_fields(lines)
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise ArchiveError(f"missing {', '.join(missing)}")
    if not rest.endswith(_BLANK_LINE):
        raise ArchiveError("no end of record")
    block = rest.removesuffix(_BLANK_LINE)
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise ArchiveError("wrong content-length")

    http_fields, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        http_fields = _parse_header_fields(_unfold_header_lines(http_header)[1:])
    _check_digest(fields, "warc-block-digest", block)
    # Revisit, truncated and transfer-encoded records don't store the digested payload verbatim.
    is_truncated_or_encoded = (
        "warc-truncated" in fields or "transfer-encoding" in http_fields
    )
    if fields["warc-type"] != "revisit" and not is_truncated_or_encoded:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, http_fields, payload)


def _load_dictionary(archive: Archive, max_bytes: int) -> zstandard.ZstdDecompressor:
    """Create a decompressor using the raw or compressed dictionary in the first frame, if any."""
    default_decompressor = zstandard.ZstdDecompressor()
    if int.from_bytes(archive[:4], "little") != DICTIONARY_MAGIC:
        return default_decompressor
    dict_bytes = archive[
        struct.calcsize(_SKIPPABLE_HEADER) : _find_skippable_end(archive, 0)
    ]
    if dict_bytes.startswith(zstandard.FRAME_HEADER):
        dict_bytes, _ = _decode_frame(default_decompressor, dict_bytes, 0, max_bytes)
    try:
        return zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dict_bytes)
        )
    except zstandard.ZstdError as error:
        raise ArchiveError(str(error)) from error


def _find_skippable_end(archive: Archive, start: int) -> int | None:
    """Return the end offset of the skippable frame at `start`, or None if there is none."""
    content_start = start + struct.calcsize(_SKIPPABLE_HEADER)
    if content_start > len(archive):
        raise ArchiveError("cut off")
    magic, size = struct.unpack(_SKIPPABLE_HEADER, archive[start:content_start])
    if magic & ~0xF != SKIPPABLE_MAGIC:
        return None
    if content_start + size > len(archive):
        raise ArchiveError("cut off")
    return content_start + size


def _find_frame_end(archive: Archive, start: int) -> int | None:
    """Compute a frame's end offset from its block sizes; return None if no frame starts there."""
    frame_header = archive[start : start + _MAX_FRAME_HEADER_BYTES]
    try:
        has_checksum = zstandard.get_frame_parameters(frame_header).has_checksum
        end = start + zstandard.frame_header_size(frame_header)
    except zstandard.ZstdError as error:
        raise ArchiveError(str(error)) from error
    is_last = False
    while not is_last:
        block_header = int.from_bytes(
            archive[end : end + _BLOCK_HEADER_BYTES], "little"
        )
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        end += _BLOCK_HEADER_BYTES + (
            1 if block_type == _RLE_BLOCK_TYPE else block_size
        )
        if end > len(archive):
            return None
    end += _CHECKSUM_BYTES * has_checksum
    magic = int.from_bytes(archive[end : end + 4], "little")
    return (
        end
        if magic == zstandard.MAGIC_NUMBER or magic & ~0xF == SKIPPABLE_MAGIC
        else None
    )


def _find_next_frame(archive: Archive, start: int) -> int:
    """Return the offset of the next frame magic number after `start`, or the archive's length."""
    offset = archive.find(zstandard.FRAME_HEADER, start + 1)
    return len(archive) if offset < 0 else offset


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor,
    archive: Archive,
    start: int,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at `start` and return its content and end offset.

    Zstandard validates the frame's size and checksum.
    """
    content, end = bytearray(), start
    try:
        stream = decompressor.decompressobj()
        while not stream.eof:
            if not (chunk := archive[end : end + _READ_BYTES]):
                raise ArchiveError("cut off")
            content += stream.decompress(chunk)
            end += len(chunk)
            if len(content) > max_bytes:
                raise ArchiveError(f"larger than {max_bytes} bytes")
    except zstandard.ZstdError as error:
        raise ArchiveError(str(error)) from error
    return bytes(content), end - len(stream.unused_data)


def _unfold_header_lines(header: bytes) -> list[str]:
    """Split a header into lines, joining each continuation line to the previous line."""
    return (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )


def _parse_header_fields(lines: list[str]) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def _check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    """Verify `content` against a hex or Base32 digest field. Unknown algorithms are skipped."""
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected == digest.hex():
            return
        if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
            "="
        ):
            raise ArchiveError(f"wrong {field_name}")
