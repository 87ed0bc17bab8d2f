"""The `.warc.zst` binary format: WARC 1.1 records (ISO 28500), each in its own Zstandard frame (RFC 8878).

An archive may start with a skippable frame containing the dictionary for all its frames, optionally compressed.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
# Skippable frames use the 16 magic numbers starting at this value, one of which identifies the dictionary frame.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
MAX_FRAME_HEADER_BYTES = 18
REPEATED_BYTE_BLOCK, RESERVED_BLOCK = 1, 3

SUPPORTED_VERSIONS = ("WARC/1.1", "WARC/1.0")
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
HEADER_TERMINATOR = b"\r\n\r\n"
SEARCH_BUFFER_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when an archive violates the Zstandard or WARC format."""


class WarcRecord(NamedTuple):
    """The record parsed from the frame at `offset`, with lowercase header names, or an `error` if it is unreadable."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def build_skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGIC) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def compute_labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's length and digest and omitting headers whose value is None."""
    headers = {
        **headers,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        SUPPORTED_VERSIONS[0],
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + HEADER_TERMINATOR + block + HEADER_TERMINATOR


def read_records(
    archive: BinaryIO, archive_size: int, max_record_bytes: int
) -> Iterator[WarcRecord]:
    """Stream an archive's records one at a time. On corrupt data, yield an error and resume at the next frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < archive_size:
        try:
            archive.seek(offset)
            magic, length = struct.unpack("<II", _read_exactly(archive, 8))
            if magic & ~0xF != SKIPPABLE_MAGIC:
                archive.seek(offset)
                yield WarcRecord(
                    offset,
                    *parse_record(
                        _decompress_frame(archive, decompressor, max_record_bytes)
                    ),
                )
            elif offset + 8 + length > archive_size:
                raise CorruptArchiveError("the archive ends within a frame")
            elif magic == DICTIONARY_MAGIC and offset == 0:
                decompressor = _load_dictionary_decompressor(
                    archive, length, max_record_bytes
                )
            else:
                archive.seek(offset + 8 + length)
            offset = archive.tell()
        except (CorruptArchiveError, zstandard.ZstdError) as exc:
            yield WarcRecord(offset, error=str(exc))
            offset = _find_next_frame(archive, offset + 1, archive_size)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into its headers and payload. For an HTTP message, the payload is the raw body."""
    raw_headers, _, rest = record.partition(HEADER_TERMINATOR)
    version, *lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if version not in SUPPORTED_VERSIONS:
        raise CorruptArchiveError("the frame does not begin with a WARC version")
    if not all(":" in line for line in lines):
        raise CorruptArchiveError("a header line has no colon")
    headers: dict[str, str] = {}
    for name, value in (line.split(":", 1) for line in lines):
        name, value = name.strip().lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")
    block = rest.removesuffix(HEADER_TERMINATOR)
    if len(block) == len(rest) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise CorruptArchiveError("the block does not end where content-length says")

    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(HEADER_TERMINATOR)[2] if is_http else block
    _verify_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _verify_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected_digest = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected_digest.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptArchiveError(f"the content does not match {name}")


def _load_dictionary_decompressor(
    archive: BinaryIO, length: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    start = archive.tell()
    is_compressed = archive.read(len(FRAME_MAGIC)) == FRAME_MAGIC
    archive.seek(start)
    if length > max_bytes:
        raise CorruptArchiveError(f"the dictionary has more than {max_bytes} bytes")
    dictionary = (
        _decompress_frame(archive, zstandard.ZstdDecompressor(), max_bytes)
        if is_compressed
        else _read_exactly(archive, length)
    )
    archive.seek(start + length)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress_frame(
    archive: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress one frame block by block, to locate its end and guard against decompression bombs."""
    start = archive.tell()
    header = archive.read(MAX_FRAME_HEADER_BYTES)
    if not header.startswith(FRAME_MAGIC):
        raise CorruptArchiveError("no Zstandard frame begins here")
    checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
    archive.seek(start)
    frame_decoder = decompressor.decompressobj()
    content = bytearray()
    is_last = False
    frame_decoder.decompress(
        _read_exactly(archive, zstandard.frame_header_size(header))
    )
    while not is_last:
        block_header = _read_exactly(archive, 3)
        header_bits = int.from_bytes(block_header, "little")
        is_last = header_bits & 1
        block_type = header_bits >> 1 & 3
        block_size = header_bits >> 3
        if block_type == RESERVED_BLOCK:
            raise CorruptArchiveError("a block of the frame has no valid type")
        bytes_to_read = (
            1 if block_type == REPEATED_BYTE_BLOCK else block_size
        ) + is_last * checksum_bytes
        content += frame_decoder.decompress(
            block_header + _read_exactly(archive, bytes_to_read)
        )
        if len(content) > max_bytes:
            raise CorruptArchiveError(f"the record has more than {max_bytes} bytes")
    return bytes(content)


def _read_exactly(archive: BinaryIO, length: int) -> bytes:
    content = archive.read(length)
    if len(content) < length:
        raise CorruptArchiveError("the archive ends within a frame")
    return content


def _find_next_frame(archive: BinaryIO, start: int, archive_size: int) -> int:
    for offset in range(start, archive_size, SEARCH_BUFFER_BYTES):
        archive.seek(offset)
        magic_idx = archive.read(SEARCH_BUFFER_BYTES + len(FRAME_MAGIC) - 1).find(
            FRAME_MAGIC
        )
        if magic_idx >= 0:
            return offset + magic_idx
    return archive_size
