"""The Zstandard WARC binary format: a dictionary in a leading skippable frame, then one frame per record."""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Magic numbers defined by the Zstandard and Zstandard WARC formats.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE_MAGIC_SUFFIX = b"\x2a\x4d\x18"
_DICTIONARY_FRAME_MAGIC = b"\x5d" + _SKIPPABLE_MAGIC_SUFFIX
EMPTY_FRAME = b"\x50" + _SKIPPABLE_MAGIC_SUFFIX + bytes(4)

_MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_DOUBLE_CRLF = b"\r\n\r\n"
_READ_BYTES = 16 << 10


class CorruptArchiveError(Exception):
    """Raised when an archive does not conform to the Zstandard WARC format."""


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` fields and adding the length and digest of its block."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def begin_archive(
    samples: Sequence[bytes], dictionary_bytes: int, compression_level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Return an archive's dictionary frame and record compressor. With too few samples, no dictionary is used."""
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, list(samples), k=200, d=8, level=compression_level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(compression_level, write_checksum=True)
    compressed_dictionary = zstandard.compress(dictionary.as_bytes(), compression_level)
    header = (
        _DICTIONARY_FRAME_MAGIC
        + struct.pack("<I", len(compressed_dictionary))
        + compressed_dictionary
    )
    return header, zstandard.ZstdCompressor(
        compression_level, dictionary, write_checksum=True
    )


class FrameReader:
    """Iterates over the decompressed frames of a stream. ``offset`` is the byte offset of the current frame."""

    def __init__(self, stream: BinaryIO, max_record_bytes: int):
        self.offset = 0
        self._stream = stream
        self._max_record_bytes = max_record_bytes
        self._unread = b""
        self._fetched = 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        while self._fill(1):
            self.offset = self._fetched - len(self._unread)
            magic = self._take(4)
            try:
                if magic == _FRAME_MAGIC:
                    yield self._frame(decompressor)
                elif magic[1:] == _SKIPPABLE_MAGIC_SUFFIX and magic[0] >> 4 == 5:
                    content = self._take(struct.unpack("<I", self._take(4))[0])
                    if magic == _DICTIONARY_FRAME_MAGIC:
                        decompressor = self._with_dictionary(content)
                else:
                    raise CorruptArchiveError("no Zstandard frame starts here")
            except zstandard.ZstdError as error:
                raise CorruptArchiveError(str(error)) from error

    def _with_dictionary(self, content: bytes) -> zstandard.ZstdDecompressor:
        if self.offset:
            raise CorruptArchiveError("a dictionary may only lead the file")
        if content.startswith(_FRAME_MAGIC):
            content = (
                zstandard.ZstdDecompressor()
                .stream_reader(content)
                .read(min(self._max_record_bytes, 1 << 24))
            )
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))

    def _frame(self, decompressor: zstandard.ZstdDecompressor) -> bytes:
        decoder, size = decompressor.decompressobj(), 0
        chunks = [decoder.decompress(_FRAME_MAGIC)]
        while not decoder.eof:
            if not self._fill(1):
                raise CorruptArchiveError("the file ends inside a frame")
            chunks.append(decoder.decompress(self._unread))
            self._unread = decoder.unused_data
            size += len(chunks[-1])
            if size > self._max_record_bytes:
                raise CorruptArchiveError(
                    f"a frame holds more than {self._max_record_bytes} bytes"
                )
        return b"".join(chunks)

    def _fill(self, size: int) -> bool:
        while len(self._unread) < size and (
            chunk := self._stream.read(max(_READ_BYTES, size - len(self._unread)))
        ):
            self._unread += chunk
            self._fetched += len(chunk)
        return len(self._unread) >= size

    def _take(self, size: int) -> bytes:
        if size > self._max_record_bytes or not self._fill(size):
            raise CorruptArchiveError("the file ends inside a frame")
        data, self._unread = self._unread[:size], self._unread[size:]
        return data


def parse_record(frame: bytes) -> Record:
    """Parse the single record in a frame, validating its version, mandatory fields, length and block digest."""
    header, _, body = frame.partition(_DOUBLE_CRLF)
    version, fields = parse_header(header)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptArchiveError("the frame does not start with a WARC version")
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise CorruptArchiveError(f"the header lacks {', '.join(missing)}")
    block = body.removesuffix(_DOUBLE_CRLF)
    if len(block) == len(body) or fields["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise CorruptArchiveError(
            "the record does not end where its Content-Length says"
        )
    verify_digest(fields, "warc-block-digest", block)
    return Record(fields, block)


def parse_header(header: bytes) -> tuple[str, dict[str, str]]:
    """Parse a WARC or HTTP header into its first line and its fields, keyed by lowercase name."""
    first_line, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return first_line, {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def verify_digest(fields: Mapping[str, str], field_name: str, data: bytes) -> None:
    """Verify ``data`` against the base32 or hex digest in ``field_name``. Skip missing or unsupported digests."""
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptArchiveError(f"the {field_name} does not match")
