"""Read and write Zstandard-compressed WARC web archives (``.warc.zst``)."""

import io
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm import warc_format
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.corpus import with_row_keys
from tillhouse.llm.warc_format import CorruptArchiveError, FrameReader, Record
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import materialize

_RECORD_SCHEMA = """
    archive string, offset long, record_id string, record_type string, date string, url string, page_id string,
    refers_to_record string, refers_to_page string, payload_bytes long, payload_digest string, payload binary,
    problem string
"""
_BATCH_BYTES = 4 << 20
_GROUP_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 3,
    dictionary_bytes: int = 32 << 10,
    archive_megabytes: int = 128,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to archives in the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response record and the others become revisit records. Null ids sort lowest, and only one of a set of duplicate
    rows becomes the response. Null html is written as an empty payload, a null url as ``about:blank``, and other
    columns are ignored. Payloads are never truncated, and empty input produces archives with no records.

    Each archive holds up to roughly ``archive_megabytes`` of uncompressed records and has a compression dictionary
    trained on its first records. Spark commits the files, so task retries leave no partial output.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_page(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for index, group in enumerate(_batch_by_size(records, len, _GROUP_BYTES)):
            header = b""
            if index % archive_megabytes == 0:
                header, compressor = warc_format.begin_archive(
                    group, dictionary_bytes, compression_level
                )
            yield pa.record_batch(
                {"frames": [b"".join([header, *map(compressor.compress, group)])]}
            )

    # The text writer copies bytes verbatim and appends a separator to each row, so use a skippable frame as lineSep.
    frames_df = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        encode_frames, "frames binary"
    )
    writer = frames_df.select(F.col("frames").cast("string")).write.option(
        "maxRecordsPerFile", archive_megabytes
    )
    writer.text(path, compression="none", lineSep=warc_format.EMPTY_FRAME.decode())
    folder = Folder(pages.sparkSession, path)
    names = [
        name.removesuffix(".txt") for name in folder.names() if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(16) as pool:
        list(
            pool.map(lambda name: folder.move(f"{name}.txt", f"{name}.warc.zst"), names)
        )


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
    streamed: bool = False,
) -> DataFrame:
    """Read every ``*.warc.zst`` under ``path`` into one row per record, including its ``archive`` and ``offset``.

    Frames, mandatory headers, lengths and digests are validated. If ``strict``, corrupt data raises an error.
    Otherwise it yields a row with a ``problem`` and no record fields; reading resumes at the next record after a bad
    record, and at the next file after a bad frame.

    ``payload`` is the content block without any HTTP header. It is null for revisit records, which report the length
    and digest of the payload they refer to.

    By default Spark loads each archive into a task in full, which works on any storage but only up to 2 GB. If
    ``streamed``, the task opens it through Arrow's file systems instead and holds one record in memory at a time,
    regardless of archive size.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, archive in enumerate(batch["path"].to_pylist()):
                with (
                    _open(archive)
                    if streamed
                    else pa.BufferReader(batch["content"][index].as_buffer())
                ) as stream:
                    rows = _rows(archive, FrameReader(stream, max_record_bytes), strict)
                    for group in _batch_by_size(
                        rows,
                        lambda row: 512 + len(row.get("payload") or b""),
                        _BATCH_BYTES,
                    ):
                        yield pa.RecordBatch.from_pylist(group, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
        .load(path)
    )
    return files.select(["path"] if streamed else ["path", "content"]).mapInArrow(
        decode_archives, schema
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for revisits, its ``original``. Only duplicate payloads are joined."""
    payload = text_or_empty("html").cast("binary").alias("payload")
    df = with_row_keys(
        pages.select("page_id", F.col("url").cast("string"), payload), "page_id"
    )
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_digest = df.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    originals = by_digest.agg(
        F.max(F.struct("page_id", "key", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    joined = df.join(
        materialize(originals.where(F.col("copies") > 1).drop("copies")),
        "content",
        "left",
    )
    is_revisit = F.col("original.key") != F.col("key")
    return joined.withColumn("original", F.when(is_revisit, F.col("original"))).drop(
        "content"
    )


def _serialize_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = warc_format.sha1_base32(payload)

    def make_record_id(row: dict) -> str:
        return (
            f"<{uuid5(NAMESPACE_URL, ' '.join([date, digest, str(row['key'])])).urn}>"
        )

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(page["url"] or "about:blank"),
        "WARC-Page-ID": _escape_header_value(page["page_id"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": _escape_header_value(
                original["url"] or "about:blank"
            ),
            "WARC-Refers-To-Page-ID": _escape_header_value(original["page_id"]),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.serialize_record(
        fields, http_header.encode() + (b"" if original else payload)
    )


def _escape_header_value(value: object) -> str | None:
    """Percent-encode characters that are invalid in a URI, so that a value cannot terminate its header line."""
    return None if value is None else quote(str(value), safe="%:/?#[]@!$&'()*+,;=")


def _rows(archive: str, reader: FrameReader, strict: bool) -> Iterator[dict]:
    def handle_corruption(error: CorruptArchiveError) -> dict:
        if strict:
            raise CorruptArchiveError(
                f"{archive}, byte {reader.offset}: {error}"
            ) from error
        return {"archive": archive, "offset": reader.offset, "problem": str(error)}

    try:
        for frame in reader:
            try:
                yield {
                    "archive": archive,
                    "offset": reader.offset,
                    **_record_to_row(warc_format.parse_record(frame)),
                }
            except CorruptArchiveError as error:
                if strict:
                    raise
                yield handle_corruption(error)
    except CorruptArchiveError as error:
        yield handle_corruption(error)


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        length = warc_format.parse_header(http_header)[1].get("content-length", "")
        size = int(length) if length.isdecimal() and len(length) < 19 else None
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = warc_format.sha1_base32(payload)
        # Writers disagree on whether the digest covers transfer encoding, and truncated records have partial payloads.
        is_verifiable = (
            b"transfer-encoding" not in http_header.lower()
            and "warc-truncated" not in fields
        )
        if is_verifiable and fields.get("warc-payload-digest") != f"sha1:{digest}":
            warc_format.verify_digest(fields, "warc-payload-digest", payload)
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": fields.get("warc-page-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to_page": fields.get("warc-refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _open(uri: str) -> BinaryIO:
    filesystem, path = pyarrow.fs.FileSystem.from_uri(
        quote(uri, safe=":/@").replace("s3a://", "s3://", 1)
    )
    return filesystem.open_input_stream(
        path, compression=None, buffer_size=io.DEFAULT_BUFFER_SIZE << 9
    )


def _batch_by_size(
    items: Iterator, get_size: Callable[..., int], target_bytes: int
) -> Iterator[list]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += get_size(item)
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
