"""Tests for WARC archives: lossless round trips and deliberately corrupted synthetic files."""

import base64
import hashlib
import struct

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import make_edge_case_rows, prose
from tillhouse.llm import queries
from tillhouse.llm.warc import read_archives, write_archives

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def record(
    text,
    length=None,
    version="WARC/1.0",
    date="WARC-Date: 2024-01-01T00:00:00Z\r\n",
    more="",
):
    header = f"{version}\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\n{date}{more}"
    return f"{header}Content-Length: {length or len(text.encode())}\r\n\r\n{text}\r\n\r\n".encode()


def test_query_returns_record_metadata_for_every_page(spark, medium_dir, stored):
    expected = [
        (n, len(page.encode()), digest(page), "response", None)
        for n, page in stored("pages", "page_id", "html")
    ]
    assert_same_rows(queries.warc_round_trip(spark, medium_dir), expected)


def test_archive_has_leading_dictionary_and_one_frame_per_record(spark, tmp_path):
    pages = spark.createDataFrame(
        [(n, f"https://a.example/{n}", prose(n, 200)) for n in range(300)], PAGES_SCHEMA
    )
    write_archives(pages.coalesce(1), str(tmp_path / "out"))
    (path,) = tmp_path.glob("out/*.warc.zst")
    data = path.read_bytes()
    magic, size = struct.unpack_from("<II", data)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    )
    assert magic == 0x184D2A5D
    rows = read_archives(spark, str(tmp_path / "out")).collect()
    assert len({row.record_id for row in rows}) == 300
    for row in rows:
        frame = decompressor.decompressobj().decompress(data[row.offset :])
        assert frame.startswith(b"WARC/1.1\r\n") and frame.endswith(
            prose(int(row.page_id), 200).encode() + b"\r\n\r\n"
        )


def test_large_partition_is_split_into_multiple_archives(spark, tmp_path):
    rows = [(n, f"https://a.example/{n}", prose(n, 50) * 40) for n in range(450)]
    write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
        archive_megabytes=2,
    )
    records = read_archives(spark, str(tmp_path / "out"))
    assert_same_rows(
        records.select(
            F.col("page_id").cast("long"), "url", F.col("payload").cast("string")
        ),
        rows,
    )
    sizes = [
        size
        for _, size in collect_rows(records.groupBy("archive").sum("payload_bytes"))
    ]
    assert len(sizes) > 2 and max(sizes) < 2.1 * 2**20


def test_duplicate_payloads_meeting_min_size_become_revisits_of_max_id(spark, tmp_path):
    rows = [
        (1, "u", "same"),
        (9, "v", "same"),
        (None, "w", "same"),
        (10, "x", "same"),
        (3, "y", "é."),
        (4, "z", "é."),
    ]
    write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        str(tmp_path / "out"),
        min_revisit_bytes=4,
    )
    records = read_archives(spark, str(tmp_path / "out"))
    expected = [(n, "revisit", "10", 4, digest("same")) for n in ("1", "9", None)]
    expected += [("10", "response", None, 4, digest("same"))] + [
        (n, "response", None, 3, digest("é.")) for n in "34"
    ]
    assert_same_rows(
        records.select(
            "page_id",
            "record_type",
            "refers_to_page",
            "payload_bytes",
            "payload_digest",
        ),
        expected,
    )
    assert_same_rows(
        records.select("refers_to_record").dropna().distinct(),
        records.filter("page_id = 10").select("record_id"),
    )


def test_handles_edge_cases_column_collisions_and_empty_input(spark, tmp_path):
    rows = [
        (n, "https://a.example/é\r\nWARC-Type: forged", text)
        for n, text in make_edge_case_rows()
    ]
    rows.append((20, None, "\r\n\r\nWARC/1.1\r\n\r\n"))
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {name: F.lit(1) for name in ("payload", "key", "original")}
    )
    write_archives(pages, str(tmp_path / "out"))
    records = read_archives(spark, str(tmp_path / "out"))
    metadata = records.select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest"
    )
    assert_same_rows(
        metadata, [(n, len((text or "").encode()), digest(text)) for n, _, text in rows]
    )
    responses = records.filter("record_type = 'response'").select(
        F.col("payload").cast("string")
    )
    assert_same_rows(responses, {(text or "",) for *_, text in rows})
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()


def test_whole_file_and_streamed_reads_report_corruption_identically(spark, tmp_path):
    dictionary = zstandard.train_dictionary(
        2000, [record(prose(n, 50)) for n in range(100)]
    )
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    compress_with_dictionary = zstandard.ZstdCompressor(3, dictionary).compress
    valid_frame = compress(record("good"))
    invalid_records = [
        record("x", length=5),
        record("x", version="HTTP/1.1"),
        record("x", date=""),
        record("x") * 2,
        record("x", more=f"WARC-Block-Digest: sha1:{digest('y')}\r\n"),
        record("x", more=f"WARC-Payload-Digest: sha1:{digest('y')}\r\n"),
    ]
    files = {
        "raw dictionary": (
            dictionary_frame + compress_with_dictionary(record("good")) * 2,
            "gg",
        ),
        "no_dictionary": (compress_with_dictionary(record("good")), "!"),
        "late_dictionary": (valid_frame + dictionary_frame + valid_frame, "g!"),
        "cut": (valid_frame + valid_frame[:-3], "g!"),
        "checksum": (valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]), "!"),
        "text": (b"not an archive", "!"),
        "records": (b"".join(map(compress, invalid_records)) + valid_frame, "!!!!!!g"),
        "too_large": (compress(record("x" * 20_000)), "!"),
    }
    for name, (content, _) in files.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    options = {"strict": False, "max_record_bytes": 10_000}
    rows = sorted(read_archives(spark, str(tmp_path), **options).collect())
    for name, (_, expected) in files.items():
        archive_rows = [
            row for row in rows if row.archive.endswith(f"/{name}.warc.zst")
        ]
        assert (
            "".join(
                "!" if row.problem else row.payload.decode()[0] for row in archive_rows
            )
            == expected
        ), name
    assert (
        sorted(
            collect_rows(read_archives(spark, str(tmp_path), streamed=True, **options))
        )
        == rows
    )
    with pytest.raises(PythonException, match=f"cut.warc.zst, byte {len(valid_frame)}"):
        read_archives(spark, str(tmp_path / "cut.warc.zst")).collect()
