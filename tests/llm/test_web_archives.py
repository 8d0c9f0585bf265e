"""Web archive tests on synthetic pages and archives, some of them deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import json
import random
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from squallcast.llm import queries
from squallcast.llm.warc_records import parse_record
from squallcast.llm.web_archives import (
    list_packages,
    read_records,
    resolve_revisits,
    write_packages,
)
from squallcast.llm.zip_directory import iter_members
from tests.llm.corpus import documents, sort_rows

PAGES_SCHEMA = "page_id long, url string, html string"
METADATA_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
FAKE_EOCD_COMMENT = (
    b"a comment with PK\x05\x06 and enough bytes after it to pass for a record"
)


def expected_metadata(rows, min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = [(row[0], (row[2] or "").encode()) for row in rows]
    expected = []
    for page_id, payload in payloads:
        first_id = min(
            (
                other_id
                for other_id, other in payloads
                if other == payload and other_id is not None
            ),
            default=None,
        )
        is_revisit = page_id != first_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", first_id) if is_revisit else ("response", None)),
            )
        )
    return expected


def resource_record(payload: bytes, *extra_headers: str) -> bytes:
    headers = [
        "WARC/1.0",
        "WARC-Type: resource",
        f"Content-Length: {len(payload)}",
        *extra_headers,
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def third_party_package(
    archive_compression: int = zipfile.ZIP_STORED, comment: bytes = FAKE_EOCD_COMMENT
) -> bytes:
    """Build a package as another tool might: a plain and a gzipped archive, with a deflated and a gzipped index."""

    def build_index(name: str, records: list[bytes]) -> bytes:
        entries = [
            {
                "filename": name,
                "offset": str(n * len(records[0])),
                "length": len(records[n]),
            }
            for n in (1, 0)
        ]
        return "".join(
            [
                "!meta 0 {}\n",
                *(f"example)/ 2020 {json.dumps(entry)}\n" for entry in entries),
            ]
        ).encode()

    plain = [resource_record(b"a"), resource_record(b"b")]
    gzipped = [gzip.compress(resource_record(text)) for text in (b"c", b"d")]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        package.writestr(
            "indexes/plain.cdxj", build_index("plâin.warc", plain), zipfile.ZIP_DEFLATED
        )
        package.writestr("archive/plâin.warc", b"".join(plain), archive_compression)
        package.writestr("archive/packed.warc.gz", b"".join(gzipped))
        package.writestr(
            "indexes/packed.cdx.gz",
            gzip.compress(build_index("packed.warc.gz", gzipped)),
        )
    return buffer.getvalue()


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_edge_case_pages_round_trip(spark, tmp_path, either_way, min_revisit_bytes):
    large_html = random.Random(8).randbytes(5 << 20).hex()
    rows = [
        (n, f"https://a.example/{n}", "same" if n % 2 else f"é {n}\r\n\r\nWARC/1.1")
        for n in range(-3, 40)
    ]
    rows += [
        (50, None, None),
        (51, "x", ""),
        (52, "a b\r\nc", large_html),
        (None, "y", "same"),
        (None, "z", "alone"),
    ]
    rows += [rows[0], rows[2], (4, "again", "another page with this id")]
    output_dir = tmp_path / "with space"
    packages = write_packages(
        documents(spark, rows, PAGES_SCHEMA),
        str(output_dir),
        min_revisit_bytes,
        records_per_package=9,
    )
    assert sum(row.records for row in packages.collect()) == len(rows)

    records = read_records(packages)
    expected = expected_metadata(rows, min_revisit_bytes)
    assert sort_rows(resolve_revisits(records).select(*METADATA_COLUMNS)) == sort_rows(
        expected
    )
    responses = (
        read_records(list_packages(spark, output_dir))
        .where("record_type = 'response'")
        .collect()
    )
    assert {bytes(row.payload).decode() for row in responses} == {
        row[2] or "" for row in rows
    }
    assert {row.url for row in responses if row.page_id in (50, 52)} == {
        None,
        "a%20b%0D%0Ac",
    }
    archives = [
        gzip.decompress(zipfile.ZipFile(path).read("archive/data.warc.gz"))
        for path in output_dir.iterdir()
    ]
    assert sum(
        archive.count(b"\r\nWARC-Record-ID: <urn:uuid:") for archive in archives
    ) == len(rows)


@pytest.mark.parametrize("zip64_from", [2**31, 10])
def test_iter_members_reads_zip_and_zip64_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    content = third_party_package()
    assert (b"PK\x06\x06" in content) == (zip64_from == 10)
    members = {member.name: member for member in iter_members(pa.BufferReader(content))}
    archive = members["archive/plâin.warc"]
    assert len(members) == 4 and content[
        archive.start : archive.start + archive.size
    ] == resource_record(b"a") + resource_record(b"b")


def test_corrupt_zip_yields_in_bounds_members_or_raises_value_error(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    content = third_party_package()
    for offset in range(len(content)):
        for corrupted in (
            content[:offset],
            content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :],
        ):
            try:
                assert all(
                    member.start + member.size <= len(corrupted)
                    for member in iter_members(pa.BufferReader(corrupted))
                )
            except ValueError:
                continue


def test_reads_third_party_packages_and_reports_corrupt_ones(spark, tmp_path):
    intact = third_party_package()
    files = {
        "whole.wacz": intact,
        "cut.wacz": intact[:-200],
        "deflated.zip": third_party_package(zipfile.ZIP_DEFLATED),
        "torn.wacz": intact.replace(b"WARC/1.0", b"XXXX/1.0", 1),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = read_records(list_packages(spark, tmp_path)).collect()
    payloads = {
        name: b"".join(
            sorted(row.payload or b"!" for row in rows if row.path.endswith(name))
        )
        for name in files
    }
    assert payloads == {
        "whole.wacz": b"abcd",
        "cut.wacz": b"!",
        "deflated.zip": b"!",
        "torn.wacz": b"!bcd",
    }


def test_unindexed_archives_are_scanned_sequentially(spark, tmp_path):
    payloads = [b"", random.Random(3).randbytes(200_000), b"WARC/1.0\r\n\r\n", b"last"]
    plain = [resource_record(payload) for payload in payloads]
    gzipped = b"".join(map(gzip.compress, plain))
    archives = {
        "plain": (b"".join(plain), payloads),
        "gzipped": (gzipped, payloads),
        "empty": (b"", []),
        "cut_plain": (b"".join(plain)[:-6], [*payloads[:3], None]),
        "cut_gzipped": (gzipped[:100_000], [b"", None]),
        "gzipped_as_one": (gzip.compress(b"".join(plain)), [None]),
        "beside_indexed": (gzipped, [*payloads, b"a", b"b", b"c", b"d"]),
    }
    (tmp_path / "beside_indexed.zip").write_bytes(third_party_package(comment=b""))
    for name, (content, _) in archives.items():
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "a") as package:
            package.writestr(
                "crawl.warc" if "plain" in name else "crawl.warc.gz", content
            )
    rows = read_records(list_packages(spark, tmp_path)).collect()
    assert all((row.payload is None) == bool(row.error) for row in rows)
    for name, (_, expected) in archives.items():
        assert Counter(
            row.payload for row in rows if row.path.endswith(f"/{name}.zip")
        ) == Counter(expected)


def test_parse_record_decodes_chunked_payload_and_verifies_digest():
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding:\r\n chunked\r\n\r\n2;x=y\r\nab\r\n1\r\nc\r\n0\r\n\r\n"
    headers = (
        "Content-Type: application/http",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'abc').hexdigest()}",
    )
    assert parse_record(resource_record(chunked, *headers)).payload == b"abc"
    with pytest.raises(ValueError, match="digest"):
        parse_record(resource_record(chunked.replace(b"ab", b"xy"), *headers))


def test_write_packages_handles_empty_input_and_rejects_non_empty_directory(
    spark, tmp_path
):
    empty_df = documents(spark, [], PAGES_SCHEMA)
    assert (
        resolve_revisits(
            read_records(write_packages(empty_df, str(tmp_path / "new")))
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_packages(empty_df, str(tmp_path))


def test_archive_round_trip_query_on_sample_pages(spark, small_dir):
    expected = expected_metadata(queries.read(spark, small_dir, "pages").collect())
    assert sort_rows(queries.archive_round_trip(spark, small_dir)) == sort_rows(
        expected
    )
