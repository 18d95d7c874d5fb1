import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendlake.llm import archive_reader, warc, zip_directory
from lendlake.llm.archive_reader import find_archives, read_index, read_records
from lendlake.llm.archive_writer import write_archives
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_multiset

PAGES_SCHEMA = "page_id long, url string, html string"


def make_third_party_record(url, body):
    """Build a synthetic WARC record in the style of a third-party crawler."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: {url}\r\nNote: two\r\n lines\r\n"
    return f"{header}Content-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 8])
def test_lists_members_of_zip_and_zip64_archives(zip64_limit):
    contents = {
        "empty": b"",
        "a/é.warc": b"stored" * 10,
        "packed": bytes(range(256)) * 20_000,
    }
    buffer = io.BytesIO()
    with patch("zipfile.ZIP64_LIMIT", zip64_limit), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        archive.comment = (
            b"PK\x05\x06 is only a comment, though it is long enough for a record"
        )
        for name, content in contents.items():
            archive.writestr(
                name, content, zipfile.ZIP_DEFLATED if name == "packed" else None
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_limit == 8)

    file = pa.BufferReader(buffer.getvalue())
    assert contents == {
        m.name: zip_directory.open_range(file, m.offset, m.length, m.method).read()
        for m in zip_directory.list_members(file)
    }


def test_pages_round_trip_and_large_duplicates_become_revisits(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    warc_like = "\r\n\r\nWARC/1.1\r\n" * 400_000
    cases = [
        (1, "http://a.test/1", large, "revisit", 3),
        (None, "http://a.test/ line\r\nbreak", large, "revisit", 3),
        (3, "http://a.test/3", large, "response", None),
        (3, "http://a.test/3", large, "response", None),
        (4, None, small, "response", None),
        (5, "", small, "response", None),
        (6, "http://a.test/é", None, "response", None),
        (0, "http://a.test/7", "", "response", None),
        (8, "http://a.test/8", warc_like, "response", None),
    ]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    manifest = write_archives(pages, str(tmp_path / "with space"), archive_records=2)
    records = archive_reader.resolve_revisits(
        read_records(read_index(manifest)), "payload"
    )
    assert collect_multiset(
        records, "page_id", "payload", "record_type", "refers_to"
    ) == Counter(
        (page_id, (html or "").encode(), kind, target)
        for page_id, _, html, kind, target in cases
    )

    archive_paths = list(tmp_path.glob("with space/*.wacz"))
    assert len(archive_paths) == manifest.count() >= 5
    with zipfile.ZipFile(archive_paths[0]) as archive:
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(archive.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"


def test_reads_only_selected_byte_ranges(spark, tmp_path):
    pages = table(
        spark, PAGES_SCHEMA, [(n, f"http://a.test/{n}", f"page {n}") for n in range(9)]
    )
    index = read_index(write_archives(pages.coalesce(1), str(tmp_path / "out")))
    is_corrupt = F.col("url") == "http://a.test/1"
    # Deliberately corrupt one record so that any read of it fails.
    entry = index.filter(is_corrupt).first()
    with next(tmp_path.glob("out/*.wacz")).open("r+b") as file:
        file.seek(entry.offset)
        file.write(b"?" * entry.length)

    valid_index = index.filter(~is_corrupt)
    actual = collect_multiset(
        read_records(valid_index.union(valid_index), split_bytes=1000), "page_id"
    )
    assert actual == Counter((n,) for n in range(9) if n != 1)
    with pytest.raises(Exception, match=r"cannot read .*\.wacz"):
        read_records(index).collect()


def test_reads_third_party_archives_with_or_without_index(spark, tmp_path):
    indexed_warc = gzip.compress(make_third_party_record("u:1", "one"))
    entry = {
        "url": "u:1",
        "filename": "a.warc.gz",
        "offset": "0",
        "length": str(len(indexed_warc)),
    }
    index_text = f"!meta 0 {{}}\nu:1 20240101000000 {json.dumps(entry)}\n"
    with zipfile.ZipFile(tmp_path / "crawl.wacz", "w") as archive:
        archive.writestr("indexes/index.cdx.gz", gzip.compress(index_text.encode()))
        archive.writestr("archive/a.warc.gz", indexed_warc)
        archive.writestr(
            "archive/b.warc",
            make_third_party_record("u:2", "") + make_third_party_record("u:3", "3"),
        )
        archive.writestr(
            "archive/c.warc",
            make_third_party_record("u:4", "four"),
            zipfile.ZIP_DEFLATED,
        )
    records = read_records(read_index(find_archives(spark, str(tmp_path))))
    expected = [("u:1", b"one"), ("u:2", b""), ("u:3", b"3"), ("u:4", b"four")]
    assert collect_multiset(records, "url", "payload") == Counter(expected)


def test_resolves_revisit_by_digest_when_record_id_is_missing(spark):
    cases = [
        (1, "response", "<a>", "sha1:X", None, "x", "x", None),
        (2, "response", "<b>", "sha1:X", None, "x", "x", None),
        (3, "response", None, None, None, "y", "y", None),
        (4, "revisit", "<d>", "sha1:X", "<a>", "", "x", 1),
        (5, "revisit", "<e>", "sha1:X", None, "", "x", 2),
        (6, "revisit", "<f>", "sha1:Z", None, "", None, None),
        (7, "revisit", "<g>", None, None, "", None, None),
    ]
    column_names = (
        "record_type",
        "record_id",
        "declared_digest",
        "refers_to_record",
        "target",
    )
    schema = ", ".join(["page_id long", *(f"{name} string" for name in column_names)])
    records = table(spark, schema, [case[:6] for case in cases])
    resolved = archive_reader.resolve_revisits(records, "target")
    expected = Counter((case[0], *case[6:]) for case in cases)
    assert collect_multiset(resolved, "page_id", "target", "refers_to") == expected


@pytest.mark.parametrize(
    ("header", "body", "payload"),
    [
        (
            "Transfer-Encoding: chunked",
            "3\r\n0\r\n\r\n2;a=b\r\nok\r\n0\r\n\r\n",
            "0\r\nok",
        ),
        ("transfer-encoding:Chunked", "A\n0123456789\n0\nTrailer: 1\n\n", "0123456789"),
        ("Transfer-Encoding: chunked", "joined already", None),
        ("Transfer-Encoding: chunked", "f" * 40 + "\r\ncut off", None),
        ("Server: chunked", "2\r\nok\r\n0\r\nTransfer-Encoding: chunked\r\n\r\n", None),
    ],
)
def test_decodes_complete_chunked_bodies_and_leaves_others_unchanged(
    header, body, payload
):
    # All responses, including the malformed ones, are synthetic.
    message = f"HTTP/1.1 200 OK\r\n{header}\r\n\r\n{body}".encode()
    record = warc.format_record({"Content-Type": "application/http"}, message)
    ((_, actual),) = warc.parse_records(io.BytesIO(record))
    assert actual.decode() == (payload or body)


@pytest.mark.parametrize("data", [b"", b"PK\x03\x04 and then cut off" * 5])
def test_rejects_file_without_central_directory(data):
    with pytest.raises(ValueError, match="no ZIP directory"):
        zip_directory.list_members(pa.BufferReader(data))
