"""Write web pages as indexed WARC records in ZIP packages (WACZ), deduplicating payloads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import posixpath
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm import warc, zip_directory
from lendlake.llm.batches import configure_workers
from lendlake.llm.scratch import materialize
from lendlake.operators.joins import lookup_join
from lendlake.sources import storage

_WARC_NAME = "data.warc.gz"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_LIST_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_records: int = 100_000,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Returns a manifest of ``archive`` paths and ``records`` counts, also saved to
    ``folder/manifest``. It lists only files from committed task attempts, so an archive orphaned
    by a lost executor is never read.

    The payload is the full HTML in UTF-8, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the largest ID is written as a response and the rest as
    revisit records. Rows tied for that ID are all responses, and null IDs sort lowest. Duplicate
    input rows each get a record. A null or empty URL becomes ``about:blank``, and URL characters
    not allowed in a header are percent-encoded. Other columns are ignored, and empty input
    produces no archives.
    """
    spark = pages.sparkSession
    configure_workers(spark)
    folder = storage.qualify_path(spark, folder)
    captured_at = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    duplicates = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for first_page in page_iter:
            archive = storage.join(folder, f"{uuid.uuid4().hex}.wacz")
            archive_pages = chain([first_page], islice(page_iter, archive_records - 1))
            count = _write_archive(archive, archive_pages, captured_at)
            yield pa.record_batch({"archive": [archive], "records": [count]})

    manifest = lookup_join(hashed_pages, duplicates, ["content"]).mapInArrow(
        write_partition, "archive string, records long"
    )
    return materialize(manifest, storage.join(folder, "manifest"))


def _write_archive(archive: str, pages: Iterable[dict], captured_at: datetime) -> int:
    entries: list[dict] = []
    timestamp = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def iter_compressed_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record, entry = _build_record(page, timestamp)
            # Compress each record as a separate gzip stream to allow random access.
            compressed = gzip.compress(record, compresslevel=3, mtime=0)
            entries.append({**entry, "offset": offset, "length": len(compressed)})
            offset += len(compressed)
            yield compressed

    file_system, path = zip_directory.resolve_filesystem(archive)
    file_system.create_dir(posixpath.dirname(path))
    with (
        file_system.open_output_stream(path, buffer_size=1 << 20) as file,
        zipfile.ZipFile(file, "w") as zip_file,
    ):
        resources = [
            _add_member(zip_file, f"archive/{_WARC_NAME}", iter_compressed_records())
        ]
        index = sorted(warc.format_index_line(captured_at, entry) for entry in entries)
        resources.append(_add_member(zip_file, "indexes/index.cdxj", index))
        page_list = [
            _PAGE_LIST_HEADER,
            *({"url": entry["url"], "ts": timestamp} for entry in entries),
        ]
        lines = (f"{json.dumps(page)}\n".encode() for page in page_list)
        resources.append(_add_member(zip_file, "pages/pages.jsonl", lines))
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(descriptor))
    return len(entries)


def _add_member(zip_file: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    digest = hashlib.sha256()
    with zip_file.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            member.write(chunk)
    return {
        "name": posixpath.basename(path),
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": zip_file.getinfo(path).file_size,
    }


def _build_record(page: dict, timestamp: str) -> tuple[bytes, dict]:
    """Build the WARC record and index entry for a page."""

    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['content']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"

    payload = page["payload"]
    is_revisit = page["original"] not in (None, page["page_id"])
    url = quote(page["url"] or b"about:blank", safe=string.punctuation)
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "WARC-Profile": warc.REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "Lendlake-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    record = warc.format_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )
    mime = "warc/revisit" if is_revisit else "text/html"
    entry = {
        "url": url,
        "mime": mime,
        "status": 200,
        "digest": digest,
        "filename": _WARC_NAME,
    }
    return record, entry
