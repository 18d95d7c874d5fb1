"""Read WARC records from ZIP packages (WACZ) by byte range, without extracting the archives.

:func:`read_index` returns one row per record. Filter the index, for example by URL, and
:func:`read_records` fetches only the remaining ranges, splitting each archive across tasks.
A corrupt archive fails the job with an error that includes its path. Empty input yields no rows.
"""

from __future__ import annotations

import gzip
import posixpath
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.llm import warc, zip_directory
from lendlake.llm.batches import BATCH_BYTES, configure_workers
from lendlake.llm.documents import unique_column_name
from lendlake.llm.scratch import materialize
from lendlake.operators.dedupe import keep_latest

INDEX_SCHEMA = (
    "archive string, url string, mime string, offset long, length long, method int"
)
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured string, "
    "declared_digest string, refers_to_record string, payload binary"
)

_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_ROW_BYTES = 512


def find_archives(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list ``archive`` paths in a folder. For archives we wrote, prefer the manifest."""
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    reader = spark.read.format("binaryFile").options(**options)
    return reader.load(folder).select(F.col("path").alias("archive"))


def read_index(archives: DataFrame) -> DataFrame:
    """Read record locations from the directory and indexes of each distinct, non-null ``archive``.

    A WARC member that is unindexed or ZIP-compressed does not support random access, so it is
    returned as a single row that spans the whole member and has a null URL.
    """
    paths = archives.select("archive").dropna()
    return _map_archives(
        paths.repartition(_num_partitions(paths), "archive").distinct(),
        _locate_records,
        INDEX_SCHEMA,
    )


def read_records(index: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Read each record referenced by ``index`` once and in full, regardless of its size.

    Work is partitioned into splits of ``split_bytes``, and adjacent records are fetched
    together. Missing headers are null, and revisit records have an empty payload.
    """
    byte_ranges = index.select("archive", "offset", "length", "method").dropna()
    split_id = F.floor(F.col("offset") / split_bytes)
    partitioned = byte_ranges.repartition(
        _num_partitions(byte_ranges), "archive", split_id
    )
    return _map_archives(
        partitioned.sortWithinPartitions("archive", "offset"),
        _fetch_records,
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Copy ``columns`` to each revisit from its original, whose page ID is added as ``refers_to``.

    ``refers_to`` is null for other record types. If the original is not in ``records``, both it and
    the copied columns are null. A revisit with no ``refers_to_record`` is matched on
    ``declared_digest``. If several records match, the one with the largest page ID is used.
    """
    records = materialize(records.drop("refers_to"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    join_key = unique_column_name(records, "target")
    non_revisits = records.filter(~is_revisit)
    revisits = records.filter(is_revisit)
    revisits = revisits.withColumn(
        join_key, F.coalesce("refers_to_record", "declared_digest")
    )

    lookup_keys = F.explode(F.array("record_id", "declared_digest")).alias(join_key)
    candidates = non_revisits.select(
        lookup_keys, F.col("page_id").alias("refers_to"), *columns
    )
    referenced = candidates.join(
        materialize(revisits.select(join_key).distinct()), join_key, "left_semi"
    )
    originals = materialize(keep_latest(referenced, [join_key], ["refers_to"]))
    resolved = revisits.drop(*columns).join(originals, join_key, "left").drop(join_key)
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _locate_records(file: pa.NativeFile, rows: Iterable[dict]) -> Iterator[dict]:
    (archive_row,) = rows
    members = zip_directory.list_members(file)
    warcs = [member for member in members if member.name.endswith(_WARC_SUFFIXES)]
    names = [posixpath.basename(member.name) for member in warcs]
    seekable_members = {
        name: member
        for name, member in zip(names, warcs)
        if member.method == zip_directory.STORED and names.count(name) == 1
    }
    unindexed = set(warcs)
    for index in (
        member for member in members if member.name.endswith(_INDEX_SUFFIXES)
    ):
        for entry in warc.parse_index(
            _open_decompressed(file, index.offset, index.length, index.method)
        ):
            if member := seekable_members.get(posixpath.basename(entry["filename"])):
                unindexed.discard(member)
                offset = int(entry["offset"])
                length = int(entry["length"])
                if not 0 <= offset <= offset + length <= member.length:
                    raise ValueError(f"the index points outside {member.name}")
                byte_range = {"offset": member.offset + offset, "length": length}
                yield {**entry, **archive_row, **byte_range, "method": member.method}
    yield from ({**member._asdict(), **archive_row} for member in sorted(unindexed))


def _fetch_records(file: pa.NativeFile, places: Iterable[dict]) -> Iterator[dict]:
    for offset, length, method in _merge_adjacent_ranges(places):
        for headers, payload in warc.parse_records(
            _open_decompressed(file, offset, length, method)
        ):
            page_id = headers.get("lendlake-page-id")
            yield {
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "page_id": int(page_id) if page_id else None,
                "url": headers.get("warc-target-uri"),
                "captured": headers.get("warc-date"),
                "declared_digest": headers.get("warc-payload-digest"),
                "refers_to_record": headers.get("warc-refers-to"),
                "payload": payload,
            }


def _merge_adjacent_ranges(places: Iterable[dict]) -> Iterator[tuple[int, int, int]]:
    start = end = method = None
    for byte_range in places:
        if end is None or byte_range["offset"] > end:
            if end is not None:
                yield start, end - start, method
            start = byte_range["offset"]
            end = 0
            method = byte_range["method"]
        end = max(end, byte_range["offset"] + byte_range["length"])
    yield start, end - start, method


def _open_decompressed(
    file: pa.NativeFile, offset: int, length: int, method: int
) -> BinaryIO:
    stream = zip_directory.open_range(file, offset, length, method)
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(b"\x1f\x8b")
        else stream
    )


def _map_archives(
    rows: DataFrame,
    read_fn: Callable[[pa.NativeFile, Iterable[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``read_fn`` to each archive's consecutive ``rows``, opening the file once per group."""
    configure_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        requests = (row for batch in batches for row in batch.to_pylist())
        for archive, archive_requests in groupby(requests, itemgetter("archive")):
            file_system, path = zip_directory.resolve_filesystem(archive)
            try:
                with file_system.open_input_file(path) as file:
                    yield from read_fn(file, archive_requests)
            except (
                ValueError,
                KeyError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                raise ValueError(f"cannot read {archive}: {error}") from error

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in read_rows(batches):
            buffer.append(row)
            buffered_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def _num_partitions(rows: DataFrame) -> int:
    """Return a fixed partition count so AQE does not coalesce small but expensive partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
