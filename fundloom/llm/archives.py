"""Convert legacy ARC web archives to WARC, deduplicate payloads, and read WARC files.

Records are rows with the fields of ``archive_formats.WarcRecord`` plus ``payload_bytes``. File I/O
uses Spark's built-in readers and writers, so any file system works and a retried task leaves no
partial archive. Files too large to fit in one row are instead read in byte ranges through Arrow's
file systems: local, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.llm.archive_formats import (
    Parser,
    WarcRecord,
    arc_records,
    parse_archive,
    warc_bytes,
    warc_records,
)
from fundloom.llm.batches import (
    BATCH_BYTES,
    ColumnBatch,
    prepare_for_udf,
    map_batches,
    map_partitions,
    checkpoint_and_cleanup,
)
from fundloom.operators.skew import distribute_work_units, skew_join
from fundloom.session import rename_part_files

# Below this size, a revisit record would be larger than the payload it replaces.
MIN_REVISIT_BYTES = 100

# Output files roll over at about this size. Input files up to twice this size are read as one row.
TARGET_FILE_BYTES = 64 << 20
WHOLE_FILE_BYTES = 2 * TARGET_FILE_BYTES

# Gzip members are packed into rows of about this size before being passed to Spark's writer.
_ROW_BYTES = 1 << 20

_BINARY_FIELDS = ("http_head", "payload")
_FIELDS = [
    f"{name} {'binary' if name in _BINARY_FIELDS else 'string'}"
    for name in WarcRecord._fields
]
_SCHEMA = ", ".join([*_FIELDS, "payload_bytes long"])
_RECORD_OVERHEAD = 512
_GZIP_WBITS = 31


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    order: Sequence[Column | str] = ("date",),
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert ARC files in ``source`` to WARC in the new directory ``target`` and read it back."""
    write_warc(mark_revisits(read_arc(spark, source), order, min_revisit_bytes), target)
    return read_warc(spark, target)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read ARC v1 or v2 files, optionally gzipped, as WARC records.

    Each record gets an ID derived from its file name and position, an ISO date, a digest and a
    type: ``warcinfo`` for a file description, ``response`` for HTTP and DNS, else ``resource``.
    Corrupt input does not fail the read: incomplete records are marked ``truncated``, unparseable
    bytes become ``metadata`` records, and invalid dates become 1970-01-01. Empty files and
    directories yield no records. A corrupt gzip member does not affect other records.
    """
    return _read_archives(spark, path, arc_records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files, optionally gzipped. Corrupt input is handled as in ``read_arc``."""
    return _read_archives(spark, path, warc_records)


def mark_revisits(
    df: DataFrame,
    order: Sequence[Column | str] = ("date",),
    min_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Deduplicate response payloads of at least ``min_bytes`` by converting duplicates to revisits.

    The original is the first record by ``order`` (nulls first), then by record ID. A revisit keeps
    its HTTP headers and digest, drops its payload and references the original. Extra columns are
    dropped.
    """
    is_eligible = F.expr(
        f"record_type = 'response' AND truncated IS NULL AND payload_bytes >= {min_bytes}"
    )
    keyed_df = df.select(
        *WarcRecord._fields,
        F.when(is_eligible, F.col("payload_digest")).alias("content"),
        F.struct(*order).alias("rank"),
    )
    sort_key = F.struct("rank", "record_id", "target_uri", "date")
    originals_df = checkpoint_and_cleanup(
        keyed_df.groupBy("content")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .filter("content IS NOT NULL AND copies > 1")
    )
    is_revisit = F.col("record_id") != F.col("first.record_id")
    updates = {
        "record_type": F.lit("revisit"),
        "refers_to": F.col("first.record_id"),
        "refers_to_uri": F.col("first.target_uri"),
        "refers_to_date": F.col("first.date"),
        "payload": F.lit(b""),
    }
    return (
        skew_join(keyed_df, originals_df, ["content"], ["record_id"], "left")
        .withColumns(
            {
                name: F.when(is_revisit, new).otherwise(F.col(name))
                for name, new in updates.items()
            }
        )
        .select(
            *WarcRecord._fields,
            F.octet_length("payload").cast("long").alias("payload_bytes"),
        )
    )


def resolve_revisits(df: DataFrame, name: Column) -> DataFrame:
    """Return payload metadata for each capture, resolving revisits to their original responses.

    The result has the columns ``name``, ``record_type``, ``payload_bytes``, ``payload_digest`` and
    ``refers_to``, the name of the revisited response. The last three are null if that response is
    missing from ``df``.
    """
    payload_cols = ("payload_bytes", "payload_digest")
    captures_df = checkpoint_and_cleanup(
        df.filter("record_type IN ('response', 'resource', 'revisit')").select(
            name.alias("name"),
            "record_type",
            *payload_cols,
            F.expr("nvl(refers_to, record_id) holder"),
        )
    )
    originals_df = captures_df.filter("record_type != 'revisit'")
    lookup_df = originals_df.selectExpr("holder", "name AS refers_to", *payload_cols)
    revisits_df = captures_df.filter("record_type = 'revisit'").drop(*payload_cols)
    resolved_df = skew_join(revisits_df, lookup_df, ["holder"], ["name"], "left")
    return originals_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "holder"
    )


def write_warc(
    df: DataFrame,
    path: str,
    compression_level: int = 1,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write ``.warc.gz`` files of up to about ``file_bytes`` to the new directory ``path``."""

    def serialize(batch: pa.RecordBatch) -> Iterator[bytes]:
        columns = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        return (warc_bytes(WarcRecord(*row)) for row in zip(*columns))

    records_df = df.select(*WarcRecord._fields)
    write_gzip_members(
        records_df, serialize, path, ".warc.gz", compression_level, file_bytes
    )


def write_gzip_members(
    rows: DataFrame,
    serialize: Callable[[pa.RecordBatch], Iterable[bytes]],
    path: str,
    suffix: str,
    compression_level: int = 1,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write each serialized record as a separate gzip member, as archive tools expect.

    Spark's text writer copies bytes unchanged but appends a separator to each row. A member under
    16 MB ends in a zero byte, so that byte is stripped and the writer restores it as the separator.
    If a row ends in a larger member, an empty member is appended to supply the zero byte.
    """
    row_bytes = min(_ROW_BYTES, file_bytes)

    def finalize_row(members: bytearray) -> ColumnBatch:
        padding = zlib.compress(b"", wbits=_GZIP_WBITS) if members[-1] else b""
        return {"members": [bytes((members + padding)[:-1])]}

    def compress_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        members = bytearray()
        for batch in batches:
            for record in serialize(batch):
                members += zlib.compress(record, compression_level, _GZIP_WBITS)
                if len(members) >= row_bytes:
                    yield finalize_row(members)
                    members = bytearray()
        if members:
            yield finalize_row(members)

    writer = (
        map_partitions(rows, compress_partition, "members binary")
        .selectExpr("string(members)")
        .write
    )
    writer.option("maxRecordsPerFile", file_bytes // row_bytes).text(
        path, "none", lineSep="\0"
    )
    rename_part_files(rows.sparkSession, path, ".txt", suffix)


def get_http_header(name: str) -> Column:
    """Return the value of a record's HTTP header, or null if the header is missing."""
    pattern = rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)"
    matches = F.regexp_extract_all(F.decode("http_head", "ISO-8859-1"), F.lit(pattern))
    return F.get(matches, 0)


def _read_archives(spark: SparkSession, path: str, parse: Parser) -> DataFrame:
    def parse_files(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        for uri, content in zip(batch["path"].to_pylist(), batch["content"]):
            with (
                io.BytesIO(content.as_py()) if content.is_valid else _open_file(uri)
            ) as stream:
                for chunk in _chunk_records(
                    parse_archive(uri.rpartition("/")[2], stream, parse)
                ):
                    sizes = [len(record.payload) for record in chunk]
                    yield {
                        **dict(zip(WarcRecord._fields, zip(*chunk))),
                        "payload_bytes": sizes,
                    }

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    small_df = prepare_for_udf(
        files_df.filter(f"length <= {WHOLE_FILE_BYTES}").select("path", "content")
    )
    large_df = files_df.filter(f"length > {WHOLE_FILE_BYTES}").selectExpr(
        "path", "binary(NULL)"
    )
    return map_batches(
        small_df.union(distribute_work_units(large_df, "path")), parse_files, _SCHEMA
    )


def _open_file(uri: str) -> BinaryIO:
    file_system, path = FileSystem.from_uri(quote(uri, safe="/:@"))
    return io.BufferedReader(file_system.open_input_file(path), 4 * _ROW_BYTES)


def _chunk_records(records: Iterable[WarcRecord]) -> Iterator[list[WarcRecord]]:
    chunk, chunk_bytes = [], 0
    for record in records:
        chunk.append(record)
        chunk_bytes += len(record.http_head) + len(record.payload) + _RECORD_OVERHEAD
        if chunk_bytes >= BATCH_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
