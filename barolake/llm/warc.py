"""Write pages as WARC files, and read WARC files as records with their offsets.

The reader scans for record start markers instead of relying on the previous record's declared
length. This makes files splittable across tasks and limits corruption to the affected records.
"""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from itertools import chain, pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake import files
from barolake.llm import storage
from barolake.llm.batches import Columns, map_rows, map_slices
from barolake.llm.corpus import text_or_empty
from barolake.operators.joins import union_with_source

# A record starts with a gzip member header or, if uncompressed, the WARC version line.
_RECORD_START_PATTERN = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_TARGET_URI_PATTERN = re.compile(rb"\r\nWARC-Target-URI: *<?(.*?)>?\r\n", re.IGNORECASE)
_HEADER_BYTES = 2048
_LOOK_AHEAD_BYTES = 2**16
_RECORDS_SCHEMA = (
    "replica string, file string, offset bigint, target_uri string, content binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_utc: datetime,
    file_bytes: int = 10**9,
    level: int = 4,
) -> int:
    """Write pages (``page_id``, ``url``, ``html``) to a new folder and return the record count.

    Each row, including duplicates, becomes a resource record in its own gzip member. Nulls become
    empty strings, other columns are ignored, and empty input produces no WARC files. Files are
    renamed to their final path only when complete, so a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, folder):
        raise FileExistsError(folder)

    def write_archives(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        members = (
            gzip.compress(_serialize_record(page, fetched_utc), level, mtime=0)
            for batch in slices
            for page in batch.to_pylist()
        )
        for file_index, first_member in enumerate(members):
            temp_path = f"{folder}/.{storage.make_attempt_filename('.open')}"
            n_records = 0
            with storage.open_for_writing(temp_path) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    n_records += 1
                    if file.tell() >= file_bytes:
                        break
            filename = (
                f"pages-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
            )
            storage.rename(temp_path, f"{folder}/{filename}")
            yield {"n_records": [n_records]}

    column_mapping = {"page_id": "page_id", "url": "url", "text": "html"}
    records_df = pages.select(
        *(text_or_empty(F.col(source)).alias(c) for c, source in column_mapping.items())
    )
    count_row = (
        map_slices(records_df, write_archives, "n_records bigint")
        .agg(F.sum("n_records"))
        .first()
    )
    files.touch(spark, f"{folder}/_SUCCESS")
    return count_row[0] or 0


def read_records(
    spark: SparkSession, replicas: Mapping[str, str], block_bytes: int = 2**24
) -> DataFrame:
    """Read the raw records from all files under each replica's folder.

    Returns ``replica``, ``file`` (the path relative to the folder), ``offset``, ``target_uri`` and
    ``content``. Every byte of a file belongs to exactly one row: unrecognized bytes are appended to
    the preceding record. A block of ``block_bytes`` with no record start also begins a new row,
    which bounds the row size.
    """

    def read_block(block: dict) -> Iterator[Columns]:
        start = block["start"]
        end = min(block["start"] + block_bytes, block["length"])
        with storage.open_for_reading(block["path"]) as file:
            data = file.read_at(end - start + _HEADER_BYTES, start)
            uris_by_offset = dict(_find_record_starts(data, end - start))
            if start == 0 or not uris_by_offset:
                uris_by_offset = {0: None} | uris_by_offset
            data = data[: end - start] + _read_record_continuation(
                file, end, block_bytes
            )
        yield {
            "replica": [block["replica"]] * len(uris_by_offset),
            "file": [block["file"]] * len(uris_by_offset),
            "offset": [start + offset for offset in uris_by_offset],
            "target_uri": list(uris_by_offset.values()),
            "content": [data[a:b] for a, b in pairwise([*uris_by_offset, len(data)])],
        }

    files_df = union_with_source(
        {name: _list_files(spark, folder) for name, folder in replicas.items()},
        "replica",
    )
    block_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))
    blocks_df = files_df.filter("length > 0").withColumn(
        "start", F.explode(block_starts)
    )
    return map_rows(blocks_df, read_block, _RECORDS_SCHEMA)


def _serialize_record(page: dict, fetched_utc: datetime) -> bytes:
    body = page["text"].encode()
    target_uri = re.sub(
        r"[\x00-\x20<>]", lambda match: f"%{ord(match[0]):02X}", page["url"]
    )
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['page_id']} {target_uri} {fetched_utc}"
    )
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{record_id.urn}>",
        f"WARC-Date: {fetched_utc:%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {target_uri}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(body)}",
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % ("\r\n".join(header).encode(), body)


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    folder = files.qualify_path(spark, folder)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.select(
        "path", "length", F.substr("path", F.lit(len(folder) + 2)).alias("file")
    )


def _find_record_starts(data: bytes, end: int) -> Iterator[tuple[int, str | None]]:
    """Yield the offset and target URI of each record that starts before ``end``."""
    for match in _RECORD_START_PATTERN.finditer(data):
        if match.start() >= end:
            return
        header = data[match.start() : match.start() + _HEADER_BYTES]
        if not header.startswith(b"WARC/"):
            try:
                header = zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(
                    header, _HEADER_BYTES
                )
            except zlib.error:
                header = _decompress_prefix(header)
        if header.startswith(b"WARC/"):
            uri_match = _TARGET_URI_PATTERN.search(
                header.partition(b"\r\n\r\n")[0] + b"\r\n"
            )
            yield match.start(), uri_match and uri_match[1].decode(errors="replace")


def _decompress_prefix(member: bytes) -> bytes:
    """Decompress just enough of a corrupt gzip member to check whether it is a WARC record."""
    try:
        return zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(member, len(b"WARC/"))
    except zlib.error:
        return b""


def _read_record_continuation(
    file: pa.NativeFile, start: int, block_bytes: int
) -> bytes:
    """Read the block at ``start`` up to its first record; return empty bytes if it has none."""
    end = min(start + block_bytes, file.size())
    chunks = []
    for position in range(start, end, _LOOK_AHEAD_BYTES):
        size = min(_LOOK_AHEAD_BYTES, end - position)
        data = file.read_at(size + _HEADER_BYTES, position)
        for offset, _ in _find_record_starts(data, size):
            return b"".join([*chunks, data[:offset]])
        chunks.append(data[:size])
    return b""
