"""Read and write WARC files (ISO 28500), either uncompressed or with one gzip member per record.

Executors open files through Arrow filesystems, so the folder must be accessible from every executor.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, count
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.arrays import rebatch_by_bytes
from loanrisk.llm.frames import written
from loanrisk.operators.frames import create_small_df
from loanrisk.runtime.files import HadoopFileSystem

FILE_BYTES = 2**30
SPLIT_BYTES = 2**26

_READ_BYTES = 2**20

# A record starts with the gzip magic number or a WARC version line. Detection inspects its first _HEAD_BYTES bytes.
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HEAD_BYTES = 2048

_GZIP_FORMAT = zlib.MAX_WBITS + 16
_BLANK_LINE = b"\r\n\r\n"


class RecordExtent(NamedTuple):
    """The byte range from the start of one record to the next. ``head`` holds its leading bytes, decompressed."""

    offset: int
    length: int
    sha256: bytes
    head: bytes


def write_warc(
    pages_df: DataFrame, folder: str, captured_at: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to a new folder as resource records with one ISO 8601 timestamp.

    Returns each page's ``page_id``, ``file``, ``offset`` and ``length``. A file gets its final name only once it is
    complete, and a retried task overwrites its own files. Null HTML produces an empty record, and a null url or id
    omits the corresponding header. Duplicate rows are all written, and other columns are ignored.
    """
    fs = HadoopFileSystem(pages_df.sparkSession, folder)
    if fs.size(folder):
        raise FileExistsError(f"{folder} is not empty")
    records_df = pages_df.select(
        F.col("page_id").cast("long"), "url", F.col("html").cast("binary").alias("text")
    )
    write_partition = partial(
        _write_files,
        folder=fs.uri(folder),
        captured_at=captured_at,
        file_bytes=file_bytes,
    )
    return written(
        records_df.mapInArrow(
            write_partition, "page_id long, file string, offset long, length long"
        )
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a folder's records as ``file``, ``offset``, ``headers`` and ``block``. Corrupt records get a null block."""

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        headers_type = pa.map_(pa.string(), pa.string())
        schema = pa.schema(
            {
                "file": pa.string(),
                "offset": pa.int64(),
                "headers": headers_type,
                "block": pa.binary(),
            }
        )
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_file(split["path"]) as file:
                records = [
                    {
                        "file": split["file"],
                        "offset": extent.offset,
                        **_parse_record(file, extent),
                    }
                    for extent in scan_extents(file, split["start"], split["end"])
                ]
            yield pa.RecordBatch.from_pylist(records, schema)

    schema = "file string, offset long, headers map<string, string>, block binary"
    return list_splits(spark, folder, split_bytes).mapInArrow(read_splits, schema)


def list_splits(spark: SparkSession, folder: str, split_bytes: int) -> DataFrame:
    """List the input splits of the WARC files under a folder, repartitioned across tasks.

    Returns ``path``, the relative path ``file``, and the byte offsets ``start`` and ``end``.
    """
    fs = HadoopFileSystem(spark, folder)
    schema = "path string, file string, start long, end long"
    if not (n_bytes := fs.size(folder)):
        return create_small_df(spark, [], schema)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    start = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ).alias("start")
    relative_path = F.substr("path", F.lit(len(fs.uri(folder)) + 2)).alias("file")
    splits_df = (
        reader.load(folder)
        .select("path", relative_path, start)
        .withColumn("end", F.col("start") + split_bytes)
    )
    return splits_df.repartition(
        max(spark.sparkContext.defaultParallelism, n_bytes // split_bytes)
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path (with a scheme but not URL-encoded) to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def scan_extents(file: pa.NativeFile, start: int, end: int) -> Iterator[RecordExtent]:
    """Yield the extents that start in a byte range. Across all ranges they cover the file exactly, even if corrupt.

    Record boundaries are detected from content rather than declared lengths, so each range can be read independently
    and a corrupt record does not hide the next one. An uncompressed archive nested in a record is read as additional
    records.
    """
    record_starts = _find_record_starts(file, start)
    offset = next(record_starts)
    for next_offset in record_starts:
        if offset >= end:
            return
        digest = hashlib.sha256()
        for position in range(offset, next_offset, _READ_BYTES):
            digest.update(
                file.read_at(min(_READ_BYTES, next_offset - position), position)
            )
        yield RecordExtent(
            offset,
            next_offset - offset,
            digest.digest(),
            _head(file.read_at(_HEAD_BYTES, offset), _HEAD_BYTES),
        )
        offset = next_offset


def parse_headers(head: bytes) -> dict[str, str]:
    """Parse a record's header fields into a dict with lowercase names."""
    lines = head.partition(_BLANK_LINE)[0].decode(errors="replace").split("\r\n")[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _find_record_starts(file: pa.NativeFile, start: int) -> Iterator[int]:
    """Yield the boundary offsets at or after ``start``: start of file, start of each record, and end of file."""
    if start == 0:
        yield 0
    for position in range(max(start, 1), file.size(), _READ_BYTES):
        data = file.read_at(_READ_BYTES + _HEAD_BYTES, position)
        for match_offset in (match.start() for match in _RECORD_START.finditer(data)):
            if match_offset < _READ_BYTES and _head(
                data[match_offset : match_offset + _HEAD_BYTES], len("WARC/")
            ):
                yield position + match_offset
    yield file.size()


def _head(data: bytes, n_bytes: int) -> bytes:
    """Return a record's first ``n_bytes``, decompressed, or empty bytes if ``data`` does not start with a record."""
    if not data.startswith(b"WARC/"):
        try:
            data = zlib.decompressobj(_GZIP_FORMAT).decompress(data, n_bytes)
        except zlib.error:
            return b""
    return data[:n_bytes] if data.startswith(b"WARC/") else b""


def _parse_record(file: pa.NativeFile, extent: RecordExtent) -> dict:
    data = file.read_at(extent.length, extent.offset)
    try:
        data = (
            data if data.startswith(b"WARC/") else zlib.decompress(data, _GZIP_FORMAT)
        )
        headers = parse_headers(data)
        block = data.partition(_BLANK_LINE)[2]
        length = int(headers["content-length"])
    except (zlib.error, KeyError, ValueError):
        return {"headers": parse_headers(extent.head), "block": None}
    return {
        "headers": headers,
        "block": block[:length] if len(block) >= length else None,
    }


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, captured_at: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(folder)
    fs.create_dir(root)
    task_context = TaskContext.get()
    pages = (page for batch in rebatch_by_bytes(batches) for page in batch.to_pylist())
    schema = pa.schema(
        {
            "page_id": pa.int64(),
            "file": pa.string(),
            "offset": pa.int64(),
            "length": pa.int64(),
        }
    )
    for file_number, first_page in zip(count(), pages):
        file_name = f"part-{task_context.partitionId():06}-{file_number:04}.warc.gz"
        index_rows = []
        offset = 0
        temp_path = f"{root}/.{file_name}.{task_context.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_READ_BYTES
        ) as file:
            for page in chain([first_page], pages):
                length = file.write(
                    gzip.compress(
                        _serialize_record(page, captured_at, f"{file_name}:{offset}"),
                        6,
                        mtime=0,
                    )
                )
                index_rows.append(
                    {
                        "page_id": page["page_id"],
                        "file": file_name,
                        "offset": offset,
                        "length": length,
                    }
                )
                if (offset := offset + length) >= file_bytes:
                    break
        fs.move(temp_path, f"{root}/{file_name}")
        yield pa.RecordBatch.from_pylist(index_rows, schema)


def _serialize_record(page: dict, captured_at: str, location: str) -> bytes:
    block = page["text"] or b""
    digest = hashlib.sha256(block).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{captured_at} {location} {digest}').urn}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": page["url"]
        and page["url"].replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "text/html",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
