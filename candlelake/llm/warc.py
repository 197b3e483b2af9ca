"""Read and write web archives (WARC, ISO 28500) as one row per record, with ordered ``headers`` and a ``block``."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit, lower, struct

from candlelake.errors import UsageError
from candlelake.sources import files
from candlelake.sources.task_folder import TaskFolder

Headers = list[tuple[str, str]]

RECORD_SCHEMA = (
    "headers array<struct<name: string, value: string>>, block binary, problem string"
)
_RECORD_ARROW_TYPE = pa.struct(
    {
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)
_BUFFER_BYTES = 4 << 20
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_LINE_BREAKS = re.compile(r"[\r\n]+")


def get_header(name: str) -> Column:
    """Return the value of a record's first header matching ``name`` case-insensitively, or null if there is none."""
    return get(
        F.filter("headers", lambda field: lower(field["name"]) == name.lower()), 0
    )["value"]


def build_headers(fields: dict[str, Column]) -> Column:
    """Build a ``headers`` column, omitting fields with null values."""
    pairs = (
        struct(lit(name).alias("name"), value.cast("string").alias("value"))
        for name, value in fields.items()
    )
    return F.filter(array(*pairs), lambda field: field["value"].isNotNull()).alias(
        "headers"
    )


def parse_headers(lines: str) -> Headers:
    """Parse WARC or HTTP header fields, unfolding continuation lines."""
    fields = (line.partition(":") for line in _FOLDED_LINE.sub(" ", lines).split("\n"))
    return [(name.strip(), value.strip()) for name, colon, value in fields if colon]


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def record_id(*parts: str) -> str:
    """Derive a deterministic record id from ``parts``, so that task retries produce the same id."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def digest_matches(declared: str | None, content: bytes) -> bool | None:
    """Verify a hex or base32 ``algorithm:value`` digest. Return ``None`` if it is missing or unsupported."""
    label, _, value = (declared or "").lower().partition(":")
    if (algorithm := label.replace("-", "")) not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Headers, bytes]]:
    """Yield ``(headers, block)`` per row, treating nulls as empty and skipping fields with a null name or value."""
    for batch in batches:
        fields, sizes = (
            batch["headers"].flatten(),
            batch["headers"].value_lengths().fill_null(0).to_pylist(),
        )
        pairs = zip(
            *(column.to_numpy(zero_copy_only=False) for column in fields.flatten())
        )
        for size, block in zip(sizes, batch["block"]):
            headers = [next(pairs) for _ in range(size)]
            yield [
                field for field in headers if None not in field
            ], block.as_py() or b""


def to_record_batches(
    records: Iterable[tuple[Headers, bytes, str | None]],
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record[1]) + 100 * len(record[0])
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, _RECORD_ARROW_TYPE))
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, _RECORD_ARROW_TYPE))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in a folder as ``(headers, block, problem)`` records, decompressing ``.gz`` files.

    Each task streams one file, so its memory is bounded by the largest record. A corrupt or truncated file yields the
    records before the error, followed by a row with no headers and the error message in ``problem``.
    """
    if not files.exists(spark, folder):
        raise UsageError(f"there is no folder {folder}")
    source = TaskFolder(spark, folder)
    filenames = files.list_folder(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for filename in (
            filenames[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            with source.reading(filename) as stream:
                reader = (
                    gzip.open(stream)
                    if filename.endswith(".gz")
                    else io.BufferedReader(stream)
                )
                yield from to_record_batches(_parse_file(reader, filename))

    return spark.range(len(filenames), numPartitions=max(len(filenames), 1)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _parse_file(
    stream: BinaryIO, filename: str
) -> Iterator[tuple[Headers, bytes, str | None]]:
    try:
        while line := stream.readline(_BUFFER_BYTES):
            if line.startswith(b"WARC/"):
                yield *_parse_record(stream), None
            elif line.strip():
                raise ValueError("a record does not begin where one should")
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield [], b"", f"{filename}: {error}"


def _parse_record(stream: BinaryIO) -> tuple[Headers, bytes]:
    lines = []
    while (line := stream.readline()).strip(b"\r\n"):
        lines.append(line)
    headers = parse_headers(b"".join(lines).decode(errors="replace"))
    block = bytearray()
    content_length = int(headers_to_dict(headers).get("content-length", ""))
    while len(block) < content_length and (
        chunk := stream.read(min(content_length - len(block), _BUFFER_BYTES))
    ):
        block += chunk
    if len(block) != content_length:
        raise ValueError("a record is shorter than it says")
    return headers, bytes(block)


def write_archives(
    records: DataFrame, folder: str, suffix: str = "warc.gz", compression_level: int = 6
) -> int:
    """Write one file per non-empty partition to an empty folder, and return the record count.

    Each file starts with a ``warcinfo`` record, and every record is a separate gzip member so that readers can seek to
    it. ``Content-Length`` is computed from the block. Files are written atomically and overwritten on task retry.
    """
    if files.list_folder(records.sparkSession, folder):
        raise UsageError(f"{folder} is not empty")
    target = TaskFolder(records.sparkSession, folder)
    now = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():06d}.{suffix}"
        rows = iter_records(batches)
        if first := next(rows, None):
            with target.writing(name) as stream:
                for count, record in enumerate(
                    chain([_build_warcinfo_record(target.path, name, now), first], rows)
                ):
                    stream.write(
                        gzip.compress(
                            _serialize_record(*record), compression_level, mtime=0
                        )
                    )
            yield pa.record_batch({"records": [count]})

    counts = records.select("headers", "block").mapInArrow(
        write_partition, "records long"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def _build_warcinfo_record(
    folder: str, filename: str, date: str
) -> tuple[Headers, bytes]:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(folder, filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return (
        list(headers.items()),
        b"software: candlelake\r\nformat: WARC File Format 1.1\r\n",
    )


def _serialize_record(headers: Headers, block: bytes) -> bytes:
    fields = [
        _LINE_BREAKS.sub(" ", f"{name}: {value}")
        for name, value in headers
        if name.lower() != "content-length"
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )
