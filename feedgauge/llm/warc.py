"""Web archive (WARC, ISO 28500) parsing into one row per record, and URL canonicalisation."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring,
    transform,
    trim,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgauge.llm.batches import SLICE_BYTES
from feedgauge.llm.corpus import let
from feedgauge.llm.files import list_files, open_file, tasks_can_open

# Maps output columns to WARC header fields.
NAMED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
HEADERS_TYPE = "array<struct<name: string, value: string>>"
COLUMNS = (
    *(f"{column} string" for column in NAMED_FIELDS),
    "status int",
    f"headers {HEADERS_TYPE}",
    "payload binary",
    "error string",
)
GZIP_MAGIC = b"\x1f\x8b"
STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b[^\n]*\n?")
DEFAULT_PORTS = r"^(http://.*):80$|^(https://.*):443$"
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid)(=|$)"
# Percent-encoded unreserved characters (letters, digits, "-._~") are safe to decode (RFC 3986, 2.3).
UNRESERVED_ESCAPE = r"(?i)^%(2[DE]|3\d|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def read_archives(
    spark: SparkSession, location: str, use_spark_reader: bool = False
) -> DataFrame:
    """Read the WARC records at `location`, with the same output as `parse_archives`.

    Tasks stream files directly when possible (see `files`). Set `use_spark_reader` to always load
    whole files through Spark, for storage that only Spark has credentials for.
    """
    files = list_files(spark, location)
    if use_spark_reader or not tasks_can_open(files):
        return parse_archives(files)

    def read_records(batch: pa.RecordBatch) -> Iterator[dict]:
        for path in batch["path"].to_pylist():
            with io.BufferedReader(open_file(path), SLICE_BYTES) as stream:
                yield from _iter_records(stream)

    return _records_to_dataframe(files.select("path"), read_records)


def parse_archives(archives: DataFrame, column: str = "content") -> DataFrame:
    """Parse a binary column whose values hold any number of WARC records, plain or gzipped.

    Each output row has the `NAMED_FIELDS` and the `status`, `headers` and `payload` of its HTTP
    response. For other records, the whole block is the payload. Missing fields and unparseable
    dates are null. Null and empty values produce no rows. Corrupt data produces a row with only
    `error` set, and the rest of that value is skipped.
    """

    def read_records(batch: pa.RecordBatch) -> Iterator[dict]:
        for content in batch.column(0):
            yield from _iter_records(
                io.BufferedReader(io.BytesIO(content.as_py() or b""))
            )

    return _records_to_dataframe(
        archives.select(col(column).cast("binary")), read_records
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    The scheme and host are lowercased. Percent escapes of unreserved characters are decoded and
    the rest uppercased. Angle brackets, default ports, fragments and tracking parameters are
    removed. "." and ".." segments are resolved, an empty path becomes "/", and query parameters
    are sorted.
    """
    pattern = r"^[\s<]*([A-Za-z][A-Za-z0-9+.-]*://[^/?#>\s]+)([^?#>]*)\??([^#>]*)"
    origin, path, query = (
        regexp_extract(trim(url), pattern, group) for group in (1, 2, 3)
    )
    parameters = F.filter(
        split(_normalise_percent_escapes(query), "&"),
        lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER),
    )
    base_url = concat(
        regexp_replace(lower(origin), DEFAULT_PORTS, "$1$2"),
        regexp_replace(
            let(_normalise_percent_escapes(path), _remove_dot_segments), "^$", "/"
        ),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), "^(?=.)", "?")
    return when(origin != "", concat(base_url, query))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(F.size(acc) - 1, lit(1)))
        child = array_append(acc, segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    segments = split(regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path.contains("/."), resolved).otherwise(path)


def _normalise_percent_escapes(text: Column) -> Column:
    def normalise_escape(part: Column) -> Column:
        decoded = unhex(substring(part, 2, 2)).cast("string")
        prefix = when(part.rlike(UNRESERVED_ESCAPE), decoded).otherwise(
            upper(part.substr(1, 3))
        )
        normalised = concat(prefix, substr(part, lit(4)))
        return when(part.rlike(r"^%\p{XDigit}{2}"), normalised).otherwise(part)

    return array_join(transform(split(text, "(?=%)"), normalise_escape), "")


def _records_to_dataframe(input_df: DataFrame, read_records) -> DataFrame:
    spark_schema = StructType.fromDDL(", ".join(COLUMNS))
    arrow_schema = to_arrow_schema(spark_schema)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for row in read_records(batch):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b"")) + 1024
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    records_df = input_df.mapInArrow(parse_batches, spark_schema)
    return records_df.withColumn(
        "captured_at", col("captured_at").try_cast("timestamp")
    )


def _iter_records(stream: io.BufferedReader) -> Iterator[dict]:
    if stream.peek(2).startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in filter(bytes.strip, iter(stream.readline, b"")):
            if not line.startswith(b"WARC/"):
                raise ValueError("a record doesn't begin with a WARC version")
            fields = {name.lower(): value for name, value in _parse_headers(stream)}
            block = _read_exactly(stream, int(fields.get("content-length", "-1")))
            metadata = {
                column: fields.get(field) for column, field in NAMED_FIELDS.items()
            }
            yield metadata | _parse_http_response(block)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield {"error": str(exc)}


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read exactly `size` bytes in chunks, so a corrupt length can't cause a huge allocation."""
    chunks = []
    while size > 0 and (chunk := stream.read(min(size, SLICE_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    if size:
        raise ValueError("a record is cut off, or its Content-Length is wrong")
    return b"".join(chunks)


def _parse_http_response(block: bytes) -> dict:
    if not (status := STATUS_LINE.match(block)):
        return {"payload": block}
    stream = io.BytesIO(block)
    stream.seek(status.end())
    return {
        "status": int(status[1]),
        "headers": _parse_headers(stream),
        "payload": stream.read(),
    }


def _parse_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse header fields up to the next empty line, unfolding indented continuation lines."""
    fields = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            line = "{}: {} {}".format(*fields.pop(), line.strip())
        name, _, value = line.partition(":")
        fields.append((name.strip(), value.strip()))
    return fields
