"""Write pages as WARC 1.1 archives (ISO 28500), and read individual records back with range reads.

Every record is a separate gzip member, so it can be fetched given only its file, offset and length. Each task attempt
writes uniquely named files and emits a *capture* for every record. Spark keeps the captures of one attempt per task,
so files written by an attempt on a lost executor are never referenced.

Tasks access the files through PyArrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import gzip
from base64 import b32encode
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import lru_cache, partial
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.llm.tasks import (
    SLICE_BYTES,
    map_batches,
    slice_batches,
    slices_by_size,
    materialise,
)
from stampbook.operators.joins import lookup_join
from stampbook.sinks.files import Location
from stampbook.sinks.work import scratch_folder

CAPTURE_SCHEMA = (
    "url string, date string, page_id long, digest string, size long, refers_to long, "
    "file string, offset long, length long"
)
"""A record's location and index metadata. ``digest`` and ``size`` describe the full payload."""

_RECORD_SCHEMA = "page_id long, url string, date string, record_type string, refers_to long, payload binary"
_NO_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    compression: int = 3,
) -> DataFrame:
    """Write a record for each row's ``page_id``, ``url`` and ``html`` under ``path``, and return the captures.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response and the others as revisits. Files roll over once they reach ``file_bytes``. A null html becomes an empty
    payload. A null url is written as ``about:blank``, and invalid URL characters are percent-encoded. Every row gets a
    record, including duplicates, and rows with a null or the largest id are responses. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = Location(pages.sparkSession, path)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("text"),
        F.sha1(payload).alias("digest"),
    )
    by_digest = rows.filter(F.octet_length("text") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with scratch_folder(spark, "originals") as scratch:
        joined = lookup_join(
            rows,
            materialise(originals.filter("copies > 1").drop("copies"), scratch),
            "digest",
        )
        joined = joined.withColumn(
            "original",
            F.when(F.col("page_id") < F.col("original.page_id"), F.col("original")),
        )
        write_partition = partial(
            _write_records, folder.uri, date, file_bytes, compression
        )
        map_batches(write_partition, joined, CAPTURE_SCHEMA).write.parquet(
            f"{path}/captures"
        )
    return spark.read.schema(CAPTURE_SCHEMA).parquet(f"{path}/captures")


def read_records(captures: DataFrame, path: str) -> DataFrame:
    """Fetch and parse the record for each capture returned by the index.

    The columns are ``page_id``, ``url``, ``date``, ``record_type``, ``refers_to`` (a page id) and ``payload``. A
    revisit's payload is read from the response that it refers to.
    """
    clustered = captures.repartition(
        "file", F.floor(F.col("offset") / SLICE_BYTES)
    ).sortWithinPartitions("file", "offset")
    return map_batches(
        partial(_read_records, Location(captures.sparkSession, path).uri),
        clustered,
        _RECORD_SCHEMA,
    )


def encode_target_uri(url: str | None) -> str:
    """Percent-encode the URL to printable ASCII so that it cannot break a record header."""
    return quote(url or _NO_URL, safe=punctuation)


class ArchiveFolder:
    """Executor-side access to the files of an archive."""

    def __init__(self, uri: str):
        file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        self._files = SubTreeFileSystem(path, file_system)
        self._open = lru_cache(maxsize=16)(self._files.open_input_file)

    def new_name(self, subfolder: str) -> str:
        """Generate a file name in ``subfolder`` that is unique across tasks and attempts."""
        self._files.create_dir(subfolder)
        return f"{subfolder}/{TaskContext.get().partitionId():06d}-{uuid4().hex}"

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing."""
        return self._files.open_output_stream(
            name, compression=None, buffer_size=SLICE_BYTES
        )

    def read(self, name: str) -> bytes:
        """Read an entire file."""
        return self._open(name).read_at(self._open(name).size(), 0)

    def read_member(self, name: str, offset: int, length: int) -> bytes:
        """Fetch one gzip member with a single range read and decompress it."""
        return gzip.decompress(self._open(name).read_at(length, offset))


class _RollingFileWriter:
    def __init__(self, folder: ArchiveFolder, file_bytes: int):
        self._folder = folder
        self._file_bytes = file_bytes
        self._name = self._stream = None

    def append(self, member: bytes) -> dict:
        if self._stream is None or self._stream.tell() >= self._file_bytes:
            self.close()
            self._name = f"{self._folder.new_name('records')}.warc.gz"
            self._stream = self._folder.create(self._name)
        return {
            "file": self._name,
            "offset": self._stream.tell(),
            "length": self._stream.write(member),
        }

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()


def _write_records(
    uri: str,
    date: str,
    file_bytes: int,
    compression: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with closing(_RollingFileWriter(ArchiveFolder(uri), file_bytes)) as writer:
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "url": encode_target_uri(page["url"]),
                        "date": date,
                        "page_id": page["page_id"],
                        "digest": page["digest"],
                    }
                    | {
                        "size": len(page["text"]),
                        "refers_to": page["original"] and page["original"]["page_id"],
                    }
                    | writer.append(
                        gzip.compress(_format_record(page, date), compression, mtime=0)
                    )
                    for page in batch.to_pylist()
                ]
            )


def _format_record(page: dict, date: str) -> bytes:
    def make_record_id(target_page: dict) -> str:
        name = f"{encode_target_uri(target_page['url'])} {date} {target_page['page_id']} {page['digest']}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    payload, original = page["text"], page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields, with lower-cased names, and the payload after its HTTP header."""
    header, _, block = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or block[int(fields["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError(f"not a whole WARC record: {record[:200]!r}")
    return fields, block.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)[2]


def _read_records(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = ArchiveFolder(uri)

    def fetch_record(location: dict) -> tuple[dict[str, str], bytes]:
        return _parse_record(
            folder.read_member(location["file"], location["offset"], location["length"])
        )

    def read_capture(capture: dict) -> dict:
        fields, payload = fetch_record(capture)
        ids = {
            "page_id": fields.get("page-id"),
            "refers_to": fields.get("refers-to-page-id"),
        }
        return {name: value and int(value) for name, value in ids.items()} | {
            "url": fields["warc-target-uri"],
            "date": fields["warc-date"],
            "record_type": fields["warc-type"],
            "payload": (
                fetch_record(capture["original"])[1]
                if fields["warc-type"] == "revisit"
                else payload
            ),
        }

    for batch in batches:
        for row_slice in slices_by_size(batch["size"], SLICE_BYTES):
            yield pa.RecordBatch.from_pylist(
                [read_capture(capture) for capture in batch[row_slice].to_pylist()]
            )
