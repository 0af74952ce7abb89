"""Write a DataFrame of pages to ``.warc.gz`` files, and read such files into a DataFrame.

Tasks read and write the files directly, in a shared directory or under a URI that PyArrow supports. Each file is named
by its content digest and moved into place only when complete, so task retries are safe. The manifest that Spark commits
lists the files that make up the archive.
"""

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    unix_seconds,
)

from quintet.llm.corpus import utf8_bytes
from quintet.llm.tasks import Rows, map_rows
from quintet.llm.warc.records import Record, escape_uri, pack_record, read_records
from quintet.operators.joins import join_lookup

FILE_BYTES = 256 << 20
BUFFER_BYTES = 1 << 20
PAGES_PER_BATCH = 64
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)
MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint"
PAGE_SCHEMA = "page_id bigint, url string, captured_at timestamp, html string"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The WARC standard's profile URI for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` to ``archive_dir`` and return the manifest.

    The directory must not already contain an archive. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the smallest id is stored as a response, and the others as revisits that refer to it. Null ids sort last,
    and rows tied for the smallest id are all responses. Null html defaults to an empty payload, a null url to
    ``about:blank`` and a null timestamp to the Unix epoch. Empty input produces an archive with no files. Long pages
    are never truncated, and other columns are ignored regardless of their names.
    """
    archive_dir = (
        archive_dir if re.match(r"\w+:/", archive_dir) else os.path.abspath(archive_dir)
    )
    timestamp = (
        lit(DEFAULT_CAPTURE_TIME)
        if captured_at is None
        else coalesce(captured_at, lit(DEFAULT_CAPTURE_TIME))
    )
    captures = pages.select(
        "page_id",
        "url",
        unix_seconds(timestamp).alias("second"),
        utf8_bytes("html").alias("payload"),
    )
    captures = captures.withColumn("content", sha2("payload", 256))
    first_capture = F.min(struct(col("page_id").isNull(), "page_id", "url", "second"))
    originals = (
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(first_capture.alias("first"), count("*").alias("n"))
        .filter(col("n") > 1)
        .select(
            "content",
            *(
                col("first")[name].alias(f"first_{name}")
                for name in ("page_id", "url", "second")
            ),
        )
    )

    def write_partition(rows: Rows) -> Rows:
        records = (pack_record(*_build_record(*row), gzip_level) for row in rows)
        return _write_files(records, archive_dir, file_bytes)

    manifest = map_rows(
        join_lookup(captures, originals, "content", "left").drop("content"),
        write_partition,
        MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{archive_dir}/manifest")
    return read_manifest(pages.sparkSession, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``file``, ``n_records`` and ``n_bytes`` for each file of the archive in ``archive_dir``."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")


def read_pages(files: DataFrame) -> DataFrame:
    """Read the responses in each ``file`` as ``(page_id, url, captured_at, html)``. Third-party records have no id."""

    def read_partition(rows: Rows) -> Rows:
        responses = (
            r
            for (file,) in rows
            for r in read_file_records(file)
            if r.fields["warc-type"] == "response"
        )
        return (
            (*parse_capture_key(record), record.payload.decode(errors="replace"))
            for record in responses
        )

    return map_rows(
        repartition_by_file(files), read_partition, PAGE_SCHEMA, PAGES_PER_BATCH
    )


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Select and repartition the ``file`` column so that the files are read in parallel."""
    return files.select("file").repartitionByRange(max(1, files.count()), "file")


def read_file_records(file: str) -> Iterator[Record]:
    """Yield the records of one WARC file."""
    filesystem, path = _resolve_filesystem(file)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield from read_records(stream)


def parse_capture_key(record: Record) -> tuple[int | None, str, datetime]:
    """Return the page id, target URI and timestamp of a capture."""
    page_id = record.fields.get("warc-page-id")
    uri = record.fields["warc-target-uri"].strip("<>")
    return (
        page_id and int(page_id),
        uri,
        datetime.fromisoformat(record.fields["warc-date"]),
    )


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the format used by WARC archives and their indexes."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_record(
    page_id: int | None, url: str | None, unix_time: int, payload: bytes, *original
) -> tuple[dict, bytes]:
    original_id, original_url, original_time = original
    digest = payload_digest(payload)
    is_revisit = original_time is not None and original_id != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url, unix_time),
        "WARC-Date": _format_warc_date(unix_time),
        "WARC-Target-URI": escape_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not is_revisit:
        return fields, HTTP_HEADER % len(payload) + payload
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(digest, *original),
        "WARC-Refers-To-Target-URI": escape_uri(original_url),
        "WARC-Refers-To-Date": _format_warc_date(original_time),
    }
    return fields | revisit_fields, HTTP_HEADER % len(payload)


def _record_id(*capture: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(capture)).urn}>"


def _format_warc_date(unix_time: int) -> str:
    return datetime.fromtimestamp(unix_time, UTC).isoformat().replace("+00:00", "Z")


def _write_files(
    records: Iterable[bytes], archive_dir: str, file_bytes: int
) -> Iterator[tuple[str, int, int]]:
    (filesystem, base_path), records = _resolve_filesystem(archive_dir), iter(records)
    while record := next(records, None):
        filesystem.create_dir(base_path)
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.open"
        digest = hashlib.sha1()
        n_records = 0
        n_bytes = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            while record:
                stream.write(record)
                digest.update(record)
                n_records, n_bytes = n_records + 1, n_bytes + len(record)
                record = next(records, None) if n_bytes < file_bytes else None
        filename = f"{digest.hexdigest()}.warc.gz"
        filesystem.move(temp_path, f"{base_path}/{filename}")
        yield f"{archive_dir}/{filename}", n_records, n_bytes


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a URI, mapping Hadoop's ``s3a`` and ``s3n`` schemes to PyArrow's ``s3``."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
