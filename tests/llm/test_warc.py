"""Round-trip tests for WARC archives, and capture index tests against an in-memory sort."""

import base64
import gzip
import hashlib
import io
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, timestamp_seconds

from quintet.llm import queries
from quintet.llm.warc.archive import read_pages, write_archive
from quintet.llm.warc.index import build_capture_index, resolve_revisits
from quintet.llm.warc.loser_tree import merge_sorted_runs
from quintet.llm.warc.records import pack_record, read_records, url_key
from tests.compare import assert_rows_equal
from tests.llm.texts import read_table_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_report(pages: list[tuple]) -> list[tuple]:
    first_ids, report = {}, []
    for page_id, _, html in sorted(pages, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("response", None)
            if first_ids.setdefault(payload, page_id) == page_id
            else ("revisit", first_ids[payload])
        )
        report.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return report


@given(st.lists(st.lists(st.tuples(st.integers(0, 9))).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_sorted_runs(runs)) == sorted(
        entry for run in runs for entry in run
    )


def test_url_key_canonicalizes_equivalent_urls():
    equivalent_urls = [
        "HTTPS://www.Example.org:443/A?b=2&a=1#top",
        "http://example.org/a?a=1&b=2",
    ]
    assert set(map(url_key, equivalent_urls)) == {"org,example)/a?a=1&b=2"}
    assert [
        url_key(uri)
        for uri in ("http://m.example.org:81", "http://[broken", "about:blank")
    ] == [
        "org,example,m:81)/",
        "http://[broken",
        "about:blank",
    ]


def test_corrupt_archive_raises_value_error():
    # Both records are intentionally corrupt.
    with pytest.raises(ValueError, match="ends within"):
        list(
            read_records(
                io.BytesIO(pack_record({"WARC-Type": "resource"}, b"text", 1)[:-3])
            )
        )
    with pytest.raises(ValueError, match="not one WARC record"):
        list(
            read_records(
                io.BytesIO(
                    gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\ntext\r\n\r\n")
                )
            )
        )


def test_edge_case_duplicate_and_large_pages_round_trip(table, tmp_path):
    warc_like_html = "é🙂\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (5, "http://a.example/\r\nX: y", warc_like_html),
        (-1, None, warc_like_html),
        (None, "", warc_like_html),
        (7, "u", None),
        (8, "u", ""),
    ]
    pages += [
        (9, "u", "twice"),
        (9, "u", "twice"),
        (10, "u", "twice"),
        (11, "u", "".join(map(str, range(900_000)))),
    ]
    files = write_archive(
        table(pages, PAGES_SCHEMA).withColumn("payload", lit("mine")),
        str(tmp_path / "an archive"),
    )
    assert_rows_equal(
        resolve_revisits(build_capture_index(files)).select(REPORT_COLUMNS),
        expected_report(pages),
    )
    expected_pages = [
        (page_id, html or "") for page_id, _, html in pages if page_id in (-1, 7, 9, 11)
    ]
    assert_rows_equal(read_pages(files).select("page_id", "html"), expected_pages)


def test_capture_index_is_sorted_across_runs_and_ranges_with_valid_offsets(
    table, tmp_path, as_if_large
):
    urls = [
        f"http://{'www.' * (n % 2)}example.org/{'hot' if n % 3 else n % 50}"
        for n in range(600)
    ]
    pages = table(
        [(n, url, f"page {n % 400}", n * 37 % 101) for n, url in enumerate(urls)],
        f"{PAGES_SCHEMA}, second bigint",
    )
    files = write_archive(
        pages,
        str(tmp_path),
        timestamp_seconds("second"),
        min_revisit_bytes=8,
        file_bytes=9000,
    )
    captures = (
        build_capture_index(files, run_captures=7, range_captures=40)
        .orderBy("position")
        .collect()
    )

    assert [row.page_id for row in captures] == sorted(
        range(600), key=lambda n: (url_key(urls[n]), n * 37 % 101, n)
    )
    assert {row.page_id for row in captures if row.record_type == "revisit"} == set(
        range(500, 600)
    )
    capture_counts = Counter()
    for row in captures:
        capture_counts[row.url_key] += 1
        record = gzip.decompress(
            Path(row.file).read_bytes()[row.offset : row.offset + row.length]
        )
        assert row.capture_no == capture_counts[row.url_key]
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Page-ID: {row.page_id}\r\n".encode() in record
        )


def test_empty_input_produces_empty_archive(table, tmp_path):
    assert resolve_revisits(
        build_capture_index(write_archive(table([], PAGES_SCHEMA), str(tmp_path)))
    ).isEmpty()


def test_archived_pages_query_matches_reference(spark, data_dir):
    expected = expected_report(
        read_table_columns(data_dir, "pages", "page_id", "url", "html")
    )
    assert_rows_equal(
        queries.archived_pages(spark, data_dir).select(REPORT_COLUMNS), expected
    )
