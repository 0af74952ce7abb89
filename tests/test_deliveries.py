"""Tests for quarantine handling and rerun behaviour of the ingestion jobs."""

import re

import pytest

from quintet.plans.deliveries import queries
from quintet.plans.deliveries.loads import parse_posts
from quintet.plans.deliveries.rating_store import upsert_rating_files, init_rating_store
from quintet.sources.store import VersionedTable
from quintet.sources.tables import SCHEMAS
from tests import odd_rows
from tests.compare import assert_rows_equal


@pytest.mark.parametrize(
    ("load", "folder", "header_lines"),
    [
        (queries.ratings_csv_load, "ratings/", 1),
        (queries.posts_csv_load, "posts/", 0),
        (queries.passenger_csv_union, "passengers/", 1),
    ],
)
def test_every_line_is_either_loaded_or_quarantined(
    spark, odd_dir, tmp_path, load, folder, header_lines
):
    input_lines = {
        (path, line_no, line)
        for path, body in odd_rows.CSV_FILES
        for line_no, line in enumerate(re.split("\r?\n", body), 1)
        if path.startswith(folder) and line_no > header_lines and line
    }
    n_loaded = load(spark, odd_dir, str(tmp_path)).count()
    quarantined = [
        tuple(row)
        for row in VersionedTable(spark, f"{tmp_path}/quarantine")
        .read()
        .drop("problem")
        .collect()
    ]
    assert (
        quarantined
        and set(quarantined) <= input_lines
        and n_loaded + len(quarantined) == len(input_lines)
    )


def test_parse_posts_reads_long_field_and_rejects_unbalanced_quotes(table):
    # The second line is intentionally truncated.
    body = '4,1,,,,"' + 'a ""b"", ' * 50_000 + '"\n4,2,,,,"cut off'
    valid_df, rejected_df = parse_posts(table([("a.csv", body)], SCHEMAS["csv_files"]))
    assert_rows_equal(valid_df, [("a.csv", 1, 1, 'a "b", ' * 50_000)])
    assert_rows_equal(
        rejected_df.select("line_no", "problem"), [(2, "unbalanced quotes")]
    )


def test_upsert_keeps_latest_rating_and_is_idempotent(spark, table, tmp_path):
    init_rating_store(
        table([(1, 1, 3.0, 10), (1, 2, 3.0, 10)], SCHEMAS["ratings"]), str(tmp_path)
    )
    files_df = table(
        [("a.csv", "header\n1,1,1.0,11\n1,2,5.0,9\n2,1,2.0,1\nbad\n")],
        SCHEMAS["csv_files"],
    )
    expected = [
        (1, 1, 1.0, 11, "updated"),
        (1, 2, 3.0, 10, "kept"),
        (2, 1, 2.0, 1, "inserted"),
    ]
    assert_rows_equal(upsert_rating_files(files_df, str(tmp_path)), expected)
    assert_rows_equal(
        upsert_rating_files(files_df, str(tmp_path)),
        [(*row[:4], "kept") for row in expected],
    )
    assert (
        VersionedTable(spark, f"{tmp_path}/quarantine", key=("file_path", "line_no"))
        .read()
        .count()
        == 1
    )


def test_error_log_lists_unreadable_files_and_retains_previous_runs(
    spark, odd_dir, tmp_path
):
    expected = [
        ("repo_files", "ann/lab/failed.ipynb", "not_fetched"),
        *(
            ("repo_files", f"ann/lab/{name}.ipynb", "bad_notebook")
            for name in ("cut", "tail", "old", "object", "empty")
        ),
        *(("audio_clips", path, "bad_audio") for path in odd_rows.BROKEN_CLIPS),
    ]
    for _ in range(2):
        errors_df = queries.unreadable_file_log(spark, odd_dir, str(tmp_path))
        assert_rows_equal(errors_df.filter("detail <> ''").drop("detail"), expected)
    errors_per_run_df = (
        VersionedTable(spark, f"{tmp_path}/error_log")
        .read()
        .groupBy("logged_at")
        .count()
    )
    assert_rows_equal(errors_per_run_df.select("count"), [(len(expected),)] * 2)
