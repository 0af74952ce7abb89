"""Tests that line numbering is stable across splits, files, batches and crashes. All messages are synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from quintet.plans.sentiment.model import train_model
from quintet.sources import files
from quintet.sources.tables import load
from quintet.streaming.feed import (
    capture_messages,
    deduplicate_messages,
    capture_timed_session,
)
from quintet.streaming.lines import read_delivery_stream, ingest_numbered_lines
from quintet.streaming.runner import read_line_stream
from quintet.streaming.sentiment import record_batch_history
from tests.compare import assert_rows_equal
from tests.files import delete_last_commit

# Each entry is (raw line, message text, whether the message is a duplicate).
FEED = [
    ('{"id": 1}', None, False),
    ('{"id": 1, "text": "good\\nday", "lon": -74, "lat": 40.7}', "good day", False),
    ("", None, False),
    ("", None, False),
    ('{"id": 1, "text": "again"}', "again", True),
    (" \té🙂  ", None, False),
    ('{"id": "1", "text": ""}', "", False),
    ('{"id": "1", "text": ""}', "", False),
    ('{"id": 2, "text": "bad"}', "bad", False),
    ('{"id": 2, "text": "bad"}', "bad", True),
    ('{"id": 2, "text": "cut', None, False),
]
NUMBERED_FEED = [(line_no, *row) for line_no, row in enumerate(FEED)]


def write_feed_file(
    base_dir: Path, start: int, stop: int, feed: list[tuple] = FEED
) -> None:
    """Write ``feed[start:stop]`` to a file. Modification times follow feed order; file names sort in reverse."""
    file = base_dir / "feed" / f"{9999 - start}.txt"
    file.parent.mkdir(exist_ok=True)
    file.write_text("".join(f"{line}\n" for line, *_ in feed[start:stop]), "utf-8")
    os.utime(file, (1_000_000 + start,) * 2)


@pytest.fixture
def catch_up(spark, tmp_path):
    return lambda: ingest_numbered_lines(
        read_line_stream(spark, path=f"{tmp_path}/feed"), f"{tmp_path}/out"
    )


def test_crash_recovery_does_not_drop_duplicate_or_renumber_lines(
    catch_up, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("simulated crash")

    write_feed_file(tmp_path, 0, 3)
    assert_rows_equal(catch_up(), NUMBERED_FEED[:3])
    delete_last_commit(tmp_path / "out")
    write_feed_file(tmp_path, 3, len(FEED))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(files, "rename", simulate_crash)
        catch_up()
    assert_rows_equal(catch_up(), NUMBERED_FEED)


def test_batch_preserves_order_across_files_and_splits(
    catch_up, tmp_path, configure, as_if_large
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    feed = [
        (
            json.dumps({"id": line_no % 7, "text": str(line_no)}),
            str(line_no),
            line_no >= 7,
        )
        for line_no in range(400)
    ]
    for start, stop in [(0, 5), (5, 300), (300, 310), (310, 400)]:
        write_feed_file(tmp_path, start, stop, feed)
    assert_rows_equal(catch_up(), [(line_no, *row) for line_no, row in enumerate(feed)])


def test_lines_from_non_file_source_are_numbered(spark, tmp_path):
    lines_df = read_line_stream(
        spark, "rate-micro-batch", rowsPerBatch="6", numPartitions="1"
    )
    assert_rows_equal(
        ingest_numbered_lines(lines_df, str(tmp_path)),
        [(i, str(i), None, False) for i in range(6)],
    )


def test_downstream_jobs_consume_delivery_stream(spark, catch_up, odd_dir, tmp_path):
    write_feed_file(tmp_path, 0, len(FEED))
    catch_up()
    stream_df = read_delivery_stream(spark, f"{tmp_path}/out")
    assert_rows_equal(
        capture_messages(stream_df, f"{tmp_path}/capture").select(
            "delivery_id", "line"
        ),
        [(1, "good day")],
    )
    assert_rows_equal(
        deduplicate_messages(stream_df, f"{tmp_path}/unique").select(
            "delivery_id", "deliveries"
        ),
        [(1, 2), (8, 2)],
    )
    captured_df = capture_timed_session(
        stream_df, f"{tmp_path}/session", datetime.now(UTC) - timedelta(seconds=300)
    )
    assert_rows_equal(
        captured_df.select("delivery_id"), [(1,), (4,), (6,), (7,), (8,), (9,)]
    )
    train_model(load(spark, odd_dir, "labeled_posts"), f"{tmp_path}/model")
    history_df = record_batch_history(
        stream_df, f"{tmp_path}/model", f"{tmp_path}/history"
    )
    assert_rows_equal(
        history_df.select("first_id", "last_id", "deliveries"), [(0, 10, 11)]
    )
