"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import random
import time
from datetime import timedelta

import pytest
from pyspark.sql.functions import substring_index

from quintet.plans.deliveries.rating_store import rating_store
from quintet.plans.sentiment.model import train_model
from quintet.plans.sentiment.serving import with_probability
from quintet.plans.sentiment.sql import BAND_COUNTS_SQL, SCORED_MESSAGES_SQL
from quintet.sources.messages import parse_messages
from quintet.sources.store import VersionedTable
from quintet.sources.tables import SCHEMAS, load
from quintet.streaming import queries, sql
from quintet.streaming.crawl import track_library_popularity
from quintet.streaming.feed import (
    archive_feed,
    capture_messages,
    deduplicate_messages,
    lines_to_deliveries,
    capture_timed_session,
)
from quintet.streaming.ratings import track_genre_ratings
from quintet.streaming.runner import (
    STATE_STORE_PROVIDER_KEY,
    read_line_stream,
    run_foreach_batch,
    read_table_stream,
)
from quintet.streaming.sentiment import (
    count_by_arrival_time,
    count_by_event_time,
    record_batch_history,
    score_messages,
)
from tests import odd_rows
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows, run_sql
from tests.files import delete_last_commit, write_table, write_tree


@pytest.fixture(scope="module")
def model_dir(spark, odd_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("model"))
    train_model(load(spark, odd_dir, "labeled_posts"), folder)
    return folder


@pytest.fixture
def jobs(spark, odd_dir, model_dir) -> dict:
    """Map each job name to its source table and a callable that takes a stream and an output folder."""
    movies_df = load(spark, odd_dir, "movies")
    start_time = min(received_at for _, received_at, _ in odd_rows.DELIVERIES)
    return {
        "message_capture": ("stream_messages", capture_messages),
        "raw_archive": ("stream_messages", archive_feed),
        "timed_session": (
            "stream_messages",
            lambda feed_df, out_dir: capture_timed_session(
                feed_df, out_dir, start_time
            ),
        ),
        "unique_messages": ("stream_messages", deduplicate_messages),
        "message_scores": (
            "stream_messages",
            lambda feed_df, out_dir: score_messages(feed_df, model_dir, out_dir),
        ),
        "sentiment_counts": (
            "stream_messages",
            lambda feed_df, out_dir: count_by_arrival_time(feed_df, model_dir, out_dir),
        ),
        "event_time_bands": (
            "stream_messages",
            lambda feed_df, out_dir: count_by_event_time(feed_df, model_dir, out_dir),
        ),
        "genre_ratings": (
            "ratings",
            lambda ratings_df, out_dir: track_genre_ratings(
                ratings_df, movies_df, out_dir
            ),
        ),
        "import_counts": ("repo_files", track_library_popularity),
    }


@pytest.mark.parametrize(
    "name",
    [
        "message_capture",
        "raw_archive",
        "timed_session",
        "unique_messages",
        "message_scores",
        "sentiment_counts",
        "event_time_bands",
        "genre_ratings",
        "import_counts",
    ],
)
def test_stream_matches_batch_result_after_shuffled_input_and_crash(
    spark, odd_dir, jobs, tmp_path, name
):
    table_name, job = jobs[name]
    rows = random.Random(7).sample(
        odd_rows.TABLES[table_name], len(odd_rows.TABLES[table_name])
    )
    for part in range(3):
        write_table(
            tmp_path / f"{table_name}.parquet" / f"{part}.parquet",
            table_name,
            rows[part::3],
        )
        result_df = job(
            read_table_stream(spark, str(tmp_path), table_name), f"{tmp_path}/out"
        )
        if part == 1:
            delete_last_commit(tmp_path / "out")
    assert_matches_sql(result_df, getattr(sql, f"STREAM_{name.upper()}_SQL"), odd_dir)


def test_batch_history_records_each_batch_exactly_once_after_crash(
    spark, data_dir, tmp_path
):
    history = (
        queries.stream_batch_history(spark, data_dir, str(tmp_path))
        .orderBy("batch_no")
        .collect()
    )
    assert len(history) >= 3
    assert all(
        earlier.last_id < later.first_id for earlier, later in zip(history, history[1:])
    )
    assert (
        sum(batch.deliveries for batch in history)
        == load(spark, data_dir, "stream_messages").count()
    )
    for batch in history:
        range_filter = f"delivery_id BETWEEN {batch.first_id} AND {batch.last_id}"
        expected = run_sql(
            f"SELECT {BAND_COUNTS_SQL} FROM ({SCORED_MESSAGES_SQL}) WHERE {range_filter}",
            data_dir,
        )
        assert_rows_equal(expected, [(batch.negative, batch.neutral, batch.positive)])

    delete_last_commit(tmp_path)
    assert_rows_equal(
        queries.stream_batch_history(spark, data_dir, str(tmp_path)), history
    )


def test_capture_archives_accepted_messages_and_quarantines_invalid_payloads(
    spark, odd_dir, tmp_path
):
    captured_ids = {
        row.delivery_id
        for row in queries.stream_message_capture(
            spark, odd_dir, str(tmp_path)
        ).collect()
    }
    archive_df = VersionedTable(
        spark, f"{tmp_path}/archive", SCHEMAS["stream_messages"], format="json"
    ).read()
    assert_rows_equal(
        archive_df,
        [delivery for delivery in odd_rows.DELIVERIES if delivery[0] in captured_ids],
    )
    assert_rows_equal(
        VersionedTable(spark, f"{tmp_path}/quarantine").read(),
        odd_rows.DELIVERIES[7:16],
    )


def test_archive_writes_at_most_1000_records_per_file(spark, tmp_path):
    write_table(
        tmp_path / "stream_messages.parquet",
        "stream_messages",
        [(n, odd_rows.START_TIME, "") for n in range(2500)],
    )
    queries.stream_raw_archive(spark, str(tmp_path), f"{tmp_path}/out")
    record_counts = [
        len(file.read_text().splitlines())
        for file in (tmp_path / "out" / "archive").glob("*.json")
    ]
    assert sorted(record_counts) == [500, 1000, 1000]


def test_restarted_session_keeps_original_end_time(spark, odd_dir, tmp_path):
    write_table(
        tmp_path / "stream_messages.parquet" / "0.parquet",
        "stream_messages",
        odd_rows.DELIVERIES[:3],
    )
    feed_df = read_table_stream(spark, str(tmp_path), "stream_messages")
    out_dir = f"{tmp_path}/out"
    first_run_rows = to_sorted_rows(
        capture_timed_session(feed_df, out_dir, odd_rows.START_TIME, seconds=10)
    )
    write_table(
        tmp_path / "stream_messages.parquet" / "1.parquet",
        "stream_messages",
        odd_rows.DELIVERIES[3:],
    )
    assert len(first_run_rows) == 3
    assert_rows_equal(
        capture_timed_session(
            feed_df, out_dir, odd_rows.START_TIME + timedelta(days=1)
        ),
        first_run_rows,
    )


def test_live_session_runs_for_full_duration_then_stops(spark, odd_dir, tmp_path):
    start_time = time.monotonic()
    lines_df = capture_timed_session(
        read_table_stream(spark, odd_dir, "stream_messages"), str(tmp_path), seconds=2
    )
    assert time.monotonic() - start_time >= 2 and not spark.streams.active
    assert lines_df.count() == 10


def test_timed_run_scores_and_counts_plain_text_lines(spark, model_dir, tmp_path):
    # The lines are synthetic test data.
    lines_df = read_line_stream(
        spark,
        path=write_tree(
            tmp_path / "in", {"a.txt": "good " * 9 + "\n" + "bad " * 9 + "\nhm\n"}
        ),
    )
    scores_df = score_messages(
        lines_df, model_dir, f"{tmp_path}/scores", run_seconds=0.1
    )
    bands_df = scores_df.select(substring_index("text", " ", 1), "band")
    assert_rows_equal(
        bands_df, [("good", "positive"), ("bad", "negative"), ("hm", "neutral")]
    )
    counts_df = count_by_arrival_time(
        lines_df, model_dir, f"{tmp_path}/counts", interval_seconds=1, run_seconds=0.1
    )
    assert_rows_equal(counts_df.drop("window_start"), [(1, 1, 1)])


def test_watermark_drops_late_messages(spark, model_dir, tmp_path):
    earliest = odd_rows.DELIVERIES[0]
    latest = odd_rows.DELIVERIES[-1]
    for part, delivery in enumerate([latest, earliest]):
        write_table(
            tmp_path / "stream_messages.parquet" / f"{part}.parquet",
            "stream_messages",
            [delivery],
        )
        feed_df = read_table_stream(spark, str(tmp_path), "stream_messages")
        counts_df = count_by_arrival_time(
            feed_df, model_dir, f"{tmp_path}/out", forget_after="10 minutes"
        )
    assert_rows_equal(counts_df.select("window_start"), [(latest[1],)])


def test_small_batch_avoids_full_scan_of_large_state_table(
    spark, table, tmp_path, configure
):
    state_table = rating_store(spark, str(tmp_path))
    state_table.upsert(
        spark.range(3_000_000).selectExpr(
            "id DIV 10 user_id", "id % 10 movie_id", "3D rating", "0L rated_at"
        )
    )
    state_table.upsert(table([(7, 0, 5.0, 1), (8, 0, 5.0, 1)], SCHEMAS["ratings"]))
    configure({"spark.sql.adaptive.enabled": "false"})
    pruned_df = state_table.read(near=table([(7,)], "user_id bigint"))
    assert sorted(row.rating for row in pruned_df.collect() if row.user_id == 7) == [
        3.0
    ] * 9 + [5.0]
    scans = pruned_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert (
        sum(
            scans.apply(n).metrics().apply("numOutputRows").value()
            for n in range(scans.size())
        )
        < 200_000
    )


def test_stream_uses_rocksdb_state_store_without_changing_caller_conf(
    spark, odd_dir, tmp_path
):
    providers = []

    def record_providers(batch_df, _) -> None:
        providers.append(
            [
                session.conf.get(STATE_STORE_PROVIDER_KEY, None)
                for session in (spark, batch_df.sparkSession)
            ]
        )

    run_foreach_batch(
        read_table_stream(spark, odd_dir, "ratings"), record_providers, str(tmp_path)
    )
    ((caller_provider, stream_provider),) = providers
    assert caller_provider is None and "RocksDB" in stream_provider


def test_feed_jobs_accept_raw_lines_converted_to_deliveries(spark, model_dir, tmp_path):
    # The payloads are synthetic test data.
    payloads = '{"id":1,"text":"good","lon":-74,"lat":40.7}\n{"id":1,"text":"good"}\nnot json\n'
    lines_df = read_line_stream(
        spark, path=write_tree(tmp_path / "in", {"a.txt": payloads})
    )
    feed_df = lines_to_deliveries(lines_df)
    assert_rows_equal(
        capture_messages(feed_df, f"{tmp_path}/capture").select("line"), [("good",)]
    )
    assert_rows_equal(
        deduplicate_messages(feed_df, f"{tmp_path}/unique").select(
            "message_id", "deliveries"
        ),
        [(1, 2)],
    )
    history_df = record_batch_history(
        lines_to_deliveries(lines_df, are_payloads=False),
        model_dir,
        f"{tmp_path}/history",
    )
    assert_rows_equal(
        history_df.selectExpr("deliveries", "negative + neutral + positive"), [(3, 3)]
    )


def test_saved_pipeline_gives_same_scores_in_streaming_and_batch(
    spark, odd_dir, tmp_path
):
    streamed_df = queries.stream_challenger_scores(spark, odd_dir, str(tmp_path)).drop(
        "band"
    )
    expected_df = with_probability(
        parse_messages(load(spark, odd_dir, "stream_messages")), f"{tmp_path}/model"
    )
    assert_rows_equal(
        streamed_df, to_sorted_rows(expected_df.select(streamed_df.columns))
    )
    assert streamed_df.select("probability").distinct().count() > 1
