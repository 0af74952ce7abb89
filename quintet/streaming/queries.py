"""Run the streaming jobs over all available data in the ``stream_messages``, ``ratings`` and ``repo_files`` tables."""

from pyspark.sql import DataFrame, SparkSession

from quintet.operators.terms import collect_stop_words
from quintet.plans.sentiment.model import train_model
from quintet.plans.sentiment.queries import custom_model_evaluation
from quintet.plans.sentiment.search import deploy_best_featurizer
from quintet.sources.models import ModelStore
from quintet.sources.tables import load
from quintet.streaming.crawl import track_library_popularity
from quintet.streaming.feed import (
    archive_feed,
    capture_messages,
    deduplicate_messages,
    lines_to_deliveries,
    capture_timed_session,
)
from quintet.streaming.ratings import track_genre_ratings
from quintet.streaming.runner import replay_in_order, read_table_stream
from quintet.streaming.sentiment import (
    count_by_arrival_time,
    count_by_event_time,
    record_batch_history,
    score_messages,
)
from quintet.workspace import resolve_output_folder, ensure_parallelism


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table_stream(spark, data_dir, "stream_messages"),
        like=load(spark, data_dir, "stream_messages"),
    )


def _prepare_model_and_output_dirs(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[str, str]:
    """Return the model and output folders, first training a model on all posts if none is saved."""
    out_dir = resolve_output_folder(spark, out_dir)
    if ModelStore(spark, f"{out_dir}/model").version() < 0:
        train_model(load(spark, data_dir, "labeled_posts"), f"{out_dir}/model")
    return f"{out_dir}/model", out_dir


def stream_message_capture(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Capture one line of text per message in the default bounding box and archive the raw payloads."""
    return capture_messages(
        _read_message_stream(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def stream_raw_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive every raw payload in small JSON Lines files for later replay."""
    return archive_feed(
        read_table_stream(spark, data_dir, "stream_messages"),
        resolve_output_folder(spark, out_dir),
    )


def stream_timed_session(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Capture the text of messages received in a five-minute session starting at the feed's first delivery."""
    start_time = (
        load(spark, data_dir, "stream_messages").agg({"received_at": "min"}).first()[0]
    )
    return capture_timed_session(
        _read_message_stream(spark, data_dir),
        resolve_output_folder(spark, out_dir),
        start_time,
        seconds=300 if start_time else 0,
    )


def stream_unique_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the message stream by message id."""
    return deduplicate_messages(
        _read_message_stream(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def stream_raw_line_repeats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count deliveries per message from socket-style input: raw payloads without delivery ids or arrival times."""
    lines = _read_message_stream(spark, data_dir).selectExpr("payload AS text")
    deduplicated_df = deduplicate_messages(
        lines_to_deliveries(lines), resolve_output_folder(spark, out_dir)
    )
    return deduplicated_df.select("message_id", "deliveries")


def stream_message_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each message's probability and sentiment band with the saved sentiment model."""
    return score_messages(
        _read_message_stream(spark, data_dir),
        *_prepare_model_and_output_dirs(spark, data_dir, out_dir),
    )


def stream_challenger_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each message's probability and band with a saved Spark ML pipeline, the challenger to naive Bayes."""
    out_dir = resolve_output_folder(spark, out_dir)
    if ModelStore(spark, f"{out_dir}/model").version() < 0:
        custom_model_evaluation(spark, data_dir, f"{out_dir}/model")
    return score_messages(
        _read_message_stream(spark, data_dir), f"{out_dir}/model", out_dir
    )


def sentiment_winner_deploy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the best featurizer on all posts, save the model, and compute each message's probability and band."""
    out_dir = resolve_output_folder(spark, out_dir)
    posts = ensure_parallelism(load(spark, data_dir, "labeled_posts"))
    best_featurizer = deploy_best_featurizer(
        posts, collect_stop_words(load(spark, data_dir, "stop_words")), out_dir
    )
    return score_messages(
        _read_message_stream(spark, data_dir),
        f"{out_dir}/model",
        out_dir,
        tags=best_featurizer._asdict(),
    )


def stream_sentiment_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count negative, neutral and positive messages in the default bounding box per 30-second arrival-time window."""
    return count_by_arrival_time(
        _read_message_stream(spark, data_dir),
        *_prepare_model_and_output_dirs(spark, data_dir, out_dir),
    )


def stream_event_time_bands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count messages by sentiment per 30-second event-time window, updating the counts as late data arrives."""
    return count_by_event_time(
        _read_message_stream(spark, data_dir),
        *_prepare_model_and_output_dirs(spark, data_dir, out_dir),
    )


def stream_batch_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the feed in delivery order and record the three sentiment counts for each batch."""
    model_dir, out_dir = _prepare_model_and_output_dirs(spark, data_dir, out_dir)
    deliveries = replay_in_order(
        load(spark, data_dir, "stream_messages"), "delivery_id", f"{out_dir}/replay"
    )
    return record_batch_history(deliveries, model_dir, out_dir)


def stream_genre_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the rating count and mean per genre, using each user's latest rating of each movie."""
    ratings = read_table_stream(spark, data_dir, "ratings")
    movies = load(spark, data_dir, "movies")
    return track_genre_ratings(ratings, movies, resolve_output_folder(spark, out_dir))


def stream_import_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track library popularity during a crawl, retracting the counts of owners who reach the file limit."""
    return track_library_popularity(
        read_table_stream(spark, data_dir, "repo_files"),
        resolve_output_folder(spark, out_dir),
    )
