"""Streaming sentiment scoring with a saved model: naive Bayes with any featurizer, or a Spark ML pipeline.

A source is the message feed with a JSON ``payload`` column or, where noted, a stream of lines in a ``text`` column.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    pmod,
    unix_millis,
    window,
)

from quintet.functions.times import instant_to_utc, millis_to_instant, utc_to_instant
from quintet.plans.sentiment.model import DEFAULT_CUTOFFS, Cutoffs
from quintet.plans.sentiment.serving import with_probability
from quintet.sources.messages import (
    DEFAULT_BOUNDING_BOX,
    BoundingBox,
    parse_messages,
    with_message_fields,
)
from quintet.sources.store import VersionedTable
from quintet.streaming.runner import run, run_foreach_batch

INTERVAL_SECONDS = 30
HISTORY_SCHEMA = (
    "batch_no bigint, first_id bigint, last_id bigint, deliveries bigint, "
    "negative bigint, neutral bigint, positive bigint"
)


def score_text_stream(
    source: DataFrame, model_dir: str, bounding_box: BoundingBox | None = None
) -> DataFrame:
    """Add ``probability`` to the messages within ``bounding_box``, or to all text lines along with an arrival time."""
    if "payload" in source.columns:
        texts = parse_messages(source, bounding_box)
    else:
        texts = source.withColumn("received_at", instant_to_utc(current_timestamp()))
    return with_probability(texts, model_dir)


def score_messages(
    source: DataFrame,
    model_dir: str,
    out_dir: str,
    run_seconds: float | None = None,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    tags: Mapping[str, object] | None = None,
) -> DataFrame:
    """Append the probability and band of each message or text line to ``scores`` and return the full table.

    ``tags`` are constant columns to store with each score, such as the model's hyperparameters.
    """
    id_column = "delivery_id" if "payload" in source.columns else "text"
    tag_columns = [lit(value).alias(name) for name, value in (tags or {}).items()]
    scores = score_text_stream(source, model_dir).select(
        id_column, *tag_columns, "probability", cutoffs.band().alias("band")
    )
    run(
        scores.writeStream.format("parquet").option("path", f"{out_dir}/scores"),
        out_dir,
        run_seconds,
    )
    return source.sparkSession.read.schema(scores.schema).parquet(f"{out_dir}/scores")


def count_by_arrival_time(
    source: DataFrame,
    model_dir: str,
    out_dir: str,
    interval_seconds: int = INTERVAL_SECONDS,
    run_seconds: float | None = None,
    bounding_box: BoundingBox | None = DEFAULT_BOUNDING_BOX,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    forget_after: str | None = None,
) -> DataFrame:
    """Count negative, neutral and positive messages or text lines per arrival-time window and upsert into ``counts``.

    By default there is no watermark, so late data is always counted at the cost of one small state row per window.
    Set ``forget_after`` to a watermark delay such as ``"2 days"`` to bound the state and drop messages later than that.
    """
    events = score_text_stream(source, model_dir, bounding_box).withColumn(
        "time", utc_to_instant(col("received_at"))
    )
    return _count_by_window(
        events,
        cutoffs.band_counts(),
        out_dir,
        interval_seconds,
        run_seconds,
        forget_after,
    )


def count_by_event_time(
    deliveries: DataFrame,
    model_dir: str,
    out_dir: str,
    interval_seconds: int = INTERVAL_SECONDS,
    run_seconds: float | None = None,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    forget_after: str | None = None,
) -> DataFrame:
    """Like ``count_by_arrival_time``, but windowed by event time, so a ``late`` message updates an earlier window."""
    events = score_text_stream(deliveries, model_dir).withColumn(
        "time", millis_to_instant(col("ts_ms"))
    )
    interval_ms = 1000 * interval_seconds
    window_end_ms = col("ts_ms") - pmod("ts_ms", lit(interval_ms)) + interval_ms
    late_count = count_if(
        unix_millis(utc_to_instant(col("received_at"))) >= window_end_ms
    ).alias("late")
    return _count_by_window(
        events,
        [*cutoffs.band_counts(), late_count],
        out_dir,
        interval_seconds,
        run_seconds,
        forget_after,
    )


def _count_by_window(
    events: DataFrame,
    count_exprs: list[Column],
    out_dir: str,
    interval_seconds: int,
    run_seconds: float | None,
    forget_after: str | None,
) -> DataFrame:
    if forget_after:
        events = events.withWatermark("time", forget_after)
    windowed = events.groupBy(window("time", f"{interval_seconds} seconds")).agg(
        *count_exprs
    )
    counts = windowed.select(
        instant_to_utc(col("window.start")).alias("window_start"), *windowed.columns[1:]
    )
    counts_table = VersionedTable(
        events.sparkSession,
        f"{out_dir}/counts",
        counts.schema.toDDL(),
        key=("window_start",),
    )
    run_foreach_batch(
        counts,
        counts_table.upsert,
        out_dir,
        run_seconds,
        trigger_seconds=interval_seconds,
    )
    return counts_table.read()


def record_batch_history(
    deliveries: DataFrame,
    model_dir: str,
    out_dir: str,
    run_seconds: float | None = None,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Append one row per non-empty micro-batch to ``history``, with its delivery ID range and sentiment counts."""
    spark = deliveries.sparkSession
    history = VersionedTable(spark, f"{out_dir}/history", HISTORY_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        summary = batch.agg(
            lit(batch_id).cast("bigint").alias("batch_no"),
            F.min("delivery_id").alias("first_id"),
            F.max("delivery_id").alias("last_id"),
            count("*").alias("deliveries"),
            *cutoffs.band_counts(),
        )
        history.append(summary.filter(col("deliveries") > 0), batch_id)

    scored = with_probability(with_message_fields(deliveries), model_dir).select(
        "delivery_id", "probability"
    )
    run_foreach_batch(scored, write_batch, out_dir, run_seconds)
    return history.read()
