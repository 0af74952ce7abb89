"""Capture, archive and deduplicate the live feed: ``delivery_id``, ``received_at`` and a JSON ``payload``."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    struct,
    to_json,
    translate,
    xxhash64,
)

from quintet.functions.times import instant_to_utc, utc_literal
from quintet.sources.messages import (
    DEFAULT_BOUNDING_BOX,
    BoundingBox,
    parse_messages,
    with_message_fields,
)
from quintet.sources.store import VersionedTable
from quintet.sources.tables import create_inline_table
from quintet.streaming.runner import run, run_foreach_batch
from quintet.workspace import materialize

ARCHIVE_OPTIONS = {
    "maxRecordsPerFile": "1000",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
CAPTURED_SCHEMA = (
    "delivery_id bigint, received_at timestamp_ntz, lon double, lat double, line string"
)


def lines_to_deliveries(lines: DataFrame, are_payloads: bool = True) -> DataFrame:
    """Convert lines from ``read_line_stream``, either JSON payloads or plain text, to the delivery schema.

    ``received_at`` is the batch start time, and ``delivery_id`` is a hash of that time and the line. A retried batch
    therefore produces the same deliveries, and identical lines in a batch share an id. Plain text lines have no message
    id or coordinates, so jobs that require those skip them.
    """
    batch_timestamp = current_timestamp()
    return lines.select(
        xxhash64(batch_timestamp, "text").alias("delivery_id"),
        instant_to_utc(batch_timestamp).alias("received_at"),
        (col("text") if are_payloads else to_json(struct("text"))).alias("payload"),
    )


def single_line_text() -> Column:
    """Return the message text with each line feed replaced by a space."""
    return translate("text", "\n", " ").alias("line")


def capture_messages(
    deliveries: DataFrame,
    out_dir: str,
    area: BoundingBox = DEFAULT_BOUNDING_BOX,
    run_seconds: float | None = None,
) -> DataFrame:
    """Append one row per message in ``area`` to the ``lines`` table and return the full table.

    The raw payloads of those messages go to ``archive``. Deliveries that are not valid messages go to ``quarantine``.
    """
    spark = deliveries.sparkSession
    lines_table = VersionedTable(spark, f"{out_dir}/lines", CAPTURED_SCHEMA)
    archive_table = VersionedTable(
        spark, f"{out_dir}/archive", format="json", options=ARCHIVE_OPTIONS
    )
    quarantine_table = VersionedTable(spark, f"{out_dir}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        valid_df = batch_df.filter(isnotnull("text"))
        lines_table.append(
            valid_df.select(
                "delivery_id", "received_at", "lon", "lat", single_line_text()
            ),
            batch_id,
        )
        archive_table.append(valid_df.select(*deliveries.columns), batch_id)
        quarantine_table.append(
            batch_df.filter(isnull("text")).select(*deliveries.columns), batch_id
        )

    filtered_df = with_message_fields(deliveries).filter(
        isnull("text") | area.holds_message()
    )
    run_foreach_batch(filtered_df, write_batch, out_dir, run_seconds)
    return lines_table.read()


def archive_feed(
    deliveries: DataFrame, out_dir: str, run_seconds: float | None = None
) -> DataFrame:
    """Write all deliveries, including malformed ones, to small JSON Lines files in ``archive`` and read them back."""
    writer = deliveries.writeStream.format("json").options(
        path=f"{out_dir}/archive", **ARCHIVE_OPTIONS
    )
    run(writer, out_dir, run_seconds)
    return deliveries.sparkSession.read.options(**ARCHIVE_OPTIONS).json(
        f"{out_dir}/archive", deliveries.schema
    )


def capture_timed_session(
    deliveries: DataFrame,
    out_dir: str,
    start_time: datetime | None = None,
    seconds: float = 300,
) -> DataFrame:
    """Write messages received before the session ends to ``lines``, then stop the stream and return them.

    The session starts at ``start_time`` (UTC), which defaults to now. Its end time is persisted on the first call and
    reused on every restart.
    """
    spark = deliveries.sparkSession
    session_table = VersionedTable(spark, f"{out_dir}/session", "ends_at timestamp_ntz")
    if session_table.latest_version() < 0:
        session_table.replace(
            create_inline_table(
                spark,
                [(_to_naive_utc(start_time) + timedelta(seconds=seconds),)],
                session_table.schema,
            )
        )
    end_time = session_table.read().first().ends_at

    session_messages = parse_messages(
        deliveries.filter(col("received_at") < utc_literal(end_time))
    )
    lines = session_messages.select("delivery_id", "received_at", single_line_text())
    writer = lines.writeStream.format("parquet").option("path", f"{out_dir}/lines")
    remaining_seconds = (end_time - _to_naive_utc(None)).total_seconds()
    if remaining_seconds > 0:
        run(writer, out_dir, remaining_seconds)
    run(writer, out_dir)
    return spark.read.schema(lines.schema).parquet(f"{out_dir}/lines")


def _to_naive_utc(timestamp: datetime | None) -> datetime:
    timestamp = timestamp or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def deduplicate_messages(
    deliveries: DataFrame, out_dir: str, run_seconds: float | None = None
) -> DataFrame:
    """Upsert one row per message id into the ``messages`` table, with its earliest delivery and delivery count.

    Duplicates can arrive at any time, so there is no watermark. State has one entry per id and is stored on disk.
    """
    first_delivery = F.min(struct("received_at", "delivery_id", "text"))
    deduplicated_df = (
        parse_messages(deliveries)
        .filter(isnotnull("message_id"))
        .groupBy("message_id")
        .agg(
            first_delivery["delivery_id"].alias("delivery_id"),
            first_delivery["received_at"].alias("received_at"),
            first_delivery["text"].alias("message_text"),
            count("*").alias("deliveries"),
        )
    )
    messages_table = VersionedTable(
        deliveries.sparkSession,
        f"{out_dir}/messages",
        deduplicated_df.schema.toDDL(),
        key=("message_id",),
    )
    run_foreach_batch(deduplicated_df, messages_table.upsert, out_dir, run_seconds)
    return messages_table.read()
