"""Assign sequential ids to raw text lines and store them as deliveries for downstream streaming jobs."""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from quintet.functions.times import instant_to_utc
from quintet.operators.joins import Lookup, join_lookup
from quintet.operators.ranking import with_running_totals
from quintet.sources import files
from quintet.sources.messages import with_message_fields
from quintet.sources.store import VersionedTable
from quintet.sources.tables import SCHEMAS, create_inline_table
from quintet.streaming.feed import single_line_text
from quintet.streaming.runner import MAX_BYTES_PER_BATCH, run_foreach_batch
from quintet.workspace import materialize

STORED_DELIVERY_SCHEMA = (
    f"{SCHEMAS['stream_messages']}, message_text string, is_repeat boolean"
)


def ingest_numbered_lines(
    lines: DataFrame, out_dir: str, run_seconds: float | None = None
) -> DataFrame:
    """Store every line from ``read_line_stream`` in ``deliveries`` and return all lines ingested so far.

    ``line_no``, which is also the delivery id, is a 0-based sequence across the whole feed. File sources are ordered by
    modification time and then path, other sources by partition. ``received_at`` is the batch start time.
    ``message_text`` is null for invalid messages, and ``is_repeat`` flags messages whose id has already been seen.

    Each batch's folder is published by a single rename after all other writes finish, and is then immutable. A retried
    batch therefore never duplicates or renumbers lines that a downstream job may have read.
    """
    spark = lines.sparkSession
    deliveries_dir = _get_deliveries_folder(lines.sparkSession, out_dir)
    progress_table = VersionedTable(spark, f"{out_dir}/progress", "n_lines bigint")
    seen_ids_table = VersionedTable(
        spark,
        f"{out_dir}/seen",
        "message_id bigint, delivery_id bigint",
        cluster_by="message_id",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{deliveries_dir}/{batch_id:010d}"
        staging_dir = f"{out_dir}/drafts/{uuid.uuid4().hex}"
        if files.exists(spark, batch_dir):
            return
        (n_previous_lines,) = progress_table.read(batch_id - 1).first() or (0,)
        deliveries, n_lines = _assign_delivery_ids(batch_df, n_previous_lines)
        _flag_duplicates(deliveries, seen_ids_table, batch_id).write.parquet(
            staging_dir
        )
        progress_table.replace(
            create_inline_table(
                spark, [(n_previous_lines + n_lines,)], progress_table.schema
            ),
            batch_id,
        )
        files.rename(spark, staging_dir, batch_dir)

    raw_df = lines.select(
        _file_split_key(lines).alias("split"),
        instant_to_utc(current_timestamp()).alias("received_at"),
        coalesce("text", lit("")).alias("payload"),
    )
    message_id = when(isnotnull("text"), col("message_id")).alias("message_id")
    parsed_df = with_message_fields(raw_df).select(
        *raw_df.columns, single_line_text().alias("message_text"), message_id
    )
    run_foreach_batch(parsed_df, write_batch, out_dir, run_seconds)
    stored_df = spark.read.schema(STORED_DELIVERY_SCHEMA).parquet(
        files.escape_glob(deliveries_dir), recursiveFileLookup=True
    )
    return stored_df.select(
        col("delivery_id").alias("line_no"), "payload", "message_text", "is_repeat"
    )


def read_delivery_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the output of ``ingest_numbered_lines`` in ``out_dir`` as a delivery stream for downstream jobs."""
    reader = spark.readStream.schema(SCHEMAS["stream_messages"]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.parquet(
        files.escape_glob(_get_deliveries_folder(spark, out_dir)),
        recursiveFileLookup=True,
    )


def _get_deliveries_folder(spark: SparkSession, out_dir: str) -> str:
    files.create_folder(spark, f"{out_dir}/deliveries")
    return f"{out_dir}/deliveries"


def _file_split_key(lines: DataFrame) -> Column:
    """Return a key that identifies each line's file split and sorts in feed order, or 0 for non-file sources."""
    try:
        metadata = lines.metadataColumn("_metadata")
    except AnalysisException:
        return lit(0)
    return struct(
        *(
            metadata[name].alias(name)
            for name in ("file_modification_time", "file_path", "file_block_start")
        )
    )


def _assign_delivery_ids(batch_df: DataFrame, first_id: int) -> tuple[DataFrame, int]:
    """Return the batch with consecutive ``delivery_id`` values, along with its row count.

    A task reads a split's lines in order, so only one row per split is sorted and the lines need no shuffle.
    """
    indexed_df = materialize(
        batch_df.withColumns(
            {"task": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    split_stats = indexed_df.groupBy("split", "task").agg(
        count("*").alias("n"), F.min("row").alias("first_row")
    )
    offset = first_id + col("n_running") - col("n") - col("first_row")
    offsets = with_running_totals(split_stats, ["n"], ["split", "task"]).select(
        "split", "task", "n", offset.alias("shift")
    )
    offsets = Lookup.of(offsets)
    deliveries = join_lookup(indexed_df, offsets, ["split", "task"]).withColumn(
        "delivery_id", col("row") + col("shift")
    )
    return deliveries, offsets.rows.agg(zeroifnull(F.sum("n"))).first()[0]


def _flag_duplicates(
    deliveries: DataFrame, seen_ids_table: VersionedTable, batch_id: int
) -> DataFrame:
    """Append each new message id's first delivery to ``seen_ids_table``; flag all others with an id as duplicates.

    First deliveries are joined back on ``delivery_id``, so a heavily duplicated message does not become a hot key.
    """
    messages_with_id = deliveries.filter(isnotnull("message_id"))
    first_deliveries = Lookup.of(
        messages_with_id.groupBy("message_id").agg(
            F.min("delivery_id").alias("delivery_id")
        )
    )
    seen_ids = join_lookup(
        seen_ids_table.read(batch_id - 1, near=first_deliveries.rows),
        first_deliveries,
        "message_id",
        "left_semi",
    )
    new_ids = seen_ids_table.append(
        join_lookup(
            first_deliveries.rows,
            first_deliveries.reduced_to(seen_ids),
            "message_id",
            "left_anti",
        ),
        batch_id,
    )
    first_delivery_flags = first_deliveries.reduced_to(
        new_ids.select("delivery_id", lit(True).alias("is_first"))
    )
    is_duplicate = isnotnull("message_id") & isnull("is_first")
    return join_lookup(deliveries, first_delivery_flags, "delivery_id", "left").select(
        "delivery_id",
        "received_at",
        "payload",
        "message_text",
        is_duplicate.alias("is_repeat"),
    )
