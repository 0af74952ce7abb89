"""Helpers for reading streaming sources and running streaming queries."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quintet.sources.files import get_file_system, glob, escape_glob
from quintet.sources.store import VersionedTable
from quintet.sources.tables import SCHEMAS
from quintet.workspace import override_conf

TRIGGER_SECONDS = 30
POLL_SECONDS = 0.2
MIN_REPLAY_BATCHES = 3
MAX_BYTES_PER_BATCH = 64 * 1024**3
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard input table as a file stream. A large backlog is split into batches of bounded size."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # The braces make the path a glob pattern, which is required to match a single file as well as a folder.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{table_name}.parquet}}")


def read_line_stream(
    spark: SparkSession, source_format: str = "text", **options: str
) -> DataFrame:
    """Stream lines into a ``text`` column from any source with a ``value`` column: text files, a socket or Kafka."""
    return spark.readStream.load(format=source_format, **options).select(
        col("value").cast("string").alias("text")
    )


def replay_in_order(
    df: DataFrame,
    order_col: str,
    staging_dir: str,
    min_batches: int = MIN_REPLAY_BATCHES,
) -> DataFrame:
    """Stage ``df`` once in ``staging_dir`` and stream it in batches that cover consecutive ``order_col`` ranges."""
    staging_table = VersionedTable(df.sparkSession, staging_dir, df.schema.toDDL())
    if staging_table.latest_version() < 0:
        staging_table.replace(partition_into_ordered_files(df, order_col, min_batches))
    return replay_files(staging_table, min_batches)


def partition_into_ordered_files(
    df: DataFrame, order_col: str, min_files: int = MIN_REPLAY_BATCHES
) -> DataFrame:
    """Range-partition and sort ``df`` so that its output files, read in name order, are sorted by ``order_col``."""
    n_files = min_files * max(1, df.rdd.getNumPartitions())
    return df.repartitionByRange(n_files, order_col).sortWithinPartitions(order_col)


def replay_files(
    staging_table: VersionedTable, min_batches: int = MIN_REPLAY_BATCHES
) -> DataFrame:
    """Stream the files of a single-write table in name order.

    Spark processes files by modification time, so their modification times are set to match that order.
    """
    spark, (location,) = staging_table.spark, map(escape_glob, staging_table.folders())
    files = sorted(
        glob(spark, f"{location}/part-*"), key=lambda name: (len(name), name)
    )
    for mtime_seconds, name in enumerate(files, 1):
        fs, path = get_file_system(spark, name)
        fs.setTimes(path, 1000 * mtime_seconds, -1)
    options = {
        "maxFilesPerTrigger": max(1, len(files) // min_batches),
        "maxFileAge": f"{len(files) + 1}s",
    }
    return spark.readStream.load(
        location,
        staging_table.format,
        staging_table.schema,
        **options,
        **staging_table.options,
    )


def run(
    writer: DataStreamWriter,
    out_dir: str,
    run_seconds: float | None = None,
    trigger_seconds: float = TRIGGER_SECONDS,
) -> None:
    """Run a query from its checkpoint in ``out_dir`` until all available data is processed, or for ``run_seconds``.

    A timed run finishes its current batch before stopping. Errors from failed batches propagate to the caller.
    """
    _await_termination(
        _start(writer, out_dir, run_seconds, trigger_seconds), run_seconds
    )


def _start(
    writer: DataStreamWriter,
    out_dir: str,
    run_seconds: float | None,
    trigger_seconds: float,
) -> StreamingQuery:
    interval_trigger = {
        "processingTime": f"{round(1000 * trigger_seconds)} milliseconds"
    }
    writer = (
        writer.trigger(availableNow=True)
        if run_seconds is None
        else writer.trigger(**interval_trigger)
    )
    return writer.start(checkpointLocation=f"{out_dir}/checkpoint")


def _await_termination(query: StreamingQuery, run_seconds: float | None) -> None:
    try:
        if run_seconds is not None:
            _stop_between_batches(query, time.monotonic() + run_seconds)
        query.awaitTermination()
    finally:
        query.stop()


def _stop_between_batches(query: StreamingQuery, deadline: float) -> None:
    def get_progress_timestamp() -> str | None:
        return (query.lastProgress or {}).get("timestamp")

    while query.isActive and time.monotonic() < deadline:
        time.sleep(POLL_SECONDS)
    last_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and get_progress_timestamp() == last_timestamp
        and (last_timestamp is None or query.status["isTriggerActive"])
    ):
        time.sleep(POLL_SECONDS)
    query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    out_dir: str,
    run_seconds: float | None = None,
    trigger_seconds: float = TRIGGER_SECONDS,
) -> None:
    """Pass each batch's new or updated rows to ``write_batch``, which must use the batch id as its table version.

    Aggregation state is stored in RocksDB rather than on the heap, unless the session already sets a state store
    provider. A query copies the session config at startup, so the override is held only while the query starts.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    with override_conf(
        spark,
        STATE_STORE_PROVIDER_KEY,
        spark.conf.get(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER),
    ):
        query = _start(writer, out_dir, run_seconds, trigger_seconds)
    _await_termination(query, run_seconds)


def update_running_totals(
    totals_table: VersionedTable,
    deltas: DataFrame,
    value_cols: Sequence[str],
    batch_id: int,
) -> None:
    """Store the previous batch's totals plus signed ``deltas``, dropping rows whose first value column sums to 0."""
    key_cols = [column for column in deltas.columns if column not in value_cols]
    updated_totals = (
        totals_table.read(batch_id - 1)
        .unionByName(deltas)
        .groupBy(*key_cols)
        .agg(*(F.sum(c).alias(c) for c in value_cols))
    )
    totals_table.replace(updated_totals.filter(col(value_cols[0]) != 0), batch_id)
