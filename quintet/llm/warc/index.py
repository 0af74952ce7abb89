"""Index an archive's captures by URL key and timestamp, using an external merge sort.

Each task sorts the captures it reads into runs, which are written to disk. All runs are then range-partitioned on
sampled keys into ranges of bounded size, and each range's runs are merged with a loser tree. Range boundaries may fall
within one URL's captures, which avoids skew: a URL with a third of all captures is spread over a third of the tasks.
"""

from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    shiftleft,
    spark_partition_id,
    timestamp_micros,
    zeroifnull,
)

from quintet.llm.corpus import materialize
from quintet.llm.tasks import Rows, map_rows
from quintet.llm.warc.archive import (
    DEFAULT_CAPTURE_TIME,
    parse_capture_key,
    repartition_by_file,
    payload_digest,
    read_file_records,
)
from quintet.llm.warc.loser_tree import merge_sorted_runs
from quintet.llm.warc.records import Record, url_key
from quintet.operators.joins import join_lookup

CAPTURES_PER_RUN = 100_000
CAPTURES_PER_RANGE = 100_000
LOCAL_POSITION_BITS = 32
SORT_COLUMNS = ["url_key", "micros", "tiebreak", "file", "offset"]
CAPTURE_SCHEMA = (
    "url_key string, micros bigint, tiebreak bigint, file string, offset bigint, length bigint, page_id bigint, "
    "url string, record_type string, record_id string, original_id string, payload_digest string, payload_bytes bigint"
)


def build_capture_index(
    files: DataFrame,
    run_captures: int = CAPTURES_PER_RUN,
    range_captures: int = CAPTURES_PER_RANGE,
) -> DataFrame:
    """Return one row per response or revisit, with the ``file``, ``offset`` and ``length`` needed to fetch it.

    ``position`` increases with ``url_key`` and ``captured_at`` across the archive, and ``capture_no`` numbers each
    key's captures from 1. Ties are broken by page id, then by file and offset. A response's ``payload_digest`` and
    ``payload_bytes`` are computed from the payload as read; see ``resolve_revisits`` for revisits. Empty input returns
    an empty DataFrame.
    """

    def build_sorted_runs(rows: Rows) -> Rows:
        for (file,) in rows:
            records = (
                record
                for record in read_file_records(file)
                if record.fields["warc-type"] in ("response", "revisit")
            )
            for run_id, captures in enumerate(
                batched(
                    (_to_capture_row(record, file) for record in records), run_captures
                )
            ):
                yield from (
                    (run_id, position, *capture)
                    for position, capture in enumerate(sorted(captures))
                )

    runs = materialize(
        map_rows(
            repartition_by_file(files),
            build_sorted_runs,
            f"run int, place int, {CAPTURE_SCHEMA}",
        )
    )
    n_ranges = max(
        files.sparkSession.sparkContext.defaultParallelism,
        -(-runs.count() // range_captures),
    )
    ranges = (
        runs.repartitionByRange(n_ranges, *SORT_COLUMNS)
        .sortWithinPartitions("file", "run", "place")
        .drop("place")
    )
    merged = map_rows(
        ranges,
        _merge_range,
        f"{CAPTURE_SCHEMA}, place int, number bigint, at_edge boolean",
    )
    merged = materialize(
        merged.withColumn("range", spark_partition_id().cast("bigint"))
    )

    prior_ranges = (
        Window.partitionBy("url_key")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_counts = merged.filter("at_edge").groupBy("url_key", "range").count()
    offsets = boundary_counts.select(
        "url_key", "range", F.sum("count").over(prior_ranges).alias("carried")
    ).dropna()
    index_columns = {
        "captured_at": timestamp_micros("micros"),
        "position": shiftleft("range", LOCAL_POSITION_BITS) + col("place"),
        "capture_no": col("number") + zeroifnull("carried"),
    }
    indexed = join_lookup(merged, offsets, ["url_key", "range"], "left").withColumns(
        index_columns
    )
    return indexed.drop(
        "micros", "tiebreak", "range", "place", "number", "at_edge", "carried"
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload_bytes`` from its original response, whose page id is added as ``refers_to``.

    Both are null if the response is in another archive; ``refers_to`` is also null for responses.
    """
    responses = captures.select(
        col("record_id").alias("original_id"), "page_id", "payload_bytes"
    )
    referenced_ids = captures.select("original_id").dropna().distinct()
    originals = responses.join(referenced_ids, "original_id").groupBy("original_id")
    originals = originals.agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("original_bytes"),
    )
    resolved = join_lookup(captures, originals, "original_id", "left")
    return resolved.withColumn(
        "payload_bytes", coalesce("payload_bytes", "original_bytes")
    ).drop("original_bytes")


def _to_capture_row(record: Record, file: str) -> tuple:
    (page_id, uri, timestamp), fields = parse_capture_key(record), record.fields
    if fields["warc-type"] == "response":
        payload = record.payload
        payload_info = None, payload_digest(payload), len(payload)
    else:
        payload_info = (
            fields.get("warc-refers-to"),
            fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
            None,
        )
    sort_key = (
        url_key(uri),
        round((timestamp - DEFAULT_CAPTURE_TIME).total_seconds() * 1e6),
        page_id or 0,
        file,
        record.offset,
    )
    return (
        *sort_key,
        record.length,
        page_id,
        uri,
        fields["warc-type"],
        fields.get("warc-record-id"),
        *payload_info,
    )


def _merge_range(rows: Rows) -> Rows:
    """Merge a range's runs, adding each capture's position, per-key row number and whether its key may span ranges."""
    runs = [
        [row[1:] for row in run]
        for _, run in groupby(rows, itemgetter(0, 1 + SORT_COLUMNS.index("file")))
    ]
    boundary_keys = {
        min((run[0][0] for run in runs), default=None),
        max((run[-1][0] for run in runs), default=None),
    }
    for key, group in groupby(
        enumerate(merge_sorted_runs(runs)), lambda indexed_row: indexed_row[1][0]
    ):
        for row_number, (position, capture) in enumerate(group, 1):
            yield *capture, position, row_number, key in boundary_keys
