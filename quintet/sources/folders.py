"""Load directory trees as DataFrames with one row per file.

Spark's file sources skip empty files and names that start with ``.`` or ``_``, such as ``__init__.py``. Source code
analysis needs those files too, so the executors list and read files directly. The root must be a path accessible to
all executors, or a URI that PyArrow supports, such as ``hdfs://`` or ``s3://``.
"""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8

from quintet.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

FILES_PER_TASK = 2_000
BYTES_PER_BATCH = 16 * 1024 * 1024

LISTING_SCHEMA = pa.schema([("file_path", pa.string()), ("is_folder", pa.bool_())])
CONTENT_SCHEMA = pa.schema(
    [("file_path", pa.string()), ("content", pa.binary()), ("fetch_error", pa.string())]
)


def list_files_recursively(spark: SparkSession, root: str) -> DataFrame:
    """List the relative ``file_path`` of every file under ``root``. Folders at each depth are listed in parallel."""
    root = _to_absolute_path(root)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch["file_path"].to_pylist():
                file_infos = file_system.get_file_info(
                    fs.FileSelector(f"{base_path}/{folder}".rstrip("/"))
                )
                paths = [
                    f"{folder}/{info.base_name}".lstrip("/") for info in file_infos
                ]
                yield pa.record_batch(
                    [
                        paths,
                        [info.type == fs.FileType.Directory for info in file_infos],
                    ],
                    schema=LISTING_SCHEMA,
                )

    folders = spark.range(1).select(lit("").alias("file_path"))
    files = folders.limit(0)
    while not folders.isEmpty():
        partitioned_folders = folders.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
        entries = materialize(
            partitioned_folders.mapInArrow(
                list_children, "file_path string, is_folder boolean"
            )
        )
        files = files.union(entries.filter(~col("is_folder")).select("file_path"))
        folders = entries.filter("is_folder").select("file_path")
    return files


def read_binary_files(
    spark: SparkSession, root: str, path_filter: Column | None = None
) -> DataFrame:
    """Read the ``content`` of every file under ``root``. Missing files and permission errors set ``fetch_error``.

    ``path_filter`` is a predicate on ``file_path``. Files that do not match are never opened.
    """
    root = _to_absolute_path(root)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(root)
        rows, n_bytes = [], 0
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            rows.append(_read_file(file_system, base_path, path))
            n_bytes += len(rows[-1].get("content", b""))
            if n_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, CONTENT_SCHEMA)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, CONTENT_SCHEMA)

    files = list_files_recursively(spark, root).filter(
        lit(True) if path_filter is None else path_filter
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, files.count() // FILES_PER_TASK
    )
    schema = "file_path string, content binary, fetch_error string"
    return files.repartition(n_partitions, "file_path").mapInArrow(
        read_contents, schema
    )


def load_text_files(source: DataFrame | str, path_filter: Column) -> DataFrame:
    """Load the files matching ``path_filter`` from a ``(file_path, body)`` DataFrame or a directory tree.

    A directory tree is read once and materialized. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    if isinstance(source, DataFrame):
        return source.filter(path_filter)
    files = read_binary_files(SparkSession.active(), source, path_filter)
    return materialize(
        files.withColumn("body", make_valid_utf8(col("content").cast("string"))).drop(
            "content"
        )
    )


def _to_absolute_path(root: str) -> str:
    return root.rstrip("/") if ":/" in root else os.path.abspath(root)


def _read_file(file_system: fs.FileSystem, base_path: str, path: str) -> dict:
    try:
        with file_system.open_input_file(f"{base_path}/{path}") as file:
            return {"file_path": path, "content": file.read()}
    except (FileNotFoundError, PermissionError) as error:
        return {"file_path": path, "fetch_error": str(error)}
