"""File utilities for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    file_system, hadoop_path = get_file_system(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = get_file_system(spark, path)
    return file_system.exists(hadoop_path)


def get_total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, hadoop_path = get_file_system(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = get_file_system(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file by renaming a temporary file over ``path``, so readers never see a partial write."""
    file_system, temp_path = get_file_system(spark, f"{path}.{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(
        file_system.makeQualified(temp_path),
        file_system.makeQualified(hadoop.Path(path)),
        rename_options,
    )


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not already exist."""
    file_system, hadoop_path = get_file_system(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or folder ``draft`` to ``path``, which must not already exist."""
    (file_system, source), (_, target) = get_file_system(spark, draft), get_file_system(
        spark, path
    )
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not rename {draft} to {path}.")
