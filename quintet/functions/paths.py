"""Extract components of slash-separated paths such as ``owner/repository/folder/file``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, get, greatest, lit, split, substring_index


def first_segments(path: Column | str, n: int = 1) -> Column:
    """Return the first ``n`` path segments, joined by slashes."""
    return substring_index(path, "/", n)


def last_segment(path: Column | str) -> Column:
    """Return the basename of a path."""
    return substring_index(path, "/", -1)


def repository_name(path: Column | str) -> Column:
    """Return the repository name (the second segment), or null if there is none."""
    return get(split(path, "/", 3), 1)


def path_in_repository(path: Column | str) -> Column:
    """Return the repository-relative path (everything after the second slash), or null if there is none."""
    return get(split(path, "/", 3), 2)


def folders_in_repository(path: Column | str) -> Column:
    """Return the folder names between the repository and the file."""
    segments = split(path, "/")
    return F.slice(segments, 3, greatest(array_size(segments) - 3, lit(0)))


def file_extension(path: Column | str) -> Column:
    """Return the extension after the last dot, or the whole file name if it has no dot."""
    return substring_index(last_segment(path), ".", -1)


def class_name(path: Column | str) -> Column:
    """Return the file name up to its first underscore as the class label: ``dog`` for ``train/dog_12.wav``."""
    return substring_index(last_segment(path), "_", 1)
