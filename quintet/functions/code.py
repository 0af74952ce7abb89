"""Extract imports and data file references from lines of Python code."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    get,
    lit,
    regexp_substr,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from quintet.functions.arrays import let

ASCII_SPACE = " \t\n\x0b\x0c\r"

# A file name between quotes or pipes: word characters, each optionally after a backslash, a dot and a short extension.
QUOTED_FILE_NAME_PATTERN = r"""["'|](?:\\?\w)*+\.\w{2,5}["'|]"""


def is_import(line: Column) -> Column:
    """Return whether a line starts a top-level import. Indented imports are excluded."""
    return line.startswith("import ") | (
        line.startswith("from ") & line.contains("import ")
    )


def imported_names(line: Column) -> Column:
    """The dotted names of an import line without aliases: ``from a.b import c as d, e`` gives a.b.c and a.b.e."""
    parts = split(line, "import ", 2)
    package = _trim_whitespace(substr(get(parts, 0), lit(len("from ") + 1)))
    qualifier = when(line.startswith("from "), concat(package, lit("."))).otherwise("")
    names = transform(
        split(get(parts, 1), ","),
        lambda entry: _trim_whitespace(substring_index(entry, " as ", 1)),
    )
    return let(
        qualifier,
        lambda prefix: transform(
            array_remove(names, ""), lambda name: concat(prefix, name)
        ),
    )


def name_segment(dotted_name: Column | str, index: int) -> Column:
    """Return the segment of a dotted name at zero-based ``index``, or null if out of range."""
    return get(split(dotted_name, r"\."), index)


def quoted_file_name(line: Column | str) -> Column:
    """Extract the first quoted file name in a line, including its quotes, or null if there is none."""
    return regexp_substr(line, lit(QUOTED_FILE_NAME_PATTERN))


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(ASCII_SPACE))
