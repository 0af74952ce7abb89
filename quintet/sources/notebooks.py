"""Parse notebooks in a ``(file_path, body)`` table into cells and source lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    isnull,
    posexplode,
    struct,
    transform,
    when,
)

from quintet.functions.parsing import evaluate_once, parse_json_object, json_string
from quintet.functions.text import split_lines_keep_ends

RAW_CELLS_SCHEMA = "array<struct<cell_type: string, source: variant>>"


def is_notebook() -> Column:
    """Return whether a file is a notebook based on its path, without validating its content."""
    return col("file_path").endswith("ipynb")


def parse_notebook_cells(body: Column) -> Column:
    """Parse a notebook's cells into structs of ``cell_type`` and ``lines``, or null if it is unreadable.

    The explicit cell schema lets the parser skip outputs, which make up most of a notebook's size. Only files that fail
    to parse with it are parsed again, using a lenient schema that tolerates non-object cells.
    """
    strict_cells = parse_json_object(body, f"cells: {RAW_CELLS_SCHEMA}")["cells"]
    lenient_cells = parse_json_object(body, "cells: array<variant>")["cells"].try_cast(
        RAW_CELLS_SCHEMA
    )
    return transform(
        coalesce(strict_cells, lenient_cells),
        lambda cell: struct(
            cell["cell_type"].alias("cell_type"),
            _parse_source_lines(cell["source"]).alias("lines"),
        ),
    )


def _parse_source_lines(source: Column) -> Column:
    """Parse a cell's source, either a list of lines or a single string, into an array of lines."""
    array_lines = array_compact(
        transform(source.try_cast("array<variant>"), json_string)
    )
    return coalesce(array_lines, split_lines_keep_ends(json_string(source)))


def parse_notebooks(files: DataFrame) -> DataFrame:
    """Return the notebooks in ``files`` with an ``is_fetched`` flag and their parsed ``cells``."""
    body = col("body")
    return files.filter(is_notebook()).select(
        "file_path",
        body.isNotNull().alias("is_fetched"),
        evaluate_once(parse_notebook_cells(body)).alias("cells"),
    )


def get_unreadable_notebooks(notebooks: DataFrame) -> DataFrame:
    """Return the parsed notebooks whose ``cells`` are null, with a ``problem`` code and a ``detail`` message."""
    is_fetched = col("is_fetched")
    return notebooks.filter(isnull("cells")).select(
        "file_path",
        when(is_fetched, "bad_notebook").otherwise("not_fetched").alias("problem"),
        when(is_fetched, "not a well-formed JSON object with a cells array")
        .otherwise("no content")
        .alias("detail"),
    )


def cell_lines(documents: DataFrame) -> DataFrame:
    """Explode code and Markdown ``cells`` into one row per line, with 1-based cell and line numbers."""
    return (
        documents.select("file_path", posexplode("cells").alias("cell_index", "cell"))
        .filter(col("cell.cell_type").isin("code", "markdown"))
        .select(
            "file_path",
            "cell_index",
            "cell.cell_type",
            posexplode("cell.lines").alias("line_index", "line"),
        )
        .select(
            "file_path",
            (col("cell_index") + 1).alias("cell_no"),
            (col("line_index") + 1).alias("line_no"),
            "cell_type",
            "line",
        )
    )
