"""Corpus selection and statistics on file ownership, sizes and headings.

Input files are a table of ``file_path``, formatted as ``owner/repository/path``, and ``body``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from quintet.functions.parsing import evaluate_once
from quintet.functions.paths import first_segments, path_in_repository, repository_name
from quintet.functions.text import UNICODE_WORD_PATTERN, is_heading, lines, tokens
from quintet.operators.distributions import histogram_from_edges, is_within_fences
from quintet.operators.joins import join_lookup
from quintet.operators.quantiles import QUARTILES, quantiles
from quintet.operators.ranking import top_k
from quintet.sources.folders import load_text_files
from quintet.sources.notebooks import (
    cell_lines,
    is_notebook,
    parse_notebook_cells,
    parse_notebooks,
    get_unreadable_notebooks,
)
from quintet.sources.store import VersionedTable
from quintet.workspace import materialize

MAX_FILES_PER_OWNER = 100
# Histogram bin edges for each size measure.
SIZE_BIN_EDGES = {
    "notebooks_per_owner": (1, 6, 11, 21, 100),
    "lines_per_markdown": (1, 21, 41, 81),
}


def is_markdown() -> Column:
    """Return a predicate that matches Markdown files."""
    return col("file_path").endswith("md")


def select_source_files(files: DataFrame | str) -> DataFrame:
    """Return the non-CSV files in a table or directory tree, with their owner as ``username``."""
    source_files = load_text_files(files, ~col("file_path").endswith(".csv"))
    return source_files.withColumn("username", first_segments("file_path"))


def select_corpus_files(
    files: DataFrame | str, owner_limit: int = MAX_FILES_PER_OWNER
) -> DataFrame:
    """Return the source files of owners with fewer than ``owner_limit`` source files.

    The limit keeps courses and bulk copies from dominating the corpus. The few excluded owners are identified from
    paths alone, so file contents are filtered without being shuffled.
    """
    source_files = select_source_files(files)
    excluded_owners = (
        source_files.groupBy("username")
        .count()
        .filter(col("count") >= owner_limit)
        .select("username")
    )
    return join_lookup(source_files, excluded_owners, "username", "left_anti")


def extract_notebook_lines(corpus: DataFrame) -> DataFrame:
    """Extract the code and Markdown lines from readable notebooks."""
    return cell_lines(parse_notebooks(corpus))


def catalog_files(files: DataFrame | str) -> DataFrame:
    """List the owner, repository, name and size of every source file in a table or directory tree."""
    return select_source_files(files).select(
        "file_path",
        "username",
        repository_name("file_path").alias("repo_name"),
        path_in_repository("file_path").alias("file_name"),
        octet_length("body").cast("bigint").alias("n_bytes"),
    )


def count_owner_files(files: DataFrame | str) -> DataFrame:
    """Count files, repositories and notebooks per owner, flagging file counts under 100, under 40 and outliers."""
    owner_counts = materialize(
        select_source_files(files)
        .groupBy("username")
        .agg(
            count("*").alias("files"),
            count_distinct(repository_name("file_path")).alias("repositories"),
            count_if(is_notebook()).alias("notebooks"),
        )
    )
    quartiles = quantiles(owner_counts, "files", QUARTILES).first()
    n_files = col("files")
    is_outlier = ~is_within_fences(n_files, lit(quartiles.q1), lit(quartiles.q3))
    return owner_counts.withColumns(
        {"under_100": n_files < 100, "under_40": n_files < 40, "is_outlier": is_outlier}
    )


def write_cell_lines(files: DataFrame | str, out_dir: str) -> DataFrame:
    """Overwrite the ``cell_lines`` table with all notebook lines and ``quarantine`` with the unreadable notebooks."""
    notebooks = materialize(parse_notebooks(load_text_files(files, is_notebook())))
    VersionedTable(notebooks.sparkSession, f"{out_dir}/quarantine").replace(
        get_unreadable_notebooks(notebooks)
    )
    return VersionedTable(notebooks.sparkSession, f"{out_dir}/cell_lines").replace(
        cell_lines(notebooks)
    )


def describe_markdown(corpus: DataFrame) -> DataFrame:
    """Return the line count, heading count and headings of each Markdown file with a non-null body."""
    return (
        corpus.filter(is_markdown() & isnotnull("body"))
        .withColumn("lines", lines("body"))
        .withColumn("headings", F.filter("lines", is_heading))
        .select(
            "file_path",
            array_size("lines").cast("bigint").alias("n_lines"),
            array_size("headings").cast("bigint").alias("n_headings"),
            array_join("headings", "\n").alias("headings"),
        )
    )


def parse_documents(corpus: DataFrame) -> DataFrame:
    """Parse notebooks and Markdown files into a common ``cells`` schema, so both can be queried in a single scan.

    A Markdown file becomes a single Markdown cell, with its line count in ``n_lines``.
    """
    markdown_cells = array(
        struct(lit("markdown").alias("cell_type"), lines("body").alias("lines"))
    )
    return corpus.filter(is_markdown() | is_notebook()).select(
        "file_path",
        when(is_markdown(), array_size(lines("body"))).alias("n_lines"),
        when(is_markdown(), markdown_cells)
        .otherwise(parse_notebook_cells(col("body")))
        .alias("cells"),
    )


def corpus_sizes(documents: DataFrame) -> DataFrame:
    """Count notebooks per notebook owner and lines per Markdown file, as rows of ``measure`` and ``size``."""
    measure = (
        when(is_notebook(), "notebooks_per_owner")
        .otherwise("lines_per_markdown")
        .alias("measure")
    )
    group_key = when(is_notebook(), first_segments("file_path")).otherwise(
        col("file_path")
    )
    size = F.sum(when(is_notebook(), 1).otherwise(col("n_lines"))).alias("size")
    return materialize(
        documents.groupBy(measure, group_key).agg(size).select("measure", "size")
    )


def size_histograms(sizes: DataFrame) -> DataFrame:
    """Compute histograms of ``corpus_sizes``, with each bin's share as a number and as a label."""
    notebooks, markdown = (
        histogram_from_edges(
            sizes.filter(col("measure") == measure), "size", edges
        ).select(lit(measure).alias("measure"), "*")
        for measure, edges in SIZE_BIN_EDGES.items()
    )
    return notebooks.union(markdown)


def top_heading_words(
    documents: DataFrame, stop_words: DataFrame, k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent heading words per file type (Markdown or notebook), excluding stop words."""
    origin = when(is_notebook(), "notebook").otherwise("markdown").alias("origin")
    word_counts = (
        cell_lines(documents.withColumn("cells", evaluate_once(col("cells"))))
        .filter((col("cell_type") == "markdown") & is_heading(col("line")))
        .select(origin, explode(tokens("line", UNICODE_WORD_PATTERN)).alias("word"))
        .filter(length("word") > 1)
        .groupBy("origin", "word")
        .agg(count("*").alias("occurrences"))
    )
    filtered_counts = join_lookup(word_counts, stop_words, "word", "left_anti").select(
        *word_counts.columns
    )
    return top_k(filtered_counts, k, [desc("occurrences"), "word"], by=["origin"])
