"""Generate the full report for a corpus of repositories in a single run."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, transform, when, zeroifnull

from quintet.functions.code import is_import, quoted_file_name
from quintet.functions.text import is_heading
from quintet.operators.quantiles import MEDIAN, quantiles
from quintet.plans.notebooks.corpus import (
    MAX_FILES_PER_OWNER,
    select_corpus_files,
    corpus_sizes,
    top_heading_words,
    parse_documents,
    size_histograms,
    select_source_files,
)
from quintet.plans.notebooks.data_files import (
    common_extensions,
    top_file_stems,
    extract_file_references,
)
from quintet.plans.notebooks.imports import (
    extract_imports,
    top_import_correlations,
    distinct_import_usage,
    top_imports_with_share,
)
from quintet.sources.notebooks import cell_lines
from quintet.sources.store import VersionedTable
from quintet.workspace import run_concurrently, materialize


def write_corpus_report(
    files: DataFrame | str,
    stop_words: DataFrame,
    out_dir: str,
    owner_file_limit: int = MAX_FILES_PER_OWNER,
) -> DataFrame:
    """Write the report tables for sizes, headings, imports and data files, and return a summary.

    ``files`` is a file table or the path of a directory tree. File contents are read and parsed once, and only the
    lines needed by the report are retained.
    """
    files = select_source_files(files)
    spark = files.sparkSession
    corpus = select_corpus_files(files, owner_file_limit)
    documents = materialize(
        parse_documents(corpus).withColumn(
            "cells", transform("cells", _drop_unused_lines)
        )
    )
    sizes = corpus_sizes(documents)
    usage = materialize(distinct_import_usage(extract_imports(cell_lines(documents))))
    references = materialize(extract_file_references(cell_lines(documents)))
    tables = {
        "corpus_size_histograms": size_histograms(sizes),
        "heading_top_words": top_heading_words(documents, stop_words),
        "import_popularity": top_imports_with_share(usage, corpus),
        "import_report": top_import_correlations(usage),
        "top_extensions": common_extensions(references),
        "topic_stems": top_file_stems(references),
    }
    run_concurrently(
        spark,
        [
            partial(VersionedTable(spark, f"{out_dir}/{name}").replace, df)
            for name, df in tables.items()
        ],
    )
    return _build_summary(files, sizes, owner_file_limit)


def _drop_unused_lines(cell: Column) -> Column:
    def is_needed(line: Column) -> Column:
        return is_heading(line) | is_import(line) | quoted_file_name(line).isNotNull()

    return cell.withField("lines", F.filter(cell["lines"], is_needed))


def _build_summary(
    files: DataFrame, sizes: DataFrame, owner_file_limit: int
) -> DataFrame:
    """Union the per-owner file counts, sizes and median sizes, then aggregate them into one summary row."""
    owner_counts = files.groupBy("username").agg(count("*").alias("n_files"))
    medians = quantiles(sizes, "size", MEDIAN, by=["measure"])
    combined = owner_counts.unionByName(sizes, allowMissingColumns=True).unionByName(
        medians, allowMissingColumns=True
    )

    included_file_count = when(col("n_files") < owner_file_limit, col("n_files"))
    is_notebook, is_markdown = (
        col("measure") == name for name in ("notebooks_per_owner", "lines_per_markdown")
    )
    return combined.agg(
        zeroifnull(F.sum("n_files")).alias("all_files"),
        count("n_files").alias("all_owners"),
        zeroifnull(F.sum(included_file_count)).alias("files"),
        count(included_file_count).alias("owners"),
        zeroifnull(F.sum(when(is_notebook, col("size")))).alias("notebooks"),
        avg(when(is_notebook, col("size"))).alias("notebooks_mean"),
        F.max(when(is_notebook, col("median"))).alias("notebooks_median"),
        count(when(is_markdown, col("size"))).alias("markdown_files"),
        avg(when(is_markdown, col("size"))).alias("lines_mean"),
        F.max(when(is_markdown, col("median"))).alias("lines_median"),
    )
