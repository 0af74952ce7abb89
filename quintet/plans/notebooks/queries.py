"""Notebook mining jobs over the ``repos``, ``repo_files`` and ``stop_words`` tables."""

from pyspark.sql import DataFrame, SparkSession

from quintet.plans.notebooks.collection import export_catalog, mirror_files
from quintet.plans.notebooks.corpus import (
    catalog_files,
    select_corpus_files,
    corpus_sizes,
    count_owner_files,
    describe_markdown,
    top_heading_words,
    extract_notebook_lines,
    parse_documents,
    size_histograms,
    write_cell_lines,
)
from quintet.plans.notebooks.data_files import (
    common_extensions,
    top_file_stems,
    extract_file_references,
)
from quintet.plans.notebooks.imports import (
    count_imports_by_depth,
    estimate_import_usage,
    extract_imports,
    cluster_libraries,
    incidence_matrix,
    distinct_import_usage,
    top_imports_with_share,
    report_import_correlations,
)
from quintet.plans.notebooks.report import write_corpus_report
from quintet.sources.tables import load
from quintet.workspace import materialize, resolve_output_folder, ensure_parallelism


def _load_repo_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "repo_files")


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_corpus_files(ensure_parallelism(_load_repo_files(spark, data_dir)))


def _load_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_imports(extract_notebook_lines(_load_corpus(spark, data_dir)))


def repo_catalog_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the notebook repositories in the search results to CSV, sorted by stars descending."""
    return export_catalog(
        load(spark, data_dir, "repos"), resolve_output_folder(spark, out_dir)
    )


def repo_file_mirror(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy eligible files from the notebook repositories into a store and log any failures."""
    return mirror_files(
        load(spark, data_dir, "repos"),
        _load_repo_files(spark, data_dir),
        resolve_output_folder(spark, out_dir),
    )


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner, repository, name and size of every source file."""
    return catalog_files(_load_repo_files(spark, data_dir))


def owner_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files per owner and flag oversized accounts that would skew the statistics."""
    return count_owner_files(_load_repo_files(spark, data_dir))


def notebook_cell_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every notebook's code and Markdown lines for downstream analysis."""
    return write_cell_lines(
        ensure_parallelism(_load_repo_files(spark, data_dir)),
        resolve_output_folder(spark, out_dir),
    )


def markdown_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and headings of every Markdown file."""
    return describe_markdown(select_corpus_files(_load_repo_files(spark, data_dir)))


def corpus_size_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of notebooks per owner and lines per Markdown file."""
    return size_histograms(
        corpus_sizes(
            parse_documents(select_corpus_files(_load_repo_files(spark, data_dir)))
        )
    )


def heading_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent heading words, separately for Markdown files and notebooks."""
    return top_heading_words(
        parse_documents(_load_corpus(spark, data_dir)),
        load(spark, data_dir, "stop_words"),
    )


def notebook_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every notebook import as a dotted name, split into library, module and element."""
    return _load_imports(spark, data_dir)


def import_depth_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count imports by the depth of their dotted name."""
    return count_imports_by_depth(_load_imports(spark, data_dir))


def import_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 libraries, modules and elements by number of importing notebooks."""
    corpus = _load_corpus(spark, data_dir)
    return top_imports_with_share(
        distinct_import_usage(extract_imports(extract_notebook_lines(corpus))), corpus
    )


def import_popularity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct notebooks and owners per imported name, for corpora too large to count exactly."""
    return estimate_import_usage(_load_imports(spark, data_dir))


def import_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incidence matrix of notebooks by top imports, sorted to group notebooks with similar imports."""
    return incidence_matrix(
        materialize(distinct_import_usage(_load_imports(spark, data_dir)))
    )


def import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the 10 most correlated top imports at each level."""
    return report_import_correlations(
        ensure_parallelism(_load_repo_files(spark, data_dir))
    )


def library_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster libraries that tend to be imported together."""
    return cluster_libraries(_load_imports(spark, data_dir))


def file_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quoted data file names referenced in each notebook's code."""
    return extract_file_references(
        extract_notebook_lines(_load_corpus(spark, data_dir))
    )


def top_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 file extensions that notebooks reference most often."""
    return common_extensions(file_references(spark, data_dir))


def topic_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most referenced data file name stems as a proxy for popular analysis topics."""
    return top_file_stems(file_references(spark, data_dir))


def repo_corpus_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the report tables for sizes, headings, imports and data files, and return a one-row corpus summary."""
    stop_words = load(spark, data_dir, "stop_words")
    return write_corpus_report(
        ensure_parallelism(_load_repo_files(spark, data_dir)),
        stop_words,
        resolve_output_folder(spark, out_dir),
    )
