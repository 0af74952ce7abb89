"""Corpus collection: select repositories from search results and mirror their relevant files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    when,
    xxhash64,
)

from quintet.functions.paths import (
    file_extension,
    first_segments,
    folders_in_repository,
)
from quintet.operators.joins import join_lookup
from quintet.operators.ranking import rank_with_ties
from quintet.sources.csv_files import csv_export_table
from quintet.sources.store import VersionedTable
from quintet.workspace import materialize

NOTEBOOK_LANGUAGE = "Jupyter Notebook"
# Attributes to export, file extensions to include, and folders to exclude because they hold only generated copies.
CATALOG_ATTRIBUTES = ("full_name", "clone_url", "description", "created_at")
INCLUDED_EXTENSIONS = ("md", "ipynb", "py", "sh")
EXCLUDED_FOLDERS = (".ipynb_checkpoints", "node_modules")


def export_catalog(
    repos: DataFrame,
    out_dir: str,
    language: str = NOTEBOOK_LANGUAGE,
    attributes: Sequence[str] = CATALOG_ATTRIBUTES,
) -> DataFrame:
    """Overwrite the ``catalog`` CSV table with one language's repositories, most starred first, and read it back.

    Repositories with the same star count share a rank in ``place``.
    """
    selected_repos = repos.filter(col("main_language") == language)
    ranked = join_lookup(
        selected_repos, rank_with_ties(selected_repos, "stars"), "stars"
    )
    # Most repositories have no stars; the second sort key lets Spark spread that skewed rank across many files.
    ordered = ranked.orderBy("place", xxhash64(*attributes)).select(
        *attributes, "place"
    )
    return csv_export_table(repos.sparkSession, f"{out_dir}/catalog").replace(ordered)


def file_store(spark: SparkSession, store_dir: str) -> VersionedTable:
    """Return the table of mirrored file contents, keyed by path.

    A single table is used because billions of small files would overwhelm a file system.
    """
    return VersionedTable(
        spark,
        f"{store_dir}/files",
        "file_path string, body string, digest string",
        key=("file_path",),
    )


def mirror_files(
    repos: DataFrame,
    downloads: DataFrame,
    store_dir: str,
    language: str = NOTEBOOK_LANGUAGE,
    extensions: Sequence[str] = INCLUDED_EXTENSIONS,
) -> DataFrame:
    """Upsert matching files from one language's repositories, log failed downloads, and return each file's status.

    Only new or changed contents and failures not yet in ``error_log`` are written, so the job is idempotent and a
    rerun completes an interrupted run.
    """
    spark = repos.sparkSession
    candidates = downloads.filter(
        file_extension("file_path").isin(list(extensions))
        & ~arrays_overlap(
            folders_in_repository("file_path"), lit(list(EXCLUDED_FOLDERS))
        )
    ).withColumn("full_name", first_segments("file_path", 2))
    selected_repos = (
        repos.filter(col("main_language") == language).select("full_name").distinct()
    )
    selected_files = join_lookup(
        candidates, selected_repos, "full_name", "left_semi"
    ).withColumn("digest", sha2("body", 256))
    store = file_store(spark, store_dir)
    is_rerun = store.latest_version() >= 0
    metadata = selected_files.withColumn(
        "n_bytes", octet_length("body").cast("bigint")
    ).drop("body")
    manifest = materialize(metadata if is_rerun else metadata.drop("digest"))
    has_failed = isnull("n_bytes")

    contents = selected_files.filter(isnotnull("body")).select(
        "file_path", "body", "digest"
    )
    if is_rerun:
        changed_paths = manifest.join(
            store.read(), ["file_path", "digest"], "left_anti"
        ).select("file_path")
        contents = join_lookup(contents, changed_paths, "file_path", "left_semi")
    store.upsert(contents)

    failures = manifest.filter(has_failed).select(
        "file_path", "fetched_at", "full_name", "fetch_error"
    )
    error_log = VersionedTable(spark, f"{store_dir}/error_log", failures.schema.toDDL())
    error_log.append(
        failures.join(error_log.read(), ["file_path", "fetched_at"], "left_anti")
    )

    status = when(has_failed, "failed").otherwise("stored").alias("status")
    return manifest.select("file_path", "full_name", status, "n_bytes", "fetch_error")
