"""Incrementally update library popularity during a crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, sign, when, zeroifnull

from quintet.functions.paths import first_segments
from quintet.operators.joins import Lookup, join_lookup
from quintet.plans.notebooks.corpus import (
    MAX_FILES_PER_OWNER,
    extract_notebook_lines,
    select_source_files,
)
from quintet.plans.notebooks.imports import extract_imports
from quintet.sources.store import VersionedTable
from quintet.streaming.runner import update_running_totals, run_foreach_batch


def track_library_popularity(
    files: DataFrame,
    out_dir: str,
    owner_limit: int = MAX_FILES_PER_OWNER,
    run_seconds: float | None = None,
) -> DataFrame:
    """Maintain ``notebooks`` and ``owners`` counts per library in ``popularity``. Each file must arrive only once.

    When an owner reaches ``owner_limit`` files, all of their contributions are retracted. To support this, state tables
    track each owner's file count and notebook count per library, and a batch reads and updates only the buckets of the
    owners it contains. Each batch reads the tables as of the previous batch, so retries are idempotent.
    """
    spark = files.sparkSession
    file_counts_table = VersionedTable(
        spark,
        f"{out_dir}/owner_files",
        "username string, files bigint",
        ("username",),
        cluster_by="username",
    )
    usage_table = VersionedTable(
        spark,
        f"{out_dir}/owner_libraries",
        "username string, library string, notebooks bigint",
        key=("username", "library"),
        cluster_by="username",
    )
    popularity_table = VersionedTable(
        spark,
        f"{out_dir}/popularity",
        "library string, notebooks bigint, owners bigint",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = Lookup.of(batch_df.groupBy("username").count())
        updated_counts = file_counts_table.upsert(
            _get_updated_owner_counts(
                batch_counts,
                file_counts_table.read(batch_id - 1, near=batch_counts.rows),
            ),
            batch_id,
        )
        is_under_limit = (col("files") < owner_limit).alias("stays")
        owners = Lookup.of(
            updated_counts.filter(col("earlier") < owner_limit).select(
                "username", is_under_limit
            )
        )
        changed_usage = usage_table.upsert(
            _get_changed_library_usage(
                batch_df, owners, usage_table.read(batch_id - 1, near=owners.rows)
            ),
            batch_id,
        )
        deltas = changed_usage.select(
            "library",
            (col("notebooks") - col("earlier")).alias("notebooks"),
            (sign("notebooks") - sign("earlier")).cast("bigint").alias("owners"),
        )
        update_running_totals(
            popularity_table, deltas, ["notebooks", "owners"], batch_id
        )

    run_foreach_batch(
        select_source_files(files).select("username", "file_path", "body"),
        write_batch,
        out_dir,
        run_seconds,
    )
    return popularity_table.read()


def _get_updated_owner_counts(
    batch_counts: Lookup, stored_counts: DataFrame
) -> DataFrame:
    """Return the updated (``files``) and previous (``earlier``) file counts for each owner in the batch."""
    previous_count = zeroifnull("files")
    joined_df = batch_counts.rows.join(
        join_lookup(stored_counts, batch_counts, "username", "left_semi"),
        "username",
        "left",
    )
    return joined_df.select(
        "username",
        (previous_count + col("count")).alias("files"),
        previous_count.alias("earlier"),
    )


def _get_changed_library_usage(
    batch_df: DataFrame, owners: Lookup, stored_usage: DataFrame
) -> DataFrame:
    """Return ``notebooks`` counts per owner and library that differ from ``earlier``; retracted owners get 0."""
    new_imports = (
        extract_imports(
            extract_notebook_lines(
                join_lookup(batch_df, owners, "username").filter("stays")
            )
        )
        .filter(col("library") != "")
        .select("file_path", "library")
        .distinct()
        .select(
            first_segments("file_path").alias("username"),
            "library",
            lit(True).alias("stays"),
        )
    )
    previous_count = zeroifnull(F.sum("notebooks"))
    updated_count = when(
        col("stays"), previous_count + count_if(isnull("notebooks"))
    ).otherwise(0)
    return (
        join_lookup(stored_usage, owners, "username")
        .unionByName(new_imports, allowMissingColumns=True)
        .groupBy("username", "library", "stays")
        .agg(updated_count.alias("notebooks"), previous_count.alias("earlier"))
        .filter(col("notebooks") != col("earlier"))
        .drop("stays")
    )
