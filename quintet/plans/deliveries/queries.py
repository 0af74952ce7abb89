"""Ingestion jobs over the ``csv_files``, ``ratings``, ``repo_files`` and ``audio_clips`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quintet.plans.deliveries.error_log import log_unreadable_files
from quintet.plans.deliveries.loads import (
    filter_by_folder,
    parse_passengers,
    parse_posts,
    parse_ratings,
    write_parsed_lines,
)
from quintet.plans.deliveries.rating_store import upsert_rating_files, init_rating_store
from quintet.sources.csv_files import infer_column_types
from quintet.sources.tables import load
from quintet.workspace import resolve_output_folder, ensure_parallelism


def _load_csv_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return ensure_parallelism(
        filter_by_folder(load(spark, data_dir, "csv_files"), folder)
    )


def ratings_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load rating files into a typed table, quarantining invalid lines."""
    return write_parsed_lines(
        parse_ratings(_load_csv_files(spark, data_dir, "ratings")),
        resolve_output_folder(spark, out_dir),
    )


def posts_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load post files as text with a binary training label, quarantining invalid lines."""
    return write_parsed_lines(
        parse_posts(_load_csv_files(spark, data_dir, "posts")),
        resolve_output_folder(spark, out_dir),
    )


def passenger_csv_union(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the training and test passenger files by column name, quarantining invalid lines."""
    return write_parsed_lines(
        parse_passengers(_load_csv_files(spark, data_dir, "passengers")),
        resolve_output_folder(spark, out_dir),
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every incoming file with a header, to help detect schema drift."""
    has_header = col("file_path").startswith("ratings/") | col("file_path").startswith(
        "passengers/"
    )
    return infer_column_types(
        ensure_parallelism(load(spark, data_dir, "csv_files").filter(has_header))
    )


def ratings_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming files into the current ratings and return every row, marked as inserted, updated or kept."""
    store_dir = resolve_output_folder(spark, out_dir)
    init_rating_store(ensure_parallelism(load(spark, data_dir, "ratings")), store_dir)
    return upsert_rating_files(_load_csv_files(spark, data_dir, "ratings"), store_dir)


def unreadable_file_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log and return every unreadable notebook and audio clip with its failure reason."""
    files, clips = (
        load(spark, data_dir, name) for name in ("repo_files", "audio_clips")
    )
    return log_unreadable_files(files, clips, resolve_output_folder(spark, out_dir))
