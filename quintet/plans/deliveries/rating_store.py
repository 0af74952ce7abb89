"""Storage and upserts for the current ratings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from quintet.operators.collaborative import current_ratings, rating_changes
from quintet.operators.joins import Lookup, join_lookup
from quintet.plans.deliveries.loads import parse_ratings
from quintet.sources.store import VersionedTable
from quintet.sources.tables import SCHEMAS

RATING_KEY = ("user_id", "movie_id")


def rating_store(spark: SparkSession, store_dir: str) -> VersionedTable:
    """Return the table holding one current rating per user and film."""
    return VersionedTable(
        spark,
        f"{store_dir}/current_ratings",
        SCHEMAS["ratings"],
        RATING_KEY,
        cluster_by="user_id",
    )


def init_rating_store(ratings: DataFrame, store_dir: str) -> None:
    """Overwrite the store with the latest rating per user and film from a ratings log."""
    rating_store(ratings.sparkSession, store_dir).replace(current_ratings(ratings))


def upsert_rating_files(files: DataFrame, store_dir: str) -> DataFrame:
    """Upsert rating files into the store, and return the updated table with each row's ``outcome``.

    Only ratings that are new or supersede the stored one are written, in a single commit. Stale ratings are therefore
    ignored and the upsert is idempotent: it is safe to ingest a file twice or retry an interrupted run.
    """
    spark = files.sparkSession
    valid, invalid = parse_ratings(files)
    VersionedTable(
        spark, f"{store_dir}/quarantine", key=("file_path", "line_no")
    ).upsert(invalid)

    store = rating_store(spark, store_dir)
    changes = Lookup.of(rating_changes(store.read(near=valid), valid))
    store.upsert(changes.rows.drop("old_rating"))
    outcome = when(isnull("old_rating"), "inserted").otherwise("updated")
    outcomes = changes.reduced_to(
        changes.rows.select(*RATING_KEY, outcome.alias("outcome"))
    )
    return join_lookup(store.read(), outcomes, RATING_KEY, "left").fillna(
        {"outcome": "kept"}
    )
