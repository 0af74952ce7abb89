"""Incrementally update genre statistics from a stream of ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, zeroifnull

from quintet.operators.collaborative import rating_changes
from quintet.plans.deliveries.rating_store import rating_store
from quintet.plans.films.genres import explode_genres
from quintet.sources.store import VersionedTable
from quintet.streaming.runner import update_running_totals, run_foreach_batch


def track_genre_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    out_dir: str,
    run_seconds: float | None = None,
) -> DataFrame:
    """Maintain the count and sum of current ratings per genre in the ``genres`` table and return them with the mean.

    An updated rating must retract the previous one, which streaming aggregations do not support. Current ratings are
    therefore stored in a separate table; each batch reads only its users' buckets and applies the resulting deltas to
    the totals. Each batch reads both tables as of the previous batch, so retries are idempotent.
    """
    spark = ratings.sparkSession
    ratings_table = rating_store(spark, out_dir)
    genres_table = VersionedTable(
        spark, f"{out_dir}/genres", "genre string, rating_num bigint, rating_sum double"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = ratings_table.upsert(
            rating_changes(ratings_table.read(batch_id - 1, near=batch_df), batch_df),
            batch_id,
        )
        movie_deltas = changes.groupBy("movie_id").agg(
            count_if(isnull("old_rating")).alias("rating_num"),
            F.sum(col("rating") - zeroifnull("old_rating")).alias("rating_sum"),
        )
        genre_deltas = movie_deltas.join(explode_genres(movies), "movie_id").drop(
            "movie_id"
        )
        update_running_totals(
            genres_table, genre_deltas, ["rating_num", "rating_sum"], batch_id
        )

    run_foreach_batch(ratings, write_batch, out_dir, run_seconds)
    return genres_table.read().withColumn(
        "rating_mean", col("rating_sum") / col("rating_num")
    )
