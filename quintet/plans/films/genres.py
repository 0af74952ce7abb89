"""Genre statistics and rankings by film count, rating count and mean rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    lower,
    split,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quintet.functions.numbers import millions_label
from quintet.operators.ranking import with_ordinal_rank, top_k
from quintet.plans.films.inputs import as_movies, as_ratings

RANK_METRICS = {
    "place_by_films": "film_count",
    "place_by_ratings": "rating_num",
    "place_by_mean": "rating_mean",
}


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per film and lower-cased genre. Genres are neither trimmed nor deduplicated."""
    return movies.select(
        "movie_id", explode(split(lower("genres"), r"\|")).alias("genre")
    )


def genre_statistics(movies: DataFrame | str, ratings: DataFrame | str) -> DataFrame:
    """Compute the film count and the rating count, sum and mean per genre.

    Ratings are aggregated per film before the join with genres, so popular films cause neither fan-out nor skew.
    """
    film_totals = (
        as_ratings(ratings)
        .groupBy("movie_id")
        .agg(count("rating").alias("n"), F.sum("rating").alias("stars"))
    )
    return (
        explode_genres(as_movies(movies))
        .join(film_totals, "movie_id", "left")
        .groupBy("genre")
        .agg(
            count("*").alias("film_count"),
            zeroifnull(F.sum("n")).alias("rating_num"),
            zeroifnull(F.sum("stars")).alias("rating_sum"),
        )
        .withColumn("rating_mean", try_divide("rating_sum", "rating_num"))
    )


def top_genres_by_rating_count(
    movies: DataFrame | str, ratings: DataFrame | str, k: int = 10
) -> DataFrame:
    """Return the ``k`` most rated genres, breaking ties by name, with the rating count formatted in millions."""
    top_genres = top_k(
        genre_statistics(movies, ratings), k, [desc("rating_num"), "genre"]
    )
    return top_genres.select(
        "place",
        "genre",
        "rating_num",
        millions_label(col("rating_num")).alias("millions"),
    )


def rank_genres(movies: DataFrame | str, ratings: DataFrame | str) -> DataFrame:
    """Return ``genre_statistics`` with each genre's rank by film count, rating count and mean rating."""
    statistics = genre_statistics(movies, ratings)
    metrics = [
        struct(
            lit(rank_col).alias("ranking"),
            col(metric_col).cast("double").alias("figure"),
        )
        for rank_col, metric_col in RANK_METRICS.items()
    ]
    ranked = with_ordinal_rank(
        statistics.select("*", inline(array(*metrics))),
        [desc("figure"), "genre"],
        by=["ranking"],
    )
    return ranked.groupBy(*statistics.columns).agg(
        *(
            F.max(when(col("ranking") == rank_col, col("place"))).alias(rank_col)
            for rank_col in RANK_METRICS
        )
    )
