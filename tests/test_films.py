"""Tests for genre statistics and recommendations, using cases that can be verified by hand."""

import pytest
from quintet.operators.joins import Lookup
from quintet.plans.films import queries
from quintet.plans.films.genres import explode_genres, genre_statistics
from quintet.plans.films.recommend import match_titles, recommend
from quintet.sources.tables import SCHEMAS
from tests.compare import assert_rows_equal, run_sql
from tests.files import write_tree

FILMS = [
    (1, "Paper Moon Base (1990)", "Space|Comedy"),
    (2, "Harbour Lights (1991)", "Drama"),
    (3, 'Salt, "Pepper" (1992)', "Comedy|Drama"),
    (4, "Night Ferry (1993)", "Comedy"),
    (5, "Last Orchard (1994)", "Western"),
]


@pytest.fixture
def movies(table):
    return table(FILMS, SCHEMAS["movies"])


@pytest.fixture
def ratings_of(table):
    def build_ratings(ratings_by_user: dict[int, dict[int, float]]):
        rows = [
            (user, movie, float(rating), 0)
            for user, ratings in ratings_by_user.items()
            for movie, rating in ratings.items()
        ]
        return table(rows, SCHEMAS["ratings"])

    return build_ratings


@pytest.fixture
def five_favourites(table):
    rows = [(0, movie_id, 5.0) for movie_id in range(5)]
    return Lookup.of(
        table(rows, "list_id bigint, movie_id bigint, profile_rating double")
    )


def test_explode_genres_returns_one_row_per_lowercase_genre(movies):
    assert_rows_equal(
        explode_genres(movies.filter("movie_id < 3")),
        [(1, "space"), (1, "comedy"), (2, "drama")],
    )


def test_genre_statistics_counts_rating_in_each_genre_of_movie(movies, ratings_of):
    stats_df = genre_statistics(movies, ratings_of({1: {1: 1, 2: 2, 3: 3, 4: 5}}))
    expected = [
        ("space", 1, 1, 1.0, 1.0),
        ("comedy", 3, 3, 9.0, 3.0),
        ("drama", 2, 2, 5.0, 2.5),
    ]
    assert_rows_equal(stats_df, [*expected, ("western", 1, 0, 0.0, None)])


def test_match_titles_uses_first_match_even_if_it_excludes_movie(movies, table):
    taste_lists_df = table(
        [(1, 1, "moon", 0.0), (1, 2, "ferry", 4.0), (1, 3, "er", 2.0)],
        SCHEMAS["taste_lists"],
    )
    assert_rows_equal(
        match_titles(taste_lists_df, movies).select("movie_id", "entry_no", "rating"),
        [(4, 2, 4.0), (3, 3, 2.0)],
    )


def test_recommend_ranks_unseen_movies_by_f_score(movies, ratings_of):
    ratings_df = ratings_of(
        {
            1: {1: 3.5, 2: 3.5, 3: 5, 5: 5},
            2: {1: 3.5, 2: 3.5, 4: 4, 5: 5},
            3: {1: 0.5, 4: 5},
        }
    )
    results = recommend(
        movies, ratings_df, [("paper moon", 5), ("harbour", 5)], n_neighbours=2
    ).collect()
    assert [(row.movie_id, row.rating, row.users_seen) for row in results] == [
        (5, 5.0, 2),
        (3, 5.0, 1),
        (4, 4.0, 1),
    ]
    assert [row.f_score for row in results] == pytest.approx([20 / 7, 5 / 3, 1.6])
    assert (results[1].title, results[1].genres) == FILMS[2][1:]


def test_recommend_returns_empty_when_no_titles_match(movies, ratings_of):
    assert recommend(
        movies, ratings_of({1: {1: 5, 2: 5}}), [("no such film", 5)]
    ).isEmpty()


def test_jobs_accept_csv_paths_for_movies_and_ratings(spark, tmp_path):
    write_tree(
        tmp_path,
        {
            "movies.csv": 'movieId,title,genres\n1,One,Drama\n2,"Salt, ""Pepper""",Drama\n',
            "ratings.csv": "userId,movieId,rating,timestamp\n7,1,5.0,1\n7,2,4.0,2\n",
        },
    )
    movies_path = str(tmp_path / "movies.csv")
    ratings_path = str(tmp_path / "ratings.csv")
    assert_rows_equal(
        recommend(movies_path, ratings_path, [("one", 5)]),
        [(2, 1, 4.0, 1, 1.6, 'Salt, "Pepper"', "Drama")],
    )
    assert_rows_equal(
        genre_statistics(movies_path, ratings_path), [("drama", 2, 2, 9.0, 4.5)]
    )


def test_approx_ratings_profile_is_within_tolerance(spark, data_dir):
    profile = queries.ratings_profile_approx(spark, data_dir).collect()
    assert [row.column_name for row in profile] == [
        "user_id",
        "movie_id",
        "rating",
        "rated_at",
    ]
    for row in profile:
        column = run_sql(f"SELECT {row.column_name} FROM ratings", data_dir)[0]
        values = column.drop_null().to_numpy()
        assert row[1:5] == (len(column), column.null_count, values.min(), values.max())
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.03)
        for probability, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
            assert (
                (values < estimate).mean() - 0.003
                <= probability
                <= (values <= estimate).mean() + 0.003
            )
