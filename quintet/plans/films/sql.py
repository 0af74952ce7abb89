"""The film queries in DuckDB SQL, implemented naively: dense vectors, and every substring compared with every title."""

CURRENT_RATINGS_SQL = """
SELECT * FROM ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
"""

FILM_GENRES_SQL = (
    "SELECT movie_id, unnest(string_split(lower(genres), '|')) AS genre FROM movies"
)

TITLE_MATCH_SQL = """
SELECT * FROM (
    SELECT list_id, movie_id, entry_no, rating, title
    FROM taste_lists JOIN movies ON contains(lower(title), needle)
    QUALIFY row_number() OVER (PARTITION BY list_id, movie_id ORDER BY entry_no) = 1
) WHERE rating <> 0
"""

_SCORED_USERS_CTES = f"""
latest AS ({CURRENT_RATINGS_SQL}),
candidates AS (SELECT DISTINCT list_id, user_id FROM profile JOIN latest USING (movie_id)),
vectors AS (
    SELECT c.list_id, c.user_id, p.rating AS wanted, l.rating AS given, coalesce(l.rating, 0) AS filled
    FROM candidates c JOIN profile p USING (list_id)
    LEFT JOIN latest l ON l.user_id = c.user_id AND l.movie_id = p.movie_id
),
compared AS (
    SELECT list_id, user_id, count(given) AS shared_films,
           sum((wanted - filled) * (wanted - filled)) / count(*) AS mse,
           sum(wanted * filled) / nullif(sqrt(sum(wanted * wanted)) * sqrt(sum(filled * filled)), 0) AS cosine,
           median(abs(wanted - given)) + 1 / count(given) AS gap
    FROM vectors GROUP BY ALL
),
scored AS (
    SELECT *, 2 * cosine * shared_films / (cosine + shared_films) AS blend,
           row_number() OVER (PARTITION BY list_id ORDER BY mse, user_id)::INT AS mse_place,
           row_number() OVER (PARTITION BY list_id ORDER BY round(blend, 9) DESC, user_id)::INT AS cosine_place,
           row_number() OVER (PARTITION BY list_id ORDER BY round(gap, 9), user_id)::INT AS gap_place
    FROM compared
)
"""

_RECOMMENDED_FILMS_CTES = f"""
{_SCORED_USERS_CTES},
neighbours AS (
    SELECT list_id, 'mse' AS measure, user_id FROM scored WHERE mse_place <= 10
    UNION ALL SELECT list_id, 'cosine', user_id FROM scored WHERE cosine_place <= 10
),
offered AS (
    SELECT list_id, measure, movie_id, avg(rating) AS rating, count(*) AS users_seen,
           2 * avg(rating) * count(*) / (avg(rating) + count(*)) AS f_score
    FROM neighbours JOIN latest USING (user_id) ANTI JOIN profile USING (list_id, movie_id)
    GROUP BY ALL
),
chosen AS (
    SELECT *, row_number() OVER (PARTITION BY list_id, measure ORDER BY round(f_score, 9) DESC, movie_id)::INT AS place
    FROM offered QUALIFY place <= 10
),
recommended AS (
    SELECT list_id, measure, movie_id, place, rating, users_seen, f_score, title, genres
    FROM chosen JOIN movies USING (movie_id)
)
"""

NEAREST_USERS_MSE_SQL = f"""
WITH profile AS ({TITLE_MATCH_SQL}), {_SCORED_USERS_CTES}
SELECT list_id, user_id, mse_place AS place, shared_films, mse FROM scored WHERE mse_place <= 10
"""

NEAREST_USERS_COSINE_SQL = f"""
WITH profile AS ({TITLE_MATCH_SQL}), {_SCORED_USERS_CTES}
SELECT list_id, user_id, cosine_place AS place, shared_films, cosine, blend AS score
FROM scored WHERE cosine_place <= 10
"""

NEAREST_USERS_CUSTOM_SQL = f"""
WITH profile AS ({TITLE_MATCH_SQL}), {_SCORED_USERS_CTES}
SELECT list_id, user_id, gap_place AS place, shared_films, gap AS score FROM scored WHERE gap_place <= 10
"""

RECOMMEND_FOR_LISTS_SQL = f"WITH profile AS ({TITLE_MATCH_SQL}), {_RECOMMENDED_FILMS_CTES} SELECT * FROM recommended"

RECOMMEND_FILMS_SQL = f"""
WITH favourites AS (
    SELECT unnest(['velmora', 'quorrin', 'drovask', 'tarnwyck', 'oskelle', 'pellumbra', '7319', 'zintari',
                   'hallimor', 'ulvenna', 'captain orrek (2009)']) AS needle
),
profile AS (
    SELECT DISTINCT 0 AS list_id, movie_id, 5::DOUBLE AS rating
    FROM movies JOIN favourites ON contains(lower(title), needle)
),
{_RECOMMENDED_FILMS_CTES}
SELECT * EXCLUDE (list_id, measure) FROM recommended WHERE measure = 'mse'
"""

GENRE_REPORT_SQL = f"""
WITH tags AS ({FILM_GENRES_SQL}),
films AS (SELECT genre, count(*) AS film_count FROM tags GROUP BY ALL),
rated AS (
    SELECT genre, count(rating) AS rating_num, coalesce(sum(rating), 0) AS rating_sum, avg(rating) AS rating_mean
    FROM tags LEFT JOIN ratings USING (movie_id) GROUP BY ALL
)
SELECT *,
       row_number() OVER (ORDER BY film_count DESC, genre)::INT AS place_by_films,
       row_number() OVER (ORDER BY rating_num DESC, genre)::INT AS place_by_ratings,
       row_number() OVER (ORDER BY rating_mean DESC NULLS LAST, genre)::INT AS place_by_mean
FROM films JOIN rated USING (genre)
"""

RATINGS_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY user_id, movie_id, rated_at, rating NULLS LAST)::INT AS place, *
FROM ratings QUALIFY place <= 5
"""
