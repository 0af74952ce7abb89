"""DuckDB batch queries that give the expected output of the streaming jobs once all input is processed."""

from quintet.plans.films.sql import CURRENT_RATINGS_SQL, FILM_GENRES_SQL
from quintet.plans.notebooks.sql import NOTEBOOK_IMPORTS_SQL
from quintet.plans.sentiment.sql import (
    BAND_COUNTS_SQL,
    IN_WATCHED_AREA_SQL,
    MESSAGES_SQL,
    SCORED_MESSAGES_SQL,
)

STREAM_MESSAGE_CAPTURE_SQL = f"""
SELECT delivery_id, received_at, lon, lat, replace(text, chr(10), ' ') AS line
FROM ({MESSAGES_SQL}) WHERE {IN_WATCHED_AREA_SQL}
"""

STREAM_RAW_ARCHIVE_SQL = "SELECT delivery_id, received_at, payload FROM stream_messages"

STREAM_TIMED_SESSION_SQL = f"""
SELECT delivery_id, received_at, replace(text, chr(10), ' ') AS line FROM ({MESSAGES_SQL})
WHERE received_at < (SELECT min(received_at) FROM stream_messages) + INTERVAL 300 SECONDS
"""

STREAM_UNIQUE_MESSAGES_SQL = f"""
SELECT message_id, delivery_id, received_at, text AS message_text, count(*) OVER (PARTITION BY message_id) AS deliveries
FROM ({MESSAGES_SQL}) WHERE message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, delivery_id) = 1
"""

STREAM_MESSAGE_SCORES_SQL = f"""
SELECT delivery_id, probability,
       CASE WHEN probability <= 0.05 THEN 'negative' WHEN probability >= 0.95 THEN 'positive' ELSE 'neutral' END AS band
FROM ({SCORED_MESSAGES_SQL})
"""

STREAM_SENTIMENT_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 30 SECONDS, received_at) AS window_start, {BAND_COUNTS_SQL}
FROM ({SCORED_MESSAGES_SQL}) WHERE {IN_WATCHED_AREA_SQL} GROUP BY ALL
"""

STREAM_EVENT_TIME_BANDS_SQL = f"""
SELECT window_start, {BAND_COUNTS_SQL}, count(*) FILTER (received_at >= window_start + INTERVAL 30 SECONDS) AS late
FROM (
    SELECT *, time_bucket(INTERVAL 30 SECONDS, make_timestamp(1000 * ts_ms)) AS window_start
    FROM ({SCORED_MESSAGES_SQL})
)
WHERE ts_ms IS NOT NULL GROUP BY ALL
"""

STREAM_GENRE_RATINGS_SQL = f"""
SELECT genre, count(*) AS rating_num, sum(rating) AS rating_sum, avg(rating) AS rating_mean
FROM ({CURRENT_RATINGS_SQL}) JOIN ({FILM_GENRES_SQL}) USING (movie_id) GROUP BY ALL
"""

STREAM_IMPORT_COUNTS_SQL = f"""
SELECT library, count(DISTINCT file_path) AS notebooks, count(DISTINCT split_part(file_path, '/', 1)) AS owners
FROM ({NOTEBOOK_IMPORTS_SQL}) WHERE library <> '' GROUP BY ALL
"""

STREAM_RAW_LINE_REPEATS_SQL = (
    f"SELECT message_id, deliveries FROM ({STREAM_UNIQUE_MESSAGES_SQL})"
)
