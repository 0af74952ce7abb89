"""The chart query in DuckDB SQL."""

from quintet.plans.films.sql import GENRE_REPORT_SQL
from quintet.plans.notebooks.sql import CORPUS_SIZE_HISTOGRAMS_SQL
from quintet.plans.passengers.sql import SURVIVAL_BY_AGE_AND_SEX_SQL

REPORT_CHART_ROWS_SQL = f"""
SELECT 'survival_by_age' AS chart, row_number() OVER (ORDER BY age_low, sex)::INTEGER AS bar_no, sex AS series,
       CASE WHEN age_low = 60 THEN 'over 60' ELSE concat(age_low + 1, ' to ', age_high) END AS label,
       (100 * survivors // nullif(n_passengers, 0))::DOUBLE AS value
FROM ({SURVIVAL_BY_AGE_AND_SEX_SQL})
UNION ALL
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY low)::INTEGER, NULL,
       CASE WHEN low = max(low) OVER (PARTITION BY measure) THEN concat('over ', low - 1)
            ELSE concat(low, ' to ', high - 1) END,
       n_values
FROM ({CORPUS_SIZE_HISTOGRAMS_SQL})
UNION ALL
SELECT 'ratings_by_genre', place_by_ratings, NULL, genre, rating_num / 1e6
FROM ({GENRE_REPORT_SQL}) WHERE place_by_ratings <= 10
"""
