"""The ingestion queries in DuckDB SQL."""

from quintet.plans.films.sql import CURRENT_RATINGS_SQL

CSV_LINES_SQL = r"""
SELECT file_path, line_no, line,
       [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_path, regexp_split_to_array(body, '\r?\n') AS lines FROM csv_files WHERE body <> '')
)
"""

_INTEGER_PATTERN = "'-?[0-9]+'"
_DECIMAL_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"

RATINGS_CSV_LOAD_SQL = f"""
SELECT file_path, try_cast(fields[1] AS BIGINT) AS user_id, try_cast(fields[2] AS BIGINT) AS movie_id,
       try_cast(fields[3] AS DOUBLE) AS rating, try_cast(fields[4] AS BIGINT) AS rated_at
FROM ({CSV_LINES_SQL})
WHERE starts_with(file_path, 'ratings/') AND line_no > 1 AND len(fields) = 4
  AND list_bool_and([regexp_full_match(fields[i], {_INTEGER_PATTERN}) FOR i IN [1, 2, 4]])
  AND (fields[3] = '' OR regexp_full_match(fields[3], {_DECIMAL_PATTERN}))
  AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
"""

POSTS_CSV_LOAD_SQL = rf"""
SELECT file_path, if(regexp_full_match(fields[2], {_INTEGER_PATTERN}), try_cast(fields[2] AS BIGINT), NULL) AS post_id,
       regexp_full_match(trim(fields[1]), '\+?0*4')::INT AS label, nullif(fields[6], '') AS post_text
FROM ({CSV_LINES_SQL}) WHERE starts_with(file_path, 'posts/') AND len(fields) = 6
"""

PASSENGER_CSV_UNION_SQL = f"""
WITH lines AS (SELECT * FROM ({CSV_LINES_SQL}) WHERE starts_with(file_path, 'passengers/')),
named AS MATERIALIZED (
    SELECT file_path, map(header.fields, [nullif(f, '') FOR f IN body.fields]) AS v
    FROM lines body JOIN lines header USING (file_path)
    WHERE header.line_no = 1 AND body.line_no > 1 AND len(body.fields) = len(header.fields)
)
SELECT file_path, try_cast(v['PassengerId'] AS BIGINT) AS passenger_id, v['Survived']::INT AS survived,
       v['Pclass']::INT AS pclass, v['Name'] AS full_name, v['Sex'] AS sex, v['Age']::DOUBLE AS age,
       v['SibSp']::INT AS sibsp, v['Parch']::INT AS parch, v['Ticket'] AS ticket, v['Fare']::DOUBLE AS fare,
       v['Cabin'] AS cabin, v['Embarked'] AS embarked
FROM named
WHERE regexp_full_match(v['PassengerId'], {_INTEGER_PATTERN}) AND passenger_id IS NOT NULL
  AND list_bool_and([f IS NULL OR regexp_full_match(f, {_INTEGER_PATTERN}) AND try_cast(f AS INT) IS NOT NULL
                     FOR f IN [v['Survived'], v['Pclass'], v['SibSp'], v['Parch']]])
  AND list_bool_and([f IS NULL OR regexp_full_match(f, {_DECIMAL_PATTERN}) FOR f IN [v['Age'], v['Fare']]])
"""

CSV_TYPE_INFERENCE_SQL = f"""
WITH cells AS (
    SELECT file_path, line_no, len(fields) AS width, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS text
    FROM ({CSV_LINES_SQL}) WHERE starts_with(file_path, 'ratings/') OR starts_with(file_path, 'passengers/')
)
SELECT file_path, column_no::INT AS column_no, header.text AS column_name, count(body.text) AS n_values,
       CASE WHEN bool_and(regexp_full_match(body.text, {_INTEGER_PATTERN})) THEN 'integer'
            WHEN bool_and(regexp_full_match(body.text, {_DECIMAL_PATTERN})) THEN 'decimal' ELSE 'string' END AS inferred
FROM (SELECT * FROM cells WHERE line_no = 1) header
LEFT JOIN (SELECT * FROM cells WHERE line_no > 1 AND text <> '') body USING (file_path, width, column_no)
GROUP BY ALL
"""

RATINGS_UPSERT_SQL = f"""
WITH offered AS (
    SELECT *, true AS is_stored FROM ({CURRENT_RATINGS_SQL})
    UNION ALL SELECT user_id, movie_id, rating, rated_at, false FROM ({RATINGS_CSV_LOAD_SQL}) WHERE rating IS NOT NULL
)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated' ELSE 'inserted' END AS outcome
FROM offered
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC, is_stored DESC) = 1
"""
