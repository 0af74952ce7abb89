"""DuckDB SQL equivalents of the sentiment queries."""

from quintet.plans.deliveries.sql import POSTS_CSV_LOAD_SQL

_LABEL_EXPR = r"coalesce(regexp_full_match(trim(polarity), '\+?[0-9]+') AND try_cast(polarity AS BIGINT) = 4, false)::INT"

LABELLED_TEXTS_SQL = (
    f"SELECT post_id, {_LABEL_EXPR} AS label, post_text AS text FROM labeled_posts"
)

MESSAGES_SQL = """
SELECT delivery_id, received_at, doc ->> 'text' AS text,
       CASE WHEN json_type(doc, 'id') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc -> 'id' AS BIGINT) END AS message_id,
       CASE WHEN json_type(doc, 'ts_ms') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc -> 'ts_ms' AS BIGINT) END AS ts_ms,
       CASE WHEN json_type(doc, 'lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc -> 'lon')::DOUBLE END AS lon,
       CASE WHEN json_type(doc, 'lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc -> 'lat')::DOUBLE END AS lat
FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM stream_messages)
WHERE json_type(doc, 'text') = 'VARCHAR'
"""

IN_WATCHED_AREA_SQL = """
lon BETWEEN -74.1687::DOUBLE AND -73.8062::DOUBLE AND lat BETWEEN 40.5722::DOUBLE AND 40.9467::DOUBLE
"""

BAND_COUNTS_SQL = """
count(*) FILTER (probability <= 0.05) AS negative,
count(*) FILTER (probability > 0.05 AND probability < 0.95) AS neutral,
count(*) FILTER (probability >= 0.95) AS positive
"""

_TOKENS_EXPR = r"regexp_extract_all(lower(coalesce(text, '')), '\w+')"

# Fits naive Bayes on the `training` relation, which the enclosing query must define.
_MODEL_CTES = f"""
vocabulary AS (
    SELECT term, count(*) FILTER (label = 0) AS negative, count(*) FILTER (label = 1) AS positive
    FROM (SELECT label, unnest({_TOKENS_EXPR}) AS term FROM training)
    GROUP BY term ORDER BY count(*) DESC, term LIMIT 262144
),
prior AS (SELECT (count(*) FILTER (label = 1) + 1) / (count(*) + 2) AS p FROM training),
model AS (
    SELECT term,
           ln((negative + 1) / (sum(negative) OVER () + count(*) OVER ())) AS log_negative,
           ln((positive + 1) / (sum(positive) OVER () + count(*) OVER ())) AS log_positive,
           (SELECT p FROM prior) AS prior_positive
    FROM vocabulary
)
"""

# Scores the `unscored` relation, which the enclosing query must define.
_SCORING_CTES = f"""
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM unscored),
evidence AS (
    SELECT row_no, sum(log_positive - log_negative) AS log_odds
    FROM (SELECT row_no, unnest({_TOKENS_EXPR}) AS term FROM numbered) JOIN model USING (term) GROUP BY ALL
),
scored AS (
    SELECT numbered.*, 1 / (1 + exp(-(SELECT ln(p / (1 - p)) FROM prior) - coalesce(log_odds, 0))) AS probability
    FROM numbered LEFT JOIN evidence USING (row_no)
)
"""

SCORED_MESSAGES_SQL = f"""
WITH training AS ({LABELLED_TEXTS_SQL}), {_MODEL_CTES}, unscored AS ({MESSAGES_SQL}), {_SCORING_CTES} SELECT * FROM scored
"""

LABEL_BALANCE_SQL = f"""
SELECT *, (sum(posts) OVER (PARTITION BY label))::BIGINT AS label_posts, 100 * posts / sum(posts) OVER () AS percent
FROM (SELECT polarity, {_LABEL_EXPR} AS label, count(*) AS posts FROM labeled_posts GROUP BY polarity)
"""

POST_TERMS_SQL = f"""
WITH words AS (
    SELECT post_id, {_TOKENS_EXPR} AS tokens, (SELECT coalesce(list(word), []) FROM stop_words) AS stops
    FROM ({LABELLED_TEXTS_SQL})
),
kept AS (SELECT post_id, tokens, [t FOR t IN tokens IF NOT list_contains(stops, t)] AS kept_tokens FROM words)
SELECT *, [kept_tokens[i] || ' ' || kept_tokens[i + 1] FOR i IN range(1, len(kept_tokens))] AS bigrams FROM kept
"""

POST_TF_IDF_SQL = f"""
WITH documents AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({LABELLED_TEXTS_SQL})),
counted AS (
    SELECT row_no, post_id, term, count(*) AS term_count
    FROM (SELECT row_no, post_id, unnest({_TOKENS_EXPR}) AS term FROM documents) GROUP BY ALL
),
vocabulary AS (
    SELECT term, count(*) AS doc_freq FROM counted GROUP BY term ORDER BY sum(term_count) DESC, term LIMIT 262144
)
SELECT post_id, term, term_count, doc_freq,
       if(doc_freq < 2, 0, term_count * ln(((SELECT count(*) FROM documents) + 1) / (doc_freq + 1))) AS weight
FROM counted JOIN vocabulary USING (term)
"""

SENTIMENT_MODEL_TRAIN_SQL = (
    f"WITH training AS ({LABELLED_TEXTS_SQL}), {_MODEL_CTES} SELECT * FROM model"
)

SENTIMENT_MODEL_UPDATE_SQL = f"""
WITH training AS (
    SELECT label, text FROM ({LABELLED_TEXTS_SQL}) UNION ALL SELECT label, post_text FROM ({POSTS_CSV_LOAD_SQL})
), {_MODEL_CTES}
SELECT *, term NOT IN (SELECT term FROM ({SENTIMENT_MODEL_TRAIN_SQL})) AS is_new FROM model
"""

SENTIMENT_HOLDOUT_SCORES_SQL = f"""
WITH training AS (SELECT * FROM ({LABELLED_TEXTS_SQL}) WHERE post_id % 10 <> 0), {_MODEL_CTES},
unscored AS (SELECT * FROM ({LABELLED_TEXTS_SQL}) WHERE post_id % 10 = 0), {_SCORING_CTES}
SELECT post_id, label, probability, (probability > 0.5)::INT AS predicted FROM scored
"""

SENTIMENT_ROC_CURVE_SQL = f"""
SELECT DISTINCT threshold,
       count(*) FILTER (label = 1) OVER down AS true_pos, count(*) FILTER (label = 0) OVER down AS false_pos,
       true_pos / nullif(count(*) FILTER (label = 1) OVER (), 0) AS tpr,
       false_pos / nullif(count(*) FILTER (label = 0) OVER (), 0) AS fpr
FROM (SELECT label, round(probability, 6) AS threshold FROM ({SENTIMENT_HOLDOUT_SCORES_SQL}))
WINDOW down AS (ORDER BY threshold DESC)
"""

SENTIMENT_BAND_COUNTS_SQL = f"""
WITH banded AS (
    SELECT probability, CASE WHEN probability <= 0.03 THEN -1 WHEN probability >= 0.97 THEN 1 ELSE 0 END AS band
    FROM ({SENTIMENT_HOLDOUT_SCORES_SQL})
)
SELECT band, count(probability) AS posts, count(*) FILTER (probability > 0.5) AS leaning_positive
FROM (VALUES (-1), (0), (1)) bands(band) LEFT JOIN banded USING (band) GROUP BY band
"""

SENTIMENT_CUTOFF_REPORT_SQL = f"""
WITH calls AS (
    SELECT if(label = 1, 'positive', 'negative') AS truth,
           CASE WHEN probability <= 0.05 THEN 'negative' WHEN probability >= 0.95 THEN 'positive' ELSE 'neutral' END
               AS said
    FROM ({SENTIMENT_HOLDOUT_SCORES_SQL})
),
tallies AS (
    SELECT band, count(*) FILTER (truth = band) AS support, count(*) FILTER (said = band) AS called,
           count(*) FILTER (truth = band AND said = band) AS hits, count(truth) AS n
    FROM (VALUES ('negative'), ('neutral'), ('positive')) bands(band) LEFT JOIN calls ON true GROUP BY band
)
SELECT band, support, called, hits,
       coalesce(hits / nullif(called, 0), 0) AS precision, coalesce(hits / nullif(support, 0), 0) AS recall,
       coalesce(2 * hits / nullif(called + support, 0), 0) AS f1,
       coalesce((called - hits) / nullif(n - support, 0), 0) AS false_rate
FROM tallies
"""

SENTIMENT_BY_AREA_SQL = f"""
SELECT floor(lon * 100)::INT AS cell_x, floor(lat * 100)::INT AS cell_y, {BAND_COUNTS_SQL},
       avg(probability) AS mean_probability
FROM ({SCORED_MESSAGES_SQL}) WHERE {IN_WATCHED_AREA_SQL} GROUP BY ALL
"""
