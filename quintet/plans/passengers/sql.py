"""DuckDB SQL versions of the passenger queries that do not fit a model."""

_TITLE_EXPR = r"coalesce([w[:-2] FOR w IN regexp_split_to_array(full_name, '[\s\v]+') IF ends_with(w, '.')][1], 'Other')"

_NUMERIC_COLUMNS = (
    "passenger_id",
    "survived",
    "pclass",
    "age",
    "sibsp",
    "parch",
    "fare",
)
_TEXT_COLUMNS = ("full_name", "sex", "ticket", "cabin", "embarked")
_UNPIVOTED_SQL = " UNION ALL ".join(
    [
        f"SELECT '{c}', 'number', NULL::VARCHAR, {c}::DOUBLE FROM passengers"
        for c in _NUMERIC_COLUMNS
    ]
    + [
        f"SELECT '{c}', 'text', {c}, NULL::DOUBLE FROM passengers"
        for c in _TEXT_COLUMNS
    ]
)

PASSENGER_PROFILE_SQL = f"""
WITH cells(column_name, kind, t, x) AS ({_UNPIVOTED_SQL}),
tops AS (
    SELECT column_name, count(*) AS top_count, t AS top_text, x AS top_number
    FROM cells WHERE t IS NOT NULL OR x IS NOT NULL GROUP BY column_name, t, x
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, t, x) = 1
)
SELECT column_name, kind, count(*) AS n_rows, count(*) - count(t) - count(x) AS n_missing,
       count(DISTINCT t) + count(DISTINCT x) AS n_distinct, top_count, top_text, top_number,
       avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM cells LEFT JOIN tops USING (column_name) GROUP BY ALL
"""

PASSENGER_CORRELATIONS_SQL = """
WITH cells AS (
    SELECT passenger_id, name, value FROM passengers
    UNPIVOT INCLUDE NULLS (value FOR name IN (survived, pclass, age, sibsp, parch, fare))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n_rows,
       nullif(corr(a.value, b.value), 'nan') AS correlation
FROM cells a JOIN cells b USING (passenger_id) WHERE a.name < b.name GROUP BY ALL
"""

PASSENGER_VALUE_COUNTS_SQL = f"""
WITH counted AS (
    SELECT 'title' AS attribute, {_TITLE_EXPR} AS category, count(*) AS n_passengers FROM passengers GROUP BY ALL
    UNION ALL
    SELECT 'embarked', embarked, count(*) FROM passengers
    WHERE survived IS NOT NULL AND embarked IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * n_passengers / sum(n_passengers) OVER (PARTITION BY attribute) AS percent,
       row_number() OVER (PARTITION BY attribute ORDER BY n_passengers DESC, category) = 1 AS is_mode
FROM counted
"""

_SURVIVAL_AGGREGATES = "count(survived) AS n_passengers, count(*) FILTER (survived = 1) AS survivors, avg(survived) AS rate"

SURVIVAL_BY_AGE_AND_SEX_SQL = f"""
WITH cohorts AS (
    SELECT unnest(['female', 'male']) AS sex, *
    FROM (VALUES (0, 10), (10, 20), (20, 30), (30, 40), (40, 50), (50, 60), (60, 120)) bands(age_low, age_high)
)
SELECT c.*, {_SURVIVAL_AGGREGATES}
FROM cohorts c LEFT JOIN passengers p ON p.sex = c.sex AND age > age_low AND age <= age_high GROUP BY ALL
"""

SURVIVAL_BY_CLASS_AND_SEX_SQL = f"""
WITH cohorts AS (SELECT pclass, unnest(['female', 'male']) AS sex FROM (VALUES (1), (2), (3)) classes(pclass))
SELECT pclass, sex, {_SURVIVAL_AGGREGATES} FROM cohorts LEFT JOIN passengers USING (pclass, sex) GROUP BY ALL
"""

FARE_SPREAD_BY_CLASS_SQL = """
WITH boxes AS (
    SELECT pclass, count(fare) AS n_fares, avg(fare) AS mean, stddev_samp(fare) AS std_dev, min(fare) AS min_fare,
           quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.5) AS q2, quantile_cont(fare, 0.75) AS q3,
           max(fare) AS max_fare
    FROM passengers GROUP BY ALL
),
fenced AS (
    SELECT pclass, fare, fare BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM passengers JOIN boxes USING (pclass)
)
SELECT boxes.*, min(fare) FILTER (inside) AS whisker_low, max(fare) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM boxes JOIN fenced USING (pclass) GROUP BY ALL
"""

_FARE_SERIES_SQL = """
SELECT * FROM (
    SELECT 'raw' AS series, fare AS v FROM passengers
    UNION ALL SELECT 'log', coalesce(ln(fare + 9), median(ln(fare + 9)) OVER ()) FROM passengers
) WHERE v IS NOT NULL
"""

FARE_HISTOGRAM_SQL = f"""
WITH fares AS ({_FARE_SERIES_SQL}),
layouts AS (
    SELECT series, count(*) AS n, min(v) AS lo, max(v) AS hi,
           2 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / cbrt(n) AS h,
           least(if(h = 0, floor(sqrt(n)), ceil((hi - lo) / h)), 50)::INT AS bins, (hi - lo) / bins AS width
    FROM fares GROUP BY series HAVING hi > lo
),
binned AS (
    SELECT series, v, least(floor((v - lo) / (hi - lo) * bins), bins - 1) AS bin_no FROM fares NATURAL JOIN layouts
)
SELECT series, bin_no::INT AS bin_no, lo + bin_no * width AS low, lo + (bin_no + 1) * width AS high,
       count(v) AS n_values, count(v) / any_value(n * width) AS density
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM layouts) LEFT JOIN binned USING (series, bin_no) GROUP BY ALL
"""

FARE_KERNEL_DENSITY_SQL = f"""
WITH fares AS ({_FARE_SERIES_SQL}),
grids AS (
    SELECT series, stddev_samp(v) * pow(count(*), -0.2) AS b, min(v) - 3 * b AS lo, max(v) + 3 * b AS hi
    FROM fares GROUP BY series HAVING max(v) > min(v)
),
points AS (
    SELECT *, lo + point_no * (hi - lo) / 99 AS x FROM (SELECT *, unnest(range(100))::INT AS point_no FROM grids)
),
curve AS (
    SELECT series, point_no, x, avg(exp(-0.5 * pow((x - v) / b, 2)) / (b * sqrt(2 * pi()))) AS density
    FROM points JOIN fares USING (series) GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curve
"""

TICKET_TARGET_ENCODE_SQL = """
WITH folded AS (SELECT *, if(survived IS NULL, NULL, (passenger_id % 5 + 5) % 5)::INT AS fold FROM passengers)
SELECT p.passenger_id, p.fold, count(peer.survived) AS n_peers,
       if(n_peers >= 2, avg(peer.survived), 0.5) AS ticket_ratio
FROM folded p LEFT JOIN folded peer ON peer.ticket = p.ticket AND peer.fold IS DISTINCT FROM p.fold
GROUP BY p.passenger_id, p.fold
"""

# Preprocesses the `voyagers` CTE. Its `known` column holds the labels available for target-encoding tickets.
_PREPARED_CTES = f"""
titled AS (
    SELECT * REPLACE (ln(fare + 9) AS fare, coalesce(embarked, 'S') AS embarked), {_TITLE_EXPR} AS title FROM voyagers
),
aged AS (
    SELECT * REPLACE (coalesce(age, median(age) OVER (PARTITION BY title, sex, embarked, pclass)) AS age) FROM titled
),
prepared AS (
    SELECT passenger_id, survived, pclass, sex, coalesce(age, median(age) OVER ()) AS age, sibsp,
           least(parch, 3) AS parch, left(ticket, 2) AS ticket, coalesce(fare, median(fare) OVER ()) AS fare,
           left(coalesce(cabin, 'N'), 2) AS cabin, embarked,
           if(count(known) OVER holders >= 2, avg(known) OVER holders, 0.5) AS ticket_ratio,
           title, (parch <> 0)::INT AS have_child
    FROM aged WINDOW holders AS (PARTITION BY aged.ticket)
)
"""

_FEATURE_MATRIX_CTES = """
levels AS (
    UNPIVOT (SELECT passenger_id, sex, ticket, cabin, embarked, title FROM prepared) ON * EXCLUDE (passenger_id)
),
cells AS (
    SELECT * FROM (
        SELECT passenger_id, COLUMNS(['pclass', 'age', 'sibsp', 'parch', 'fare', 'ticket_ratio', 'have_child'])::DOUBLE
        FROM prepared
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (pclass, age, sibsp, parch, fare, ticket_ratio, have_child))
    UNION ALL
    SELECT passenger_id, name || '=' || value, 1 FROM levels QUALIFY value > min(value) OVER (PARTITION BY name)
),
dense AS (
    SELECT passenger_id, survived, feature, coalesce(value, 0) AS value
    FROM (SELECT passenger_id, survived, unnest((SELECT list(DISTINCT feature) FROM cells)) AS feature FROM prepared)
    LEFT JOIN cells USING (passenger_id, feature)
)
"""

_ALL_LABELS_KNOWN_CTE = "voyagers AS (SELECT *, survived AS known FROM passengers)"

PASSENGER_FEATURES_SQL = (
    f"WITH {_ALL_LABELS_KNOWN_CTE}, {_PREPARED_CTES} SELECT * FROM prepared"
)

PASSENGER_FEATURE_MATRIX_SQL = f"WITH {_ALL_LABELS_KNOWN_CTE}, {_PREPARED_CTES}, {_FEATURE_MATRIX_CTES} SELECT * FROM cells WHERE value <> 0"

PASSENGER_SCALED_SPLIT_SQL = f"""
WITH voyagers AS (SELECT *, if((passenger_id % 10 + 10) % 10 < 3, NULL, survived) AS known FROM passengers),
{_PREPARED_CTES}, {_FEATURE_MATRIX_CTES},
ranged AS (
    SELECT *, min(value) FILTER (NOT is_holdout) OVER (PARTITION BY feature) AS lo,
           max(value) FILTER (NOT is_holdout) OVER (PARTITION BY feature) AS hi
    FROM (SELECT *, (passenger_id % 10 + 10) % 10 < 3 AS is_holdout FROM dense WHERE survived IS NOT NULL)
)
SELECT passenger_id, feature, is_holdout, (value - lo) / if(hi = lo, 1, hi - lo) AS value FROM ranged WHERE value <> lo
"""

CHI_SQUARE_SCORES_SQL = f"""
WITH {_ALL_LABELS_KNOWN_CTE}, {_PREPARED_CTES}, {_FEATURE_MATRIX_CTES},
classes AS (
    SELECT feature, sum(value) AS observed,
           sum(sum(value)) OVER (PARTITION BY feature) * count(*) / sum(count(*)) OVER (PARTITION BY feature)
               AS expected
    FROM dense WHERE survived IS NOT NULL GROUP BY feature, survived
)
SELECT feature, sum(pow(observed - expected, 2) / nullif(expected, 0)) AS score,
       row_number() OVER (ORDER BY round(score, 6) DESC NULLS LAST, feature)::INT AS place
FROM classes GROUP BY feature
"""
