"""The evaluation queries in DuckDB SQL. ROC AUC is computed from the Mann-Whitney rank sum."""

SCORED_EXAMPLES_SQL = "SELECT DISTINCT * FROM experiment_scores WHERE score IS NOT NULL"

ROC_CURVE_SQL = f"""
SELECT DISTINCT params, score AS threshold,
       count(*) FILTER (true_label = 1) OVER down AS true_pos, count(*) FILTER (true_label = 0) OVER down AS false_pos,
       true_pos / nullif(count(*) FILTER (true_label = 1) OVER (PARTITION BY params), 0) AS tpr,
       false_pos / nullif(count(*) FILTER (true_label = 0) OVER (PARTITION BY params), 0) AS fpr
FROM ({SCORED_EXAMPLES_SQL}) WINDOW down AS (PARTITION BY params ORDER BY score DESC)
"""

FOLD_METRICS_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY params, fold ORDER BY score)
              + (count(*) OVER (PARTITION BY params, fold, score) - 1) / 2 AS mid_rank
    FROM ({SCORED_EXAMPLES_SQL})
)
SELECT params, fold,
       count(*) FILTER (true_label = 1 AND score > 0.5) AS true_pos,
       count(*) FILTER (true_label = 0 AND score > 0.5) AS false_pos,
       count(*) FILTER (true_label = 1 AND score <= 0.5) AS false_neg,
       count(*) FILTER (true_label = 0 AND score <= 0.5) AS true_neg,
       (true_pos + true_neg) / count(*) AS accuracy,
       (avg(mid_rank) FILTER (true_label = 1) - (true_pos + false_neg + 1) / 2) / nullif(false_pos + true_neg, 0) AS auc
FROM ranked GROUP BY params, fold
"""

CLASS_QUALITY_REPORT_SQL = f"""
WITH tallies AS (
    SELECT params, fold, label, count(*) FILTER (true_label = label) AS support,
           count(*) FILTER (said = label) AS called, count(*) FILTER (true_label = label AND said = label) AS hits
    FROM (SELECT *, (score > 0.5)::INT AS said, unnest([0, 1]) AS label FROM ({SCORED_EXAMPLES_SQL})) GROUP BY ALL
)
SELECT params, fold, label, support, called,
       coalesce(hits / nullif(called, 0), 0) AS precision, coalesce(hits / nullif(support, 0), 0) AS recall,
       coalesce(2 * hits / nullif(called + support, 0), 0) AS f1
FROM tallies
"""

CV_LEADERBOARD_SQL = f"""
SELECT params, count(auc)::INT AS n_folds, avg(auc) AS mean_auc, min(auc) AS min_auc, max(auc) AS max_auc,
       row_number() OVER (ORDER BY round(avg(auc), 9) DESC NULLS LAST, params)::INT AS place
FROM (SELECT DISTINCT params FROM experiment_scores) LEFT JOIN ({FOLD_METRICS_SQL}) USING (params) GROUP BY params
"""
