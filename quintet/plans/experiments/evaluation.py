"""Metrics per parameter set and fold, and the experiment leaderboard.

A score log has one row per ``example_id`` and ``params``, with its ``fold``, ``true_label`` and ``score``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull

from quintet.functions.numbers import quantize_score, binarize
from quintet.operators.metrics import binary_metrics, classification_report
from quintet.operators.ranking import with_ordinal_rank
from quintet.sources.store import VersionedTable
from quintet.workspace import materialize

RUN_KEY = ["params", "fold"]


def clean_score_log(score_log: DataFrame) -> DataFrame:
    """Drop null scores and the duplicate rows left by repeated runs."""
    return (
        score_log.filter(isnotnull("score"))
        .select("example_id", *RUN_KEY, "true_label", "score")
        .distinct()
    )


def evaluate_folds(
    score_log: DataFrame, threshold: float = 0.5, inclusive: bool = False
) -> DataFrame:
    """Compute the confusion matrix, accuracy and exact ROC AUC per parameter set and fold."""
    return binary_metrics(
        clean_score_log(score_log), "true_label", "score", RUN_KEY, threshold, inclusive
    )


def build_classification_report(
    score_log: DataFrame, threshold: float = 0.5, inclusive: bool = False
) -> DataFrame:
    """Compute precision, recall, F1 and support for both classes, per parameter set and fold."""
    prediction = binarize(col("score"), threshold, inclusive)
    return classification_report(
        clean_score_log(score_log), col("true_label"), prediction, [0, 1], RUN_KEY
    ).drop("hits", "false_rate")


def rank_parameter_sets(score_log: DataFrame, out_dir: str) -> DataFrame:
    """Rank all parameter sets by mean AUC, ignoring folds where it is undefined.

    Also overwrites the ``winner_folds`` table with the per-fold metrics of the best parameter set.
    """
    fold_metrics = materialize(evaluate_folds(score_log))
    summary = (
        fold_metrics.unionByName(score_log.select("params"), allowMissingColumns=True)
        .groupBy("params")
        .agg(
            count("auc").cast("int").alias("n_folds"),
            avg("auc").alias("mean_auc"),
            F.min("auc").alias("min_auc"),
            F.max("auc").alias("max_auc"),
        )
    )
    leaderboard = materialize(
        with_ordinal_rank(summary, [quantize_score("mean_auc", 9).desc(), "params"])
    )
    winner_folds = fold_metrics.join(
        leaderboard.filter(col("place") == 1), "params", "left_semi"
    )
    VersionedTable(score_log.sparkSession, f"{out_dir}/winner_folds").replace(
        winner_folds
    )
    return leaderboard
