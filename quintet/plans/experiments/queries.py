"""Evaluation jobs over the ``experiment_scores`` table."""

from pyspark.sql import DataFrame, SparkSession

from quintet.operators.metrics import approx_auc, roc_points
from quintet.plans.experiments.evaluation import (
    evaluate_folds,
    rank_parameter_sets,
    build_classification_report,
    clean_score_log,
)
from quintet.sources.tables import load
from quintet.workspace import resolve_output_folder


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve per parameter set, pooled across folds."""
    return roc_points(
        clean_score_log(load(spark, data_dir, "experiment_scores")),
        "true_label",
        "score",
        ["params"],
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each parameter set's ROC AUC to within 0.001, for logs too large to rank."""
    return approx_auc(
        clean_score_log(load(spark, data_dir, "experiment_scores")),
        "true_label",
        "score",
        ["params"],
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and ROC AUC per parameter set and fold."""
    return evaluate_folds(load(spark, data_dir, "experiment_scores"))


def class_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per parameter set, fold and class."""
    return build_classification_report(load(spark, data_dir, "experiment_scores"))


def cv_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the parameter sets by mean ROC AUC; ``place`` 1 is the best."""
    return rank_parameter_sets(
        load(spark, data_dir, "experiment_scores"),
        resolve_output_folder(spark, out_dir),
    )
