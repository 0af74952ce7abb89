"""Evaluation metrics for binary classifier scores and predictions, computed for any number of groups at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quintet.functions.numbers import (
    double_array,
    harmonic_mean,
    ratio_or_zero,
    binarize,
)
from quintet.operators.ranking import (
    RANGE_PARTITION_COL,
    range_partition,
    with_running_totals,
)


def score_counts(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct non-null score, returned as ``threshold``."""
    is_positive = col(label_col).cast("int") == 1
    return (
        df.filter(isnotnull(score_col))
        .groupBy(*by, col(score_col).alias("threshold"))
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
    )


def roc_points(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the full ROC curve: true and false positives with each distinct score as an inclusive threshold."""
    counts_df = score_counts(df, label_col, score_col, by)
    return with_running_totals(
        counts_df, ["positives", "negatives"], [desc("threshold")], by
    ).select(
        *by,
        "threshold",
        col("positives_running").alias("true_pos"),
        col("negatives_running").alias("false_pos"),
        try_divide("positives_running", "positives_total").alias("tpr"),
        try_divide("negatives_running", "negatives_total").alias("fpr"),
    )


def binary_metrics(
    df: DataFrame,
    label_col: str,
    score_col: str,
    by: Sequence[str] = (),
    threshold: float = 0.5,
    inclusive: bool = False,
) -> DataFrame:
    """Compute each group's confusion matrix and ``accuracy`` at ``threshold``, and its exact ROC ``auc``.

    AUC is the fraction of (positive, negative) pairs that are concordant, counting ties as half, and is null if a class
    is missing. Pairs are counted within each score range and then across ranges, so no task processes a whole group.
    """
    prediction = binarize(col("threshold"), threshold, inclusive)
    range_totals_df = (
        range_partition(score_counts(df, label_col, score_col, by), ["threshold"], by)
        .withColumn(
            "wins",
            _concordant_pairs(
                Window.partitionBy(*by, RANGE_PARTITION_COL).orderBy("threshold"),
                tie_share=0.5,
            ),
        )
        .groupBy(*by, RANGE_PARTITION_COL)
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("positives", "negatives", "wins")
            ),
            F.sum(prediction * col("positives")).alias("true_pos"),
            F.sum(prediction * col("negatives")).alias("false_pos"),
        )
        .withColumn(
            "wins",
            col("wins")
            + _concordant_pairs(
                Window.partitionBy(*by).orderBy(RANGE_PARTITION_COL), tie_share=0.0
            ),
        )
    )
    positives, negatives, true_pos, false_pos = (
        zeroifnull(F.sum(column))
        for column in ("positives", "negatives", "true_pos", "false_pos")
    )
    return range_totals_df.groupBy(*by).agg(
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        (positives - true_pos).alias("false_neg"),
        (negatives - false_pos).alias("true_neg"),
        try_divide(true_pos + negatives - false_pos, positives + negatives).alias(
            "accuracy"
        ),
        try_divide(F.sum("wins"), positives.cast("double") * negatives).alias("auc"),
    )


def _concordant_pairs(ascending_window: WindowSpec, tie_share: float) -> Column:
    """Count pairs of a row's positives with preceding rows' negatives, plus same-row ties weighted by ``tie_share``."""
    running_negatives = F.sum("negatives").over(
        ascending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return col("positives") * (running_negatives - (1 - tie_share) * col("negatives"))


def approx_auc(
    df: DataFrame,
    label_col: str,
    score_col: str,
    by: Sequence[str],
    max_error: float = 0.001,
) -> DataFrame:
    """Estimate each group's ROC AUC to within ``max_error``, with exact counts of ``positives`` and ``negatives``.

    A single aggregation reduces each class to evenly spaced quantiles, and the AUC is computed from those. Half a
    quantile step and the sketch's own rank error each shift a class by at most a quarter of ``max_error``,
    regardless of the score distribution.
    """
    n_quantiles = round(2 / max_error)
    probabilities = double_array((i + 0.5) / n_quantiles for i in range(n_quantiles))
    is_positive = col(label_col).cast("int") == 1
    scores_by_class = [
        when(~is_positive, col(score_col)),
        when(is_positive, col(score_col)),
    ]
    sketches = [
        percentile_approx(scores, probabilities, 2 * n_quantiles)
        for scores in scores_by_class
    ]
    group_cols = [*by, "n_positive", "n_negative"]
    quantiles_df = (
        df.filter(isnotnull(score_col))
        .groupBy(*by)
        .agg(
            count_if(is_positive).alias("n_positive"),
            count_if(~is_positive).alias("n_negative"),
            array(*sketches).alias("sketches"),
        )
        .select(*group_cols, posexplode("sketches").alias("label", "scores"))
        .select(*group_cols, "label", explode("scores").alias("score"))
    )
    return (
        score_counts(quantiles_df, "label", "score", group_cols)
        .withColumn(
            "wins",
            _concordant_pairs(
                Window.partitionBy(*by).orderBy("threshold"), tie_share=0.5
            ),
        )
        .groupBy(*group_cols)
        .agg(
            try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias(
                "auc"
            )
        )
        .withColumnsRenamed({"n_positive": "positives", "n_negative": "negatives"})
    )


def classification_report(
    df: DataFrame,
    actual: Column,
    prediction: Column,
    classes: Sequence,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return counts, precision, recall, F1 and false positive rate for each group and class ``label``.

    ``classes`` may include labels that never occur in the ground truth, such as an abstention. Undefined ratios are 0.
    """
    class_counts = [
        struct(
            lit(label).alias("label"),
            count_if(actual == label).alias("support"),
            count_if(prediction == label).alias("called"),
            count_if((actual == label) & (prediction == label)).alias("hits"),
        )
        for label in classes
    ]
    support, n_predicted, true_pos = map(col, ("support", "called", "hits"))
    precision = ratio_or_zero(true_pos, n_predicted)
    recall = ratio_or_zero(true_pos, support)
    return (
        df.groupBy(*by)
        .agg(count("*").alias("n_rows"), array(*class_counts).alias("tallies"))
        .select(*by, "n_rows", inline("tallies"))
        .select(
            *by,
            *("label", support, n_predicted, true_pos),
            precision.alias("precision"),
            recall.alias("recall"),
            harmonic_mean(precision, recall).alias("f1"),
            ratio_or_zero(n_predicted - true_pos, col("n_rows") - support).alias(
                "false_rate"
            ),
        )
    )
