"""Calibrate a cutoff for each stratum that bounds the false rejection rate at a given confidence level.

Implements "Learn then Test" (Angelopoulos et al., 2021). For each cutoff in a fixed grid, an exact binomial test on the
labelled holdout tests the null hypothesis that the stratum's false rejection rate exceeds the tolerance. The
significance level is split across strata (Bonferroni correction). Within a stratum, fixed-sequence testing from lenient
to strict needs no further correction. The guarantee then holds for all certified cutoffs simultaneously, so it is safe
to select the one with the fewest holdout errors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    max_by,
    sequence,
    struct,
    to_json,
)

from quintet.llm.corpus import temp_column_name, materialize
from quintet.llm.quality.binomial import lower_tail_p_value
from quintet.llm.quality.signals import DEFAULT_THRESHOLDS, worst_rule
from quintet.operators.joins import join_lookup

STEPS_PER_DOUBLING = 8
GRID_STEPS = 32


@dataclass(frozen=True)
class Calibration:
    """Calibrated ``cutoffs`` and their holdout statistics, with one row per stratum that has a certified cutoff.

    Each cutoff is a multiplier on the rule thresholds in ``limits``.
    """

    cutoffs: DataFrame
    stratum: str
    limits: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        counts_df: DataFrame,
        labels_df: DataFrame,
        stratum: str = "lang",
        most_false_rejection: float = 0.05,
        confidence: float = 0.95,
        limits: Mapping[str, float] = DEFAULT_THRESHOLDS,
    ) -> "Calibration":
        """Calibrate on all labelled documents from ``with_quality_counts`` that pass the base rules.

        With probability ``confidence``, no stratum rejects more than ``most_false_rejection`` of such good documents.
        ``labels_df`` holds ``(doc_id, quality)``, where 1 means good. Null labels are ignored, conflicting labels
        resolve to good, and a duplicate ``doc_id`` counts once, at its highest severity. Null is a valid stratum. Ties
        on error count go to the cutoff closest to the nominal limits, then to the more lenient one.
        """
        histograms_df = materialize(
            _label_histograms(counts_df, labels_df, stratum, limits)
        )
        significance = (1 - confidence) / max(1, histograms_df.count())
        sequence_window = Window.partitionBy("stratum").orderBy(desc("step"))
        certified_df = (
            _candidate_cutoffs(histograms_df)
            .withColumn(
                "p_value",
                lower_tail_p_value(
                    col("good_rejected"), col("n_good"), most_false_rejection
                ),
            )
            .withColumn(
                "unbroken", F.max("p_value").over(sequence_window) <= significance
            )
            .filter("unbroken")
        )
        ranking_key = struct(
            col("bad_rejected") - col("good_rejected"), -F.abs("step"), "step"
        )
        holdout_stats = struct(
            "step", "n_good", "good_rejected", "n_bad", "bad_rejected", "p_value"
        )
        best_df = (
            certified_df.groupBy("stratum")
            .agg(max_by(holdout_stats, ranking_key).alias("best"))
            .select("stratum", "best.*")
        )
        return cls(
            best_df.withColumn("cutoff", F.pow(2.0, col("step") / STEPS_PER_DOUBLING)),
            stratum,
            limits,
        )

    def judge(self, counts_df: DataFrame) -> DataFrame:
        """Add the ``kept`` flag, the ``worst_rule``, its ``severity`` and the stratum's ``cutoff``.

        A document is kept if it passes the base rules and its severity is at most the cutoff. If a stratum has too few
        labels to certify a cutoff, its cutoff is null and only the base rules apply. Duplicate rows are preserved, and
        empty input gives empty output. Other columns pass through unchanged, unless an output column of the same name
        overwrites them.
        """
        join_key = temp_column_name()
        cutoff_col = temp_column_name()
        cutoffs_df = self.cutoffs.select(
            _null_safe_key("stratum").alias(join_key),
            struct("step", "cutoff").alias(cutoff_col),
        )
        joined_df = join_lookup(
            counts_df.withColumn(join_key, _null_safe_key(self.stratum)),
            cutoffs_df,
            join_key,
            "left",
        )
        worst = worst_rule(self.limits)
        is_rejected = coalesce(
            _grid_step(worst["severity"]) > col(cutoff_col)["step"], lit(False)
        )
        output_columns = {
            "kept": ~col("base_failed") & ~is_rejected,
            "worst_rule": worst["rule"],
            "severity": worst["severity"],
            "cutoff": col(cutoff_col)["cutoff"],
        }
        return joined_df.withColumns(output_columns).drop(join_key, cutoff_col)


def _label_histograms(
    counts_df: DataFrame,
    labels_df: DataFrame,
    stratum: str,
    limits: Mapping[str, float],
) -> DataFrame:
    """Count good and bad documents per grid step in each stratum. The arrays stay small regardless of stratum size."""
    doc_labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.max(col("quality") == 1).alias("good"))
        .dropna()
    )
    step = _grid_step(worst_rule(limits)["severity"])
    passed_df = counts_df.filter(~col("base_failed")).select(
        "doc_id", col(stratum).alias("stratum"), step.alias("step")
    )
    return (
        passed_df.join(doc_labels_df, "doc_id")
        .groupBy("doc_id", "stratum", "good")
        .agg(F.max("step").alias("step"))
        .groupBy("stratum", "step")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
        .groupBy("stratum")
        .agg(collect_list(struct("step", "good", "bad")).alias("tally"))
    )


def _candidate_cutoffs(histograms_df: DataFrame) -> DataFrame:
    def sum_counts(histogram: Column | str, label: str) -> Column:
        return aggregate(
            histogram, lit(0).cast("bigint"), lambda acc, entry: acc + entry[label]
        )

    rejected_bins = F.filter("tally", lambda entry: entry["step"] > col("step"))
    return histograms_df.withColumn(
        "step", explode(sequence(lit(-GRID_STEPS), lit(GRID_STEPS)))
    ).select(
        "stratum",
        "step",
        sum_counts("tally", "good").alias("n_good"),
        sum_counts("tally", "bad").alias("n_bad"),
        sum_counts(rejected_bins, "good").alias("good_rejected"),
        sum_counts(rejected_bins, "bad").alias("bad_rejected"),
    )


def _grid_step(severity: Column) -> Column:
    """Return the strictest grid step that accepts this severity, or ``GRID_STEPS + 1`` if none does."""
    step = ceil(log2(severity) * STEPS_PER_DOUBLING)
    return least(greatest(step, lit(-GRID_STEPS)), lit(GRID_STEPS + 1))


def _null_safe_key(column: str) -> Column:
    return to_json(array(column))
