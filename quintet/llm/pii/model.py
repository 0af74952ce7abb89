"""Boosted-tree classifier for candidate PII spans, with calibrated probabilities and per-kind thresholds."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from quintet.llm.boosting import BoostedTrees, sigmoid
from quintet.llm.corpus import bounded_sample, materialize, utf8_bytes
from quintet.llm.pii.examples import generate_example
from quintet.llm.pii.features import span_features
from quintet.llm.pii.patterns import KINDS, Span, find_candidate_spans
from quintet.llm.tasks import Rows, map_rows

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
MAX_SAMPLE_DOCS = 300
N_EXAMPLES = 12_000
MAX_TRAINING_SPANS = 40_000
TRAINING_PARTITIONS = 6
FILLER_TEXT = "lorem ipsum dolor sit amet"
NEWTON_STEPS = 50


def generate_synthetic_texts(
    docs: DataFrame, max_docs: int = MAX_SAMPLE_DOCS, n_examples: int = N_EXAMPLES
) -> DataFrame:
    """Generate about ``n_examples`` labelled ``(text, spans)`` rows using words from at most ``max_docs`` documents."""

    def generate_rows(rows: Rows) -> Rows:
        for text, seed in rows:
            words = [
                word
                for word in text.decode(errors="replace").split()
                if word.isalpha() and len(word) < 20
            ]
            yield from (
                generate_example(words + FILLER_TEXT.split(), seed + i)
                for i in range(examples_per_doc)
            )

    sample_df = materialize(bounded_sample(docs, "text", max_docs))
    examples_per_doc = -(-n_examples // max(1, sample_df.count()))
    seeded_df = sample_df.select(utf8_bytes("text"), xxhash64("text")).repartition(
        TRAINING_PARTITIONS
    )
    return materialize(
        map_rows(seeded_df, generate_rows, f"text string, spans {SPANS_SCHEMA}")
    )


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: boosted trees, Platt scaling coefficients and a probability threshold for each PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        target_precision: float = 0.98,
        max_spans: int = MAX_TRAINING_SPANS,
    ) -> "SpanModel":
        """Fit on at most ``max_spans`` candidates, sampled by hash from ``(text, spans)`` rows.

        A candidate is positive if it exactly matches a labelled span. A quarter of the texts are held out from tree
        training and used to calibrate probabilities with Platt scaling and to pick, for each kind, the lowest threshold
        of at least 0.5 that achieves ``target_precision``. If none does, candidates of that kind are not redacted.
        """

        def build_training_rows(rows: Rows) -> Rows:
            for text, spans, seed in rows:
                true_spans = {Span(**span) for span in spans or []}
                yield from (
                    (seed, *span, span_features(text, span), span in true_spans)
                    for span in find_candidate_spans(text or "")
                )

        schema = "seed bigint, kind string, start int, end int, features array<float>, label boolean"
        candidates_df = map_rows(
            labelled_df.select("text", "spans", xxhash64("text")),
            build_training_rows,
            schema,
        )
        sample = (
            candidates_df.orderBy(xxhash64("seed", "kind", "start", "end"))
            .limit(max_spans)
            .toArrow()
        )
        features, labels, kinds = (
            np.array(sample[name].to_numpy().tolist())
            for name in ("features", "label", "kind")
        )
        holdout_mask = sample["seed"].to_numpy() % 4 == 0
        trees = BoostedTrees.fit(
            features[~holdout_mask],
            labels[~holdout_mask],
            n_trees=80,
            depth=6,
            sampled=0.7,
        )
        margins, labels, kinds = (
            trees.margins(features[holdout_mask]),
            labels[holdout_mask],
            kinds[holdout_mask].astype(str),
        )
        slope, intercept = fit_platt_scaling(margins, labels)
        probs = sigmoid(slope * margins + intercept)
        thresholds = {
            kind: min_threshold_for_precision(
                probs[kinds == kind], labels[kinds == kind], target_precision
            )
            for kind in KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each candidate is a true instance of its kind."""
        return sigmoid(self.slope * self.trees.margins(features) + self.intercept)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic regression of labels on margins, using Platt's smoothed targets."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def min_threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold in 0.50, 0.51, ..., 0.99 that achieves ``target_precision``, or infinity if none does."""
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probs >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= target_precision:
            return float(threshold)
    return np.inf
