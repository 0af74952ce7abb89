"""Language identification for documents, in a single pass with no shuffle."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, size

from quintet.llm.corpus import utf8_bytes
from quintet.llm.language.mixture import infer_mixtures
from quintet.llm.language.ngrams import SLICE_BYTES, NgramModel
from quintet.llm.tasks import Columns, annotate

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


def identify_languages(
    docs: DataFrame, model: NgramModel, penalty: float = 4.0, min_score: float = 0.5
) -> DataFrame:
    """Add language prediction columns, computed from the ``text`` column only.

    ``mixture`` lists the selected languages by descending share, with ``und`` for text that matches no trained language.
    ``lang_pred`` is the trained language with the largest share, with ties broken by name. ``score`` is that share
    discounted for ambiguous segments, and ``accepted`` indicates whether it is at least ``min_score``.

    Texts that are null or contain no letters get ``und``, score 0 and an empty mixture, and are not accepted. The same
    applies to all texts if the model has no languages. Duplicate rows are preserved, and empty input returns an empty
    DataFrame. Texts are never truncated. Other columns pass through, unless overwritten by an output column of the
    same name.
    """
    labels = [*model.languages, UNDETERMINED]

    def predict_batch(encoded_texts: list[bytes]) -> Columns:
        texts = [text.decode(errors="replace") for text in encoded_texts]
        scores, n_segments = model.segment_scores(texts)
        proportions, confidences = infer_mixtures(scores, n_segments, penalty)
        scores_by_text = np.split(scores[:-1], np.cumsum(n_segments)[:-1], axis=1)
        return list(
            zip(
                *map(
                    build_prediction,
                    texts,
                    proportions.T,
                    confidences.T,
                    scores_by_text,
                )
            )
        )

    def build_prediction(
        text: str, shares: np.ndarray, confidences: np.ndarray, scores: np.ndarray
    ) -> tuple:
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, []
        best = (shares[:-1] if shares[:-1].any() else scores.sum(axis=1)).argmax()
        ranked = np.argsort(-shares, kind="stable")[: np.count_nonzero(shares)]
        return (
            labels[best],
            confidences[best],
            [(labels[row], shares[row]) for row in ranked],
        )

    predictions = annotate(
        docs, [utf8_bytes("text")], predict_batch, PREDICTION_SCHEMA, 2 * SLICE_BYTES
    )
    return predictions.withColumn(
        "accepted", (size("mixture") > 0) & (col("score") >= min_score)
    )


def is_held_out() -> Column:
    """Return a predicate for a deterministic 25% evaluation split by ``doc_id``. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
