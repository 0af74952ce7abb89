"""Multinomial naive Bayes text classifier with Laplace (add-one) smoothing.

The model is fully determined by counts. They are stored for all tokens, including those outside the vocabulary, so an
incremental update gives exactly the same result as retraining from scratch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, explode, log

from quintet.functions.numbers import logistic
from quintet.functions.text import ASCII_WORD_PATTERN, tokens
from quintet.operators.terms import VOCABULARY_SIZE, select_top_terms
from quintet.sources.models import ModelStore
from quintet.sources.tables import create_inline_table
from quintet.workspace import materialize

SETTINGS_SCHEMA = "token_pattern string, vocabulary_size int, negative_texts bigint, positive_texts bigint"


def log_likelihood(
    feature_count: Column, class_total: Column | float, n_features: Column | int
) -> Column:
    """Return the smoothed log probability of a feature given its class."""
    return log((feature_count + 1) / (class_total + n_features))


def prior_log_odds(negative_texts: int, positive_texts: int) -> float:
    """Return the smoothed prior log-odds of the positive class."""
    return math.log((positive_texts + 1) / (negative_texts + 1))


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model with its token pattern, per-class ``counts`` of all tokens, and vocabulary ``weights``."""

    token_pattern: str
    vocabulary_size: int
    negative_texts: int
    positive_texts: int
    counts: DataFrame
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        texts_df: DataFrame,
        token_pattern: str = ASCII_WORD_PATTERN,
        vocabulary_size: int = VOCABULARY_SIZE,
    ) -> "NaiveBayes":
        """Train on rows with a ``text`` and a ``label`` of 0 or 1."""
        counts_df = _token_counts(texts_df, token_pattern)
        return cls._from_counts(
            token_pattern, vocabulary_size, *count_classes(texts_df), counts_df
        )

    def updated(self, texts_df: DataFrame) -> "NaiveBayes":
        """Return a model incrementally updated with ``texts_df``, without rereading earlier training data."""
        n_negative, n_positive = count_classes(texts_df)
        combined_df = self.counts.unionByName(
            _token_counts(texts_df, self.token_pattern)
        )
        counts_df = combined_df.groupBy("term").agg(
            F.sum("negative").alias("negative"), F.sum("positive").alias("positive")
        )
        class_counts = (
            self.negative_texts + n_negative,
            self.positive_texts + n_positive,
        )
        return self._from_counts(
            self.token_pattern, self.vocabulary_size, *class_counts, counts_df
        )

    @classmethod
    def _from_counts(
        cls,
        pattern: str,
        vocabulary_size: int,
        n_negative: int,
        n_positive: int,
        counts_df: DataFrame,
    ) -> "NaiveBayes":
        counts_df = materialize(counts_df)
        vocabulary_df = select_top_terms(
            counts_df, col("negative") + col("positive"), vocabulary_size
        )
        n_terms, *totals = vocabulary_df.agg(
            count("*"), F.sum("negative"), F.sum("positive")
        ).first()
        log_likelihoods = [
            log_likelihood(col(class_name), total or 0, n_terms).alias(
                f"log_{class_name}"
            )
            for class_name, total in zip(("negative", "positive"), totals)
        ]
        return cls(
            pattern,
            vocabulary_size,
            n_negative,
            n_positive,
            counts_df,
            vocabulary_df.select("term", *log_likelihoods),
        )

    @property
    def prior_positive(self) -> float:
        """The smoothed positive-class prior, which is the probability assigned to a text with no known tokens."""
        return (self.positive_texts + 1) / (
            self.negative_texts + self.positive_texts + 2
        )

    def probability(self, text: Column | str) -> Column:
        """Return the posterior probability of the positive class. Supports batch and streaming DataFrames."""
        prior = prior_log_odds(self.negative_texts, self.positive_texts)
        return logistic(
            prior + sum_term_log_odds(tokens(text, self.token_pattern), self._log_odds)
        )

    @cached_property
    def _log_odds(self) -> Broadcast:
        return broadcast_weights(
            self.weights.select("term", col("log_positive") - col("log_negative"))
        )

    def save(self, model_dir: str) -> None:
        """Save the model to ``model_dir``, replacing any existing model."""
        spark = self.counts.sparkSession
        settings = (
            self.token_pattern,
            self.vocabulary_size,
            self.negative_texts,
            self.positive_texts,
        )
        settings = create_inline_table(spark, [settings], SETTINGS_SCHEMA)
        ModelStore(spark, model_dir).save(
            settings, counts=self.counts, weights=self.weights
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "NaiveBayes":
        """Load the latest fully saved model from ``model_dir``."""
        settings, counts_df, weights_df = ModelStore(spark, model_dir).load(
            "counts", "weights"
        )
        return cls(**settings.asDict(), counts=counts_df, weights=weights_df)


def broadcast_weights(weights_df: DataFrame) -> Broadcast:
    """Broadcast (term, weight) rows as a dictionary that each Python worker loads once and reuses across tasks."""
    return weights_df.sparkSession.sparkContext.broadcast(
        dict(zip(*weights_df.toArrow().to_pydict().values()))
    )


def sum_term_log_odds(
    terms: Column, log_odds: Broadcast, default_weight: float = 0.0
) -> Column:
    """Sum the ``broadcast_weights`` of an array of terms, using ``default_weight`` for out-of-vocabulary terms.

    Joining with the weights would require regrouping each text's terms, which needs a shuffle and, in streaming, state.
    """

    @arrow_udf("double")
    def sum_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight_by_term = log_odds.value
        for batch in batches:
            encoded = batch.flatten().dictionary_encode()
            weights = np.array(
                [
                    weight_by_term.get(term, default_weight)
                    for term in encoded.dictionary.to_numpy(False)
                ]
            )
            row_indices = pc.list_parent_indices(batch).to_numpy()
            yield pa.array(
                np.bincount(
                    row_indices, weights[encoded.indices.to_numpy()], len(batch)
                ),
                pa.float64(),
            )

    return sum_weights(terms)


def count_classes(texts_df: DataFrame) -> tuple[int, int]:
    """Return the row counts for ``label`` 0 and 1."""
    return tuple(
        texts_df.agg(count_if(col("label") == 0), count_if(col("label") == 1)).first()
    )


def _token_counts(texts_df: DataFrame, pattern: str) -> DataFrame:
    return (
        texts_df.select("label", explode(tokens("text", pattern)).alias("term"))
        .groupBy("term")
        .agg(
            count_if(col("label") == 0).alias("negative"),
            count_if(col("label") == 1).alias("positive"),
        )
    )
