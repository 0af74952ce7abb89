"""Text featurization and naive Bayes: fit many configurations at once for a grid search, or one for serving."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from quintet.functions.numbers import logistic
from quintet.functions.text import bigrams, term_bucket, tokens, remove_stop_words
from quintet.operators.joins import Lookup, join_lookup
from quintet.operators.naive_bayes import (
    broadcast_weights,
    count_classes,
    sum_term_log_odds,
    log_likelihood,
    prior_log_odds,
)
from quintet.operators.terms import (
    VOCABULARY_SIZE,
    inverse_document_frequency,
    select_top_terms,
)
from quintet.sources.models import ModelStore
from quintet.sources.tables import create_inline_table
from quintet.workspace import materialize

SETTINGS_SCHEMA = (
    "featurizer struct<drop_stop: boolean, bigrams: boolean, hashed: boolean, idf: boolean>, "
    "stop_words array<string>, width int, prior double, unseen double"
)
# The options that identify a feature space. The fourth option, idf, only reweights the features.
FEATURE_SPACE_KEY = ["drop_stop", "bigrams", "hashed"]


class FeaturizerGrid(NamedTuple):
    """Candidate values for each featurization step, in the order the steps are applied."""

    drop_stop: Sequence[bool] = (False, True)
    bigrams: Sequence[bool] = (False, True)
    hashed: Sequence[bool] = (False, True)
    idf: Sequence[bool] = (False, True)


FULL_GRID = FeaturizerGrid()


class FeaturizerConfig(NamedTuple):
    """A single combination of options from a ``FeaturizerGrid``."""

    drop_stop: bool = False
    bigrams: bool = False
    hashed: bool = False
    idf: bool = False


@dataclass(frozen=True)
class FeaturizedBayes:
    """A featurization pipeline and its naive Bayes classifier, packaged as one model.

    ``weights`` holds the per-occurrence log-odds of at most ``width`` features, multiplied by IDF when enabled.
    ``prior`` is the log-odds of a text with no features, and ``unseen`` is the log-odds of a feature not in ``weights``.
    """

    featurizer: FeaturizerConfig
    stop_words: list[str]
    width: int
    prior: float
    unseen: float
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        featurizer: FeaturizerConfig,
        stop_words: Collection[str],
        max_features: int = VOCABULARY_SIZE,
    ) -> "FeaturizedBayes":
        """Train on rows with a ``text`` and a ``label`` of 0 or 1."""
        class_counts = count_classes(texts)
        grid = FeaturizerGrid(*([enabled] for enabled in featurizer))
        weights, totals = fit_feature_spaces(
            expand_feature_spaces(texts, stop_words, grid, max_features),
            sum(class_counts),
            max_features,
        )
        unseen = (
            0.0
            if featurizer.idf or not totals.n_rows
            else totals.rows.select(unseen_log_odds()).first()[0]
        )
        log_odds = weights.select(
            "term", col("weighted" if featurizer.idf else "plain").alias("log_odds")
        )
        return cls(
            featurizer,
            sorted(stop_words),
            max_features,
            prior_log_odds(*class_counts),
            unseen,
            log_odds,
        )

    def transform(self, texts: DataFrame) -> DataFrame:
        """Add ``terms`` and the positive-class ``probability`` for each ``text`` in a batch or streaming DataFrame."""
        df = texts.withColumn("terms", tokens("text"))
        for option, terms_expr in _term_transforms(self.stop_words, self.width).items():
            if getattr(self.featurizer, option):
                df = df.withColumn("terms", terms_expr)
        log_odds = self.prior + sum_term_log_odds(
            col("terms"), broadcast_weights(self.weights), self.unseen
        )
        return df.withColumn("probability", logistic(log_odds))

    def save(self, model_dir: str) -> None:
        """Save the model to ``model_dir``, replacing any existing model."""
        spark = self.weights.sparkSession
        settings = (
            self.featurizer._asdict(),
            self.stop_words,
            self.width,
            self.prior,
            self.unseen,
        )
        ModelStore(spark, model_dir).save(
            create_inline_table(spark, [settings], SETTINGS_SCHEMA),
            weights=self.weights,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FeaturizedBayes":
        """Load the latest fully saved model from ``model_dir``."""
        (featurizer, *settings), weights = ModelStore(spark, model_dir).load("weights")
        return cls(FeaturizerConfig(*featurizer), *settings, weights)


def expand_feature_spaces(
    texts: DataFrame,
    stop_words: Collection[str],
    grid: FeaturizerGrid,
    max_features: int,
) -> DataFrame:
    """Return one row of ``terms`` per text and feature space. Later steps reuse the output of earlier steps."""
    df = texts.withColumn("terms", tokens("text")).drop("text", "post_id")
    for option, terms_expr in _term_transforms(stop_words, max_features).items():
        variants = [
            struct(
                lit(enabled).alias(option),
                (terms_expr if enabled else col("terms")).alias("terms"),
            )
            for enabled in sorted(set(getattr(grid, option)))
        ]
        df = df.select(
            *(column for column in df.columns if column != "terms"),
            inline(array(*variants)),
        )
    return df


def fit_feature_spaces(
    feature_spaces: DataFrame, n_texts: int, max_features: int
) -> tuple[DataFrame, Lookup]:
    """Return each feature's per-occurrence log-odds (``plain`` and IDF-``weighted``) and totals per feature space."""
    # Explode every occurrence for the class counts, then each distinct term once more for the document frequency.
    exploded_terms = feature_spaces.select(
        *FEATURE_SPACE_KEY,
        "label",
        array_size("terms").alias("n_terms"),
        posexplode(concat("terms", array_distinct("terms"))).alias("position", "term"),
    )
    is_occurrence = col("position") < col("n_terms")
    term_stats = exploded_terms.groupBy(*FEATURE_SPACE_KEY, "term").agg(
        count_if(is_occurrence & (col("label") == 0)).alias("negative"),
        count_if(is_occurrence & (col("label") == 1)).alias("positive"),
        inverse_document_frequency(count_if(~is_occurrence), n_texts).alias("rarity"),
    )
    neg_count, pos_count, idf = map(col, ("negative", "positive", "rarity"))
    features = select_top_terms(
        materialize(term_stats), neg_count + pos_count, max_features, FEATURE_SPACE_KEY
    )
    weight_factors = {"plain": lit(1.0), "weighted": idf}
    totals = Lookup.of(
        features.groupBy(*FEATURE_SPACE_KEY).agg(
            when(col("hashed"), max_features).otherwise(count("*")).alias("n_features"),
            *(
                F.sum(factor * col(class_name)).alias(f"{name}_{class_name}")
                for (name, factor), class_name in product(
                    weight_factors.items(), ("negative", "positive")
                )
            ),
        ),
        most_rows=2 ** len(FEATURE_SPACE_KEY),
    )
    weights = [
        (f * _log_odds(f * neg_count, f * pos_count, name)).alias(name)
        for name, f in weight_factors.items()
    ]
    return (
        join_lookup(features, totals, FEATURE_SPACE_KEY).select(
            *FEATURE_SPACE_KEY, "term", *weights
        ),
        totals,
    )


def unseen_log_odds() -> Column:
    """Return the unweighted log-odds of a term not seen in training, computed from its feature space's totals.

    Out-of-vocabulary terms are ignored, but an empty hash bucket is still a feature and gets a smoothed likelihood.
    """
    return zeroifnull(when(col("hashed"), _log_odds(lit(0), lit(0), "plain")))


def _term_transforms(stop_words: Collection[str], n_buckets: int) -> dict[str, Column]:
    return {
        "drop_stop": remove_stop_words("terms", stop_words),
        "bigrams": bigrams("terms"),
        "hashed": F.transform(
            "terms", lambda term: term_bucket(term, n_buckets).cast("string")
        ),
    }


def _log_odds(neg_count: Column, pos_count: Column, weighting: str) -> Column:
    pos_log_likelihood = log_likelihood(
        pos_count, col(f"{weighting}_positive"), col("n_features")
    )
    return pos_log_likelihood - log_likelihood(
        neg_count, col(f"{weighting}_negative"), col("n_features")
    )
