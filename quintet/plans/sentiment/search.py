"""Featurizer grid search and custom model evaluation on the holdout set."""

from collections.abc import Collection, Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from quintet.functions.numbers import quantize_score, logistic
from quintet.operators.joins import join_lookup
from quintet.operators.metrics import binary_metrics, roc_points
from quintet.operators.naive_bayes import count_classes, prior_log_odds
from quintet.operators.ranking import top_k
from quintet.operators.terms import VOCABULARY_SIZE
from quintet.plans.sentiment.featurizers import (
    FULL_GRID,
    FEATURE_SPACE_KEY,
    FeaturizedBayes,
    FeaturizerConfig,
    FeaturizerGrid,
    fit_feature_spaces,
    expand_feature_spaces,
    unseen_log_odds,
)
from quintet.plans.sentiment.model import is_holdout
from quintet.plans.sentiment.posts import load_labelled_texts, sample_posts
from quintet.plans.sentiment.serving import save_pipeline
from quintet.sources.store import VersionedTable
from quintet.sources.tables import create_inline_table
from quintet.workspace import materialize


def search_featurizers(
    posts: DataFrame,
    stop_words: Collection[str],
    grid: FeaturizerGrid = FULL_GRID,
    sample_fraction: float | None = None,
    width: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Return the holdout ``auc``, ``accuracy`` and rank (``place``) of naive Bayes for each configuration in ``grid``.

    Metrics are null if the holdout set is empty. See ``score_featurizers`` for the other arguments.
    """
    return _rank_featurizers(
        score_featurizers(posts, stop_words, grid, sample_fraction, width), grid
    )


def _rank_featurizers(scored: DataFrame, grid: FeaturizerGrid) -> DataFrame:
    schema = ", ".join(f"{param} boolean" for param in FeaturizerGrid._fields)
    configs = create_inline_table(scored.sparkSession, set(product(*grid)), schema)
    metrics = configs.join(
        binary_metrics(scored, "label", "probability", FeaturizerGrid._fields),
        configs.columns,
        "left",
    )
    ranked = top_k(metrics, 2 ** len(grid), [desc("auc"), *FeaturizerGrid._fields])
    return ranked.select(*FeaturizerGrid._fields, "auc", "accuracy", "place")


def score_featurizers(
    posts: DataFrame,
    stop_words: Collection[str],
    grid: FeaturizerGrid = FULL_GRID,
    sample_fraction: float | None = None,
    width: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Return the ``label`` and ``probability`` of every holdout post for each configuration in ``grid``.

    Naive Bayes needs only counts, so all configurations are fitted in one aggregation and scored in one join, instead
    of several passes each. ``width`` is both the vocabulary size and the number of hash buckets.
    """
    texts = load_labelled_texts(
        posts if sample_fraction is None else sample_posts(posts, sample_fraction)
    )
    training = texts.filter(~is_holdout())
    holdout = materialize(
        texts.filter(is_holdout()).withColumn("row_id", monotonically_increasing_id())
    )
    class_counts = count_classes(training)
    weights, totals = fit_feature_spaces(
        expand_feature_spaces(training, stop_words, grid, width),
        sum(class_counts),
        width,
    )

    holdout_terms = expand_feature_spaces(holdout, stop_words, grid, width).select(
        "*", explode_outer("terms").alias("term")
    )
    weight_sums = (
        join_lookup(
            holdout_terms.drop("terms"), weights, [*FEATURE_SPACE_KEY, "term"], "left"
        )
        .groupBy("row_id", "label", *FEATURE_SPACE_KEY)
        .agg(
            zeroifnull(F.sum("plain")).alias("plain"),
            zeroifnull(F.sum("weighted")).alias("weighted"),
            (count("term") - count("plain")).alias("n_unseen"),
        )
    )
    unweighted_log_odds = col("plain") + col("n_unseen") * unseen_log_odds()
    log_odds = when(col("idf"), col("weighted")).otherwise(unweighted_log_odds)
    # Round so that posts with equal log-odds tie regardless of floating-point summation order.
    log_odds = quantize_score(prior_log_odds(*class_counts) + log_odds, 9)
    return (
        join_lookup(weight_sums, totals, FEATURE_SPACE_KEY, "left")
        .withColumn("idf", explode(lit(sorted(set(grid.idf)))))
        .withColumn("probability", logistic(log_odds))
        .select(*FeaturizerGrid._fields, "label", "probability")
    )


def deploy_best_featurizer(
    posts: DataFrame,
    stop_words: Collection[str],
    out_dir: str,
    grid: FeaturizerGrid = FULL_GRID,
    n_curves: int = 5,
) -> FeaturizerConfig:
    """Refit the best configuration on all posts and save it to ``model``.

    Falls back to the simplest configuration if no holdout AUC is available. The holdout ROC curves of the top
    ``n_curves`` configurations are written to ``roc_points``.
    """
    scored = materialize(score_featurizers(posts, stop_words, grid))
    ranked = sorted(
        _rank_featurizers(scored, grid).collect(), key=lambda row: row.place
    )
    top_configs = [
        FeaturizerConfig(*(row[param] for param in FeaturizerGrid._fields))
        for row in ranked[:n_curves]
    ]
    is_top_config = array(*FeaturizerGrid._fields).isin(
        [lit(list(config)) for config in top_configs]
    )
    roc_curves = roc_points(
        scored.filter(is_top_config), "label", "probability", FeaturizerGrid._fields
    )
    VersionedTable(posts.sparkSession, f"{out_dir}/roc_points").replace(roc_curves)
    deploy_featurizer(posts, stop_words, top_configs[0], f"{out_dir}/model")
    return top_configs[0]


def deploy_featurizer(
    posts: DataFrame,
    stop_words: Collection[str],
    config: FeaturizerConfig,
    model_dir: str,
) -> None:
    """Fit one configuration on all posts and overwrite the model in ``model_dir`` for use by the streaming jobs."""
    FeaturizedBayes.fit(load_labelled_texts(posts), config, stop_words).save(model_dir)


def evaluate_model(
    posts: DataFrame,
    feature_stages: Sequence[Estimator | Transformer],
    classifier: Estimator,
    metrics: Mapping[str, Column | Evaluator],
    model_dir: str | None = None,
) -> DataFrame:
    """Fit the given Spark ML stages on the training split and return each ``metric`` and its holdout ``value``.

    The stages receive the ``text`` and ``label`` columns. A metric is either an ML evaluator or an aggregate over the
    classifier's output columns; all aggregates are computed in one pass. If ``model_dir`` is set, the fitted pipeline
    is saved there for use by the streaming jobs.
    """
    texts = load_labelled_texts(posts)
    model = Pipeline(stages=[*feature_stages, classifier]).fit(
        texts.filter(~is_holdout())
    )
    if model_dir:
        save_pipeline(model, model_dir)
    scored = materialize(model.transform(texts.filter(is_holdout())))
    agg_exprs = [
        metric.cast("double").alias(name)
        for name, metric in metrics.items()
        if isinstance(metric, Column)
    ]
    agg_values = scored.agg(*agg_exprs).first().asDict() if agg_exprs else {}
    results = [
        (name, agg_values[name] if name in agg_values else metric.evaluate(scored))
        for name, metric in metrics.items()
    ]
    return create_inline_table(
        posts.sparkSession, results, "metric string, value double"
    )
