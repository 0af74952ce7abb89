"""Sentiment jobs over the ``labeled_posts``, ``stop_words``, ``stream_messages`` and ``csv_files`` tables."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from quintet.functions.numbers import quantize_score
from quintet.functions.text import tokens
from quintet.operators.metrics import roc_points
from quintet.operators.naive_bayes import NaiveBayes
from quintet.operators.terms import VOCABULARY_SIZE, collect_stop_words, tf_idf
from quintet.plans.deliveries.loads import filter_by_folder
from quintet.plans.sentiment.featurizers import FeaturizerGrid
from quintet.plans.sentiment.model import (
    count_bands,
    describe_model,
    aggregate_sentiment_by_grid_cell,
    report_cutoffs,
    score_holdout,
    train_model,
    update_model,
)
from quintet.plans.sentiment.posts import (
    count_labels,
    hash_terms,
    load_labelled_texts,
    tokenize_posts,
    sample_posts,
    split_posts,
)
from quintet.plans.sentiment.search import (
    evaluate_model,
    score_featurizers,
    search_featurizers,
)
from quintet.sources.tables import load
from quintet.workspace import resolve_output_folder, ensure_parallelism


def _load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labeled_posts")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of the posts, before and after mapping raw polarity values to 0/1 labels."""
    return count_labels(_load_posts(spark, data_dir))


def post_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% sample of the posts for quick experiments."""
    return sample_posts(_load_posts(spark, data_dir))


def post_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 90/10 train/test split of the posts."""
    return split_posts(_load_posts(spark, data_dir))


def post_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's tokens, tokens without stop words, and bigrams."""
    return tokenize_posts(
        ensure_parallelism(_load_posts(spark, data_dir)),
        collect_stop_words(load(spark, data_dir, "stop_words")),
    )


def post_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each post's terms."""
    return tf_idf(
        ensure_parallelism(_load_posts(spark, data_dir)), "post_id", tokens("post_text")
    )


def post_hashed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each post's terms in a fixed number of hash buckets."""
    return hash_terms(ensure_parallelism(_load_posts(spark, data_dir)))


def sentiment_model_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on all posts, save to ``model``, and return the reloaded model's vocabulary and weights."""
    return describe_model(
        train_model(
            _load_posts(spark, data_dir),
            f"{resolve_output_folder(spark, out_dir)}/model",
        )
    )


def sentiment_model_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a model, update it with incoming posts, and return its weights with new terms flagged."""
    model_dir = f"{resolve_output_folder(spark, out_dir)}/model"
    existing_terms = train_model(
        _load_posts(spark, data_dir), model_dir
    ).weights.select("term", lit(False).alias("is_new"))
    updated_model = update_model(
        model_dir, filter_by_folder(load(spark, data_dir, "csv_files"), "posts")
    )
    return (
        describe_model(updated_model)
        .join(existing_terms, "term", "left")
        .fillna({"is_new": True})
    )


def sentiment_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a 10% holdout set with a model fitted on the remaining 90% of the posts."""
    return score_holdout(_load_posts(spark, data_dir))


def sentiment_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's holdout ROC curve, which gives the error rates at each threshold."""
    scored = score_holdout(_load_posts(spark, data_dir)).withColumn(
        "probability", quantize_score("probability", 6)
    )
    return roc_points(scored, "label", "probability")


def sentiment_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holdout posts classified as negative (-1), neutral (0) and positive (1) under strict cutoffs."""
    return count_bands(score_holdout(_load_posts(spark, data_dir)))


def sentiment_cutoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and false positive rate per class, treating low-confidence posts as neutral."""
    return report_cutoffs(score_holdout(_load_posts(spark, data_dir)))


def sentiment_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of archived messages by grid cell within the default bounding box."""
    model = NaiveBayes.fit(load_labelled_texts(_load_posts(spark, data_dir)))
    return aggregate_sentiment_by_grid_cell(
        ensure_parallelism(load(spark, data_dir, "stream_messages")), model
    )


def sentiment_featurizer_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 16 featurizer configurations by the classifier's holdout AUC."""
    return search_featurizers(
        ensure_parallelism(_load_posts(spark, data_dir)),
        collect_stop_words(load(spark, data_dir, "stop_words")),
    )


def featurizer_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout ROC curves for all 16 featurizer configurations, with scores rounded to six decimals."""
    scored = score_featurizers(
        ensure_parallelism(_load_posts(spark, data_dir)),
        collect_stop_words(load(spark, data_dir, "stop_words")),
    )
    return roc_points(
        scored.withColumn("probability", quantize_score("probability", 6)),
        "label",
        "probability",
        FeaturizerGrid._fields,
    )


def custom_model_evaluation(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute holdout metrics for logistic regression on the TF-IDF of all terms, a challenger to naive Bayes."""
    feature_stages = [
        SQLTransformer(
            statement="SELECT *, coalesce(text, '') AS any_text FROM __THIS__"
        ),
        RegexTokenizer(inputCol="any_text", outputCol="tokens", pattern=r"\W"),
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=VOCABULARY_SIZE),
        IDF(inputCol="counts", outputCol="features"),
    ]
    label = col("label")
    prediction = col("prediction")
    metrics = {
        "auc": BinaryClassificationEvaluator(numBins=0),
        "accuracy": avg((label == prediction).cast("int")),
        "precision": avg(when(prediction == 1, label)),
        "recall": avg(when(label == 1, prediction)),
        "brier_score": avg(F.pow(vector_to_array(col("probability"))[1] - label, 2)),
    }
    classifier = LogisticRegression(regParam=0.02, standardization=False, maxIter=25)
    return evaluate_model(
        ensure_parallelism(_load_posts(spark, data_dir)),
        feature_stages,
        classifier,
        metrics,
        model_dir,
    )
