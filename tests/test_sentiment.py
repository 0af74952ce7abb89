"""Tests for sampling, featurization and the sentiment model lifecycle. Inline posts are synthetic."""

import math
import re
from collections import Counter

import pytest
from pyspark.ml.classification import NaiveBayes as SparkNaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quintet.functions.text import term_bucket
from quintet.operators.naive_bayes import NaiveBayes
from quintet.plans.sentiment import queries
from quintet.plans.sentiment.featurizers import (
    FeaturizedBayes,
    FeaturizerConfig,
    FeaturizerGrid,
)
from quintet.plans.sentiment.model import (
    describe_model,
    score_holdout,
    train_model,
    update_model,
)
from quintet.plans.sentiment.posts import load_labelled_texts, sample_posts, split_posts
from quintet.plans.sentiment.search import (
    deploy_featurizer,
    deploy_best_featurizer,
    evaluate_model,
    search_featurizers,
)
from quintet.plans.sentiment.serving import with_probability
from quintet.plans.sentiment.sql import MESSAGES_SQL
from quintet.sources.store import VersionedTable
from quintet.sources.tables import SCHEMAS, load
from quintet.streaming.queries import sentiment_winner_deploy
from tests.brute_force import area_under_curve
from tests.compare import assert_rows_equal, to_sorted_rows, run_sql
from tests.files import read_table, write_tree


def tokenize_text(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower(), re.ASCII)


@pytest.fixture
def posts_of(table):
    def build_posts(*posts: tuple[str, str]):
        return table(
            [
                (i, polarity, "", None, "", text)
                for i, (polarity, text) in enumerate(posts)
            ],
            SCHEMAS["labeled_posts"],
        )

    return build_posts


@pytest.fixture
def buckets_of(table):
    def hash_terms(terms: set[str], n_buckets: int) -> dict[str, int]:
        return dict(
            to_sorted_rows(
                table([(t,) for t in terms], "t string").select(
                    "t", term_bucket(col("t"), n_buckets)
                )
            )
        )

    return hash_terms


def test_sample_depends_on_seed_but_not_partitioning(spark, data_dir):
    posts_df = load(spark, data_dir, "labeled_posts")
    sample = to_sorted_rows(sample_posts(posts_df, 0.2))
    assert_rows_equal(sample_posts(posts_df.repartition(7), 0.2), sample)
    assert len(sample) == pytest.approx(0.2 * posts_df.count(), rel=0.15)
    overlap = set(sample) & set(to_sorted_rows(sample_posts(posts_df, 0.2, seed=1)))
    assert len(overlap) == pytest.approx(0.2 * len(sample), rel=0.3)
    assert queries.post_sample(spark, data_dir).count() == pytest.approx(
        0.01 * posts_df.count(), abs=25
    )


def test_train_test_split_is_complete_and_disjoint(spark, data_dir):
    posts_df = load(spark, data_dir, "labeled_posts")
    split_df = queries.post_train_test_split(spark, data_dir)
    assert_rows_equal(
        split_df.drop("side"),
        to_sorted_rows(posts_df.select("post_id", "polarity", "post_text")),
    )
    assignments = set(to_sorted_rows(split_df.select("post_id", "side")))
    assert len(assignments) == len(dict(assignments))
    assert sum(split == "test" for _, split in assignments) == pytest.approx(
        0.1 * len(assignments), rel=0.2
    )
    assert (
        set(
            to_sorted_rows(
                split_posts(posts_df.where("polarity = '4'").repartition(3)).select(
                    "post_id", "side"
                )
            )
        )
        <= assignments
    )


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_hashed_counts_match_token_counts_per_bucket(
    spark, request, tables, buckets_of
):
    input_dir = request.getfixturevalue(tables)
    posts = [
        (post[0], tokenize_text(post[-1]))
        for post in read_table(input_dir, "labeled_posts")
    ]
    bucket_by_token = buckets_of(
        {token for _, tokens in posts for token in tokens}, 262_144
    )
    assert len(set(bucket_by_token.values())) >= 0.95 * 262_144 * (
        1 - math.exp(-len(bucket_by_token) / 262_144)
    )
    bucket_counts = [
        (post_id, dict(sorted(Counter(map(bucket_by_token.get, tokens)).items())))
        for post_id, tokens in posts
    ]
    expected = [
        (post_id, sum(counts.values()), list(counts), list(counts.values()))
        for post_id, counts in bucket_counts
    ]
    assert_rows_equal(queries.post_hashed_counts(spark, input_dir), expected)


def polarity_to_label(polarity: str | None) -> int:
    return int((polarity or "").strip(" ").lstrip("0") == "4")


def sigmoid(log_odds: float) -> float:
    return 1 / (1 + math.exp(min(-log_odds, 700)))


def expected_log_odds(
    texts: list,
    posts: list[tuple],
    stop_words: set,
    featurizer,
    n_features: int,
    buckets_of,
) -> list[float]:
    """Return the log-odds of ``texts`` from a reference Naive Bayes model fitted on ``posts`` with ``featurizer``."""
    documents = []
    for label, text in [
        *((polarity_to_label(post[1]), post[-1]) for post in posts),
        *((None, text) for text in texts),
    ]:
        terms = [
            token
            for token in tokenize_text(text)
            if not (featurizer.drop_stop and token in stop_words)
        ]
        terms = (
            [f"{a} {b}" for a, b in zip(terms, terms[1:])]
            if featurizer.bigrams
            else terms
        )
        documents.append((label is None, label, terms))
    if featurizer.hashed:
        bucket_by_term = buckets_of(
            {term for *_, terms in documents for term in terms}, n_features
        )
        documents = [
            (is_holdout, label, [bucket_by_term[term] for term in terms])
            for is_holdout, label, terms in documents
        ]

    train_docs = [
        (label, terms) for is_holdout, label, terms in documents if not is_holdout
    ]
    term_counts = [
        Counter(term for label, terms in train_docs if label == c for term in terms)
        for c in (0, 1)
    ]
    doc_freq = Counter(term for _, terms in train_docs for term in set(terms))
    terms_by_frequency = sorted(
        doc_freq, key=lambda term: (-term_counts[0][term] - term_counts[1][term], term)
    )
    weights = {
        term: (
            (doc_freq[term] >= 2)
            * math.log((len(train_docs) + 1) / (doc_freq[term] + 1))
            if featurizer.idf
            else 1
        )
        for term in (
            range(n_features) if featurizer.hashed else terms_by_frequency[:n_features]
        )
    }
    totals = [
        sum(n * weights.get(term, 0) for term, n in counts.items()) + len(weights)
        for counts in term_counts
    ]
    n_positive = sum(label for label, _ in train_docs)

    def log_odds(terms: list) -> float:
        known_terms = [term for term in terms if term in weights]
        likelihoods = [
            (
                weights[t],
                [(term_counts[c][t] * weights[t] + 1) / totals[c] for c in (0, 1)],
            )
            for t in known_terms
        ]
        prior = math.log((n_positive + 1) / (len(train_docs) - n_positive + 1))
        return prior + sum(
            weight * math.log(positive / negative)
            for weight, (negative, positive) in likelihoods
        )

    return [log_odds(terms) for is_holdout, _, terms in documents if is_holdout]


def expected_holdout_metrics(
    posts: list[tuple], stop_words: set, featurizer, n_features: int, buckets_of
) -> tuple[float, float]:
    """Return the expected holdout AUC and accuracy for ``featurizer``."""
    labels, texts = zip(
        *((polarity_to_label(post[1]), post[-1]) for post in posts if post[0] % 10 == 0)
    )
    train_posts = [post for post in posts if post[0] % 10]
    scores = [
        round(score, 9)
        for score in expected_log_odds(
            texts, train_posts, stop_words, featurizer, n_features, buckets_of
        )
    ]
    accuracy = sum((score > 0) == label for label, score in zip(labels, scores)) / len(
        labels
    )
    return area_under_curve(labels, list(map(sigmoid, scores))), accuracy


@pytest.mark.parametrize(("width", "n_variants"), [(262_144, 16), (300, 8)])
def test_featurizer_search_matches_independently_fitted_models(
    spark, data_dir, buckets_of, width, n_variants
):
    posts = read_table(data_dir, "labeled_posts")
    stop_words = {word for (word,) in read_table(data_dir, "stop_words")}
    if n_variants == 16:
        results_df = queries.sentiment_featurizer_search(spark, data_dir)
    else:
        results_df = search_featurizers(
            load(spark, data_dir, "labeled_posts"),
            stop_words,
            FeaturizerGrid([True]),
            width=width,
        )
    variants = results_df.orderBy("place").collect()
    assert [variant.place for variant in variants] == list(range(1, n_variants + 1))
    assert [variant.auc for variant in variants] == sorted(
        (variant.auc for variant in variants), reverse=True
    )
    for variant in variants:
        expected = expected_holdout_metrics(
            posts, stop_words, variant, width, buckets_of
        )
        assert (variant.auc, variant.accuracy) == pytest.approx(
            expected, abs=1e-9
        ), variant


def test_best_featurizer_is_refitted_on_all_posts_and_scores_every_message(
    spark, data_dir, buckets_of, tmp_path
):
    posts = read_table(data_dir, "labeled_posts")
    stop_words = {word for (word,) in read_table(data_dir, "stop_words")}
    top_variants = (
        queries.sentiment_featurizer_search(spark, data_dir).orderBy("place").take(5)
    )
    ids, texts = zip(
        *to_sorted_rows(
            run_sql(f"SELECT delivery_id, text FROM ({MESSAGES_SQL})", data_dir)
        )
    )
    probabilities = map(
        sigmoid,
        expected_log_odds(
            texts, posts, stop_words, top_variants[0], 262_144, buckets_of
        ),
    )
    expected = [
        (
            delivery_id,
            *top_variants[0][:4],
            p,
            "negative" if p <= 0.05 else "positive" if p >= 0.95 else "neutral",
        )
        for delivery_id, p in zip(ids, probabilities)
    ]
    assert_rows_equal(sentiment_winner_deploy(spark, data_dir, str(tmp_path)), expected)
    roc_curves = (
        VersionedTable(spark, f"{tmp_path}/roc_points")
        .read()
        .groupBy(*FeaturizerGrid._fields)
    )
    assert_rows_equal(
        roc_curves.agg(F.max("tpr"), F.max("fpr")),
        [(*variant[:4], 1.0, 1.0) for variant in top_variants],
    )


@pytest.mark.parametrize(
    "featurizer",
    [
        FeaturizerConfig(hashed=True),
        FeaturizerConfig(drop_stop=True, bigrams=True),
        FeaturizerConfig(*[True] * 4),
    ],
)
def test_featurizer_scores_match_before_and_after_reload(
    spark, table, data_dir, buckets_of, tmp_path, featurizer
):
    posts = read_table(data_dir, "labeled_posts")[::9]
    stop_words = {"the", "a", "i"}
    texts = ["", "the", "zzzq qqqz zzzq", *(post[-1] or "" for post in posts[:40])]
    log_odds = expected_log_odds(texts, posts, stop_words, featurizer, 4000, buckets_of)
    expected = list(zip(texts, map(sigmoid, log_odds)))
    model = FeaturizedBayes.fit(
        load_labelled_texts(table(posts, SCHEMAS["labeled_posts"])),
        featurizer,
        stop_words,
        4000,
    )
    model.save(str(tmp_path))
    texts_df = table([(text,) for text in texts], "text string")
    assert_rows_equal(model.transform(texts_df).drop("terms"), expected)
    assert_rows_equal(with_probability(texts_df, str(tmp_path)), expected)


def test_default_featurizer_is_selected_when_holdout_is_missing_a_class(
    posts_of, tmp_path
):
    assert (
        deploy_best_featurizer(
            posts_of(("4", "good"), ("0", "bad"), ("4", "fine")), ["the"], str(tmp_path)
        )
        == FeaturizerConfig()
    )


def test_serving_uses_latest_saved_model_regardless_of_type(posts_of, table, tmp_path):
    posts_df = posts_of(("4", "good"), ("0", "bad"))
    texts_df = table([("good",)], "text string")
    train_model(posts_df, str(tmp_path))
    deploy_featurizer(posts_df, [], FeaturizerConfig(bigrams=True), str(tmp_path))
    assert_rows_equal(with_probability(texts_df, str(tmp_path)), [("good", 1 / 2)])
    train_model(posts_df, str(tmp_path))
    assert_rows_equal(with_probability(texts_df, str(tmp_path)), [("good", 2 / 3)])


def test_model_matches_spark_ml_in_custom_evaluation(spark, data_dir):
    posts_df = load(spark, data_dir, "labeled_posts").fillna("", ["post_text"])
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\W"),
        CountVectorizer(inputCol="words", outputCol="features"),
    ]
    metrics = {
        "auc": BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0),
        "called_positive": F.sum("prediction"),
    }
    scores_pdf = score_holdout(posts_df).toPandas()
    expected = [
        ("auc", area_under_curve(scores_pdf.label, scores_pdf.probability)),
        ("called_positive", float(scores_pdf.predicted.sum())),
    ]
    assert_rows_equal(
        evaluate_model(posts_df, stages, SparkNaiveBayes(), metrics), expected, 1e-4
    )


def test_challenger_model_meets_metric_thresholds(spark, data_dir):
    metrics = dict(queries.custom_model_evaluation(spark, data_dir).collect())
    assert (
        metrics["auc"] > 0.7
        and metrics["accuracy"] > 0.65
        and metrics["brier_score"] < 0.25
    )


def test_reloaded_model_preserves_token_pattern_and_scores(spark, table, tmp_path):
    texts_df = table(
        [(1, "très bien"), (0, "très mal"), (0, None)], "label int, text string"
    )
    fitted = NaiveBayes.fit(texts_df, token_pattern=r"\S+", vocabulary_size=2)
    fitted.save(str(tmp_path))
    loaded = NaiveBayes.load(spark, str(tmp_path))
    assert_rows_equal(loaded.weights.select("term"), [("très",), ("bien",)])
    assert_rows_equal(
        texts_df.select(loaded.probability("text")),
        to_sorted_rows(texts_df.select(fitted.probability("text"))),
    )


def test_training_from_csv_overwrites_existing_model(posts_of, tmp_path):
    posts_dir = write_tree(
        tmp_path / "posts",
        {"a.csv": '"4","1","d","","me","so, ""nice"""\n0,2,d,,me,\n'},
    )
    train_model(posts_of(("4", "earlier")), f"{tmp_path}/model")
    model = train_model(posts_dir, f"{tmp_path}/model")
    assert_rows_equal(
        describe_model(model),
        [(term, math.log(0.5), math.log(0.5), 0.5) for term in ("so", "nice")],
    )


def test_incremental_updates_match_full_retrain_despite_replays_and_crash(
    spark, table, posts_of, tmp_path, monkeypatch
):
    initial_posts = [("4", "a a a b b c")]
    files_df = table(
        [("x.csv", "0,1,,,,c c\nbroken\n"), ("y.csv", "4,2,,,,c d\n4,2,,,,c d\n")],
        SCHEMAS["csv_files"],
    )
    model_dir = f"{tmp_path}/model"
    train_model(posts_of(*initial_posts), model_dir, vocabulary_size=2)
    after_first_update = to_sorted_rows(
        describe_model(update_model(model_dir, files_df.where("file_path = 'y.csv'")))
    )

    original_replace = VersionedTable.replace
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            VersionedTable,
            "replace",
            lambda t, *args: (
                1 / 0 if t.path.endswith("settings") else original_replace(t, *args)
            ),
        )
        update_model(model_dir, files_df)
    assert_rows_equal(
        describe_model(NaiveBayes.load(spark, model_dir)), after_first_update
    )

    all_posts_df = posts_of(*initial_posts, ("0", "c c"), ("4", "c d"), ("4", "c d"))
    retrained_model = train_model(all_posts_df, f"{tmp_path}/afresh", vocabulary_size=2)
    assert_rows_equal(
        describe_model(update_model(model_dir, files_df)),
        to_sorted_rows(describe_model(retrained_model)),
    )
    assert_rows_equal(
        VersionedTable(spark, f"{model_dir}/quarantine")
        .read()
        .select("file_path", "line"),
        [("x.csv", "broken")],
    )
