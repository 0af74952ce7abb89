"""Class balance, sampling, splitting and tokenization of labelled posts."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, transform, when

from quintet.functions.arrays import item_counts
from quintet.functions.numbers import percent
from quintet.functions.text import (
    bigrams,
    polarity_label,
    term_bucket,
    tokens,
    remove_stop_words,
)
from quintet.operators.sampling import in_sample, split_side
from quintet.operators.terms import VOCABULARY_SIZE
from quintet.plans.deliveries.loads import POST_SCHEMA
from quintet.sources.csv_files import read_csv
from quintet.workspace import materialize

POST_COLUMNS = ["post_id", "polarity", "post_text"]


def load_labelled_texts(source: DataFrame | str) -> DataFrame:
    """Load ``post_id``, a 0/1 ``label`` and ``text`` from a posts DataFrame or a path to headerless CSV files."""
    if not isinstance(source, DataFrame):
        source = read_csv(SparkSession.active(), source, POST_SCHEMA, header=False)
    return source.select(
        col("post_id").try_cast("bigint"),
        polarity_label("polarity").alias("label"),
        col("post_text").alias("text"),
    )


def count_labels(posts: DataFrame) -> DataFrame:
    """Count posts per raw polarity value, along with the label it maps to and that label's total."""
    polarity_counts = materialize(
        posts.groupBy("polarity").agg(
            polarity_label("polarity").alias("label"), count("*").alias("posts")
        )
    )
    n_posts, n_positive = (
        n or 0
        for n in polarity_counts.agg(
            F.sum("posts"), F.sum(col("posts") * col("label"))
        ).first()
    )
    label_total = when(col("label") == 1, n_positive).otherwise(n_posts - n_positive)
    percent_of_total = percent(col("posts"), lit(n_posts))
    return polarity_counts.withColumns(
        {"label_posts": label_total.cast("bigint"), "percent": percent_of_total}
    )


def sample_posts(posts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Return a reproducible random sample, independent of polarity and text."""
    return posts.filter(
        in_sample(["post_id", "posted", "author"], fraction, seed)
    ).select(*POST_COLUMNS)


def split_posts(
    posts: DataFrame, fractions: Mapping[str, float] | None = None, seed: int = 42
) -> DataFrame:
    """Assign each post a split in ``side``, by default 90% ``train`` and 10% ``test``. Duplicates share a split."""
    split_name = split_side(["post_id"], fractions or {"train": 0.9, "test": 0.1}, seed)
    return posts.select(*POST_COLUMNS, split_name.alias("side"))


def tokenize_posts(posts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Split each post into ``tokens``, remove stop words to get ``kept_tokens``, and build their ``bigrams``."""
    return (
        posts.select("post_id", tokens("post_text").alias("tokens"))
        .withColumn("kept_tokens", remove_stop_words("tokens", stop_words))
        .withColumn("bigrams", bigrams("kept_tokens"))
    )


def hash_terms(posts: DataFrame, n_buckets: int = VOCABULARY_SIZE) -> DataFrame:
    """Hash each post's terms into a fixed-size sparse vector of ``buckets`` and ``counts``. Requires no fitting."""
    return (
        posts.select("post_id", tokens("post_text").alias("tokens"))
        .withColumn(
            "tally",
            item_counts(
                transform("tokens", lambda token: term_bucket(token, n_buckets))
            ),
        )
        .select(
            "post_id",
            array_size("tokens").cast("bigint").alias("n_tokens"),
            col("tally.item").alias("buckets"),
            col("tally.n").alias("counts"),
        )
    )
