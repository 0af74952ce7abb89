"""Train, update and apply the sentiment model."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    floor,
    inline,
    lit,
    struct,
    when,
)

from quintet.functions.numbers import band, binarize
from quintet.operators.joins import join_lookup
from quintet.operators.metrics import classification_report
from quintet.operators.naive_bayes import NaiveBayes
from quintet.operators.terms import VOCABULARY_SIZE
from quintet.plans.deliveries.loads import parse_posts
from quintet.plans.sentiment.posts import load_labelled_texts
from quintet.sources.messages import DEFAULT_BOUNDING_BOX, BoundingBox, parse_messages
from quintet.sources.models import ModelStore
from quintet.sources.store import VersionedTable

SENTIMENT_BANDS = ("negative", "neutral", "positive")


class Cutoffs(NamedTuple):
    """Probability thresholds: negative at or below ``low``, positive at or above ``high``, and neutral in between."""

    low: float = 0.05
    high: float = 0.95

    def band(self, codes: Sequence = SENTIMENT_BANDS) -> Column:
        """Map the ``probability`` column to a sentiment band."""
        return band(col("probability"), self.low, self.high, codes)

    def band_counts(self) -> list[Column]:
        """Return one count aggregate per band, aliased to the band name."""
        return [count_if(self.band() == name).alias(name) for name in SENTIMENT_BANDS]


DEFAULT_CUTOFFS = Cutoffs()
STRICT_CUTOFFS = Cutoffs(0.03, 0.97)


def train_model(
    posts: DataFrame | str, model_dir: str, vocabulary_size: int = VOCABULARY_SIZE
) -> NaiveBayes:
    """Train on a posts DataFrame or headerless CSV files, overwrite the saved model, then reload and return it."""
    texts = load_labelled_texts(posts)
    _save_model(
        NaiveBayes.fit(texts, vocabulary_size=vocabulary_size),
        model_dir,
        merged_files=None,
    )
    return NaiveBayes.load(texts.sparkSession, model_dir)


def update_model(model_dir: str, files: DataFrame) -> NaiveBayes:
    """Incrementally update the saved model with posts from incoming CSV files, then reload and return it.

    The update is idempotent: merged file paths are tracked and skipped, so it is safe to resubmit a file or rerun an
    interrupted update. Invalid lines are written to the model's ``quarantine`` table.
    """
    spark = files.sparkSession
    model = NaiveBayes.load(spark, model_dir)
    version = ModelStore(spark, model_dir).version()
    merged_files = _merged_files_table(model, model_dir).read(version)
    new_files = join_lookup(files, merged_files, "file_path", "left_anti")
    valid_posts, invalid_lines = parse_posts(new_files)
    VersionedTable(spark, f"{model_dir}/quarantine").append(invalid_lines, version + 1)
    updated_model = model.updated(valid_posts.withColumnRenamed("post_text", "text"))
    _save_model(
        updated_model, model_dir, merged_files.union(new_files.select("file_path"))
    )
    return NaiveBayes.load(spark, model_dir)


def _merged_files_table(model: NaiveBayes, model_dir: str) -> VersionedTable:
    return VersionedTable(
        model.counts.sparkSession, f"{model_dir}/merged_files", "file_path string"
    )


def _save_model(
    model: NaiveBayes, model_dir: str, merged_files: DataFrame | None
) -> None:
    """Write the merged file list under the model's next version, then commit that version by saving the model."""
    table = _merged_files_table(model, model_dir)
    next_version = ModelStore(table.spark, model_dir).version() + 1
    table.replace(table.empty() if merged_files is None else merged_files, next_version)
    model.save(model_dir)


def describe_model(model: NaiveBayes) -> DataFrame:
    """Return the vocabulary with each term's log-likelihoods and the positive class prior."""
    return model.weights.withColumn("prior_positive", lit(model.prior_positive))


def is_holdout() -> Column:
    """Match every tenth post ID for the holdout set. Splitting by ID keeps duplicates from leaking across splits."""
    return col("post_id") % 10 == 0


def score_holdout(posts: DataFrame) -> DataFrame:
    """Fit a model on the training split and return each holdout post's ``probability`` and ``predicted`` label."""
    texts = load_labelled_texts(posts)
    model = NaiveBayes.fit(texts.filter(~is_holdout()))
    scored = texts.filter(is_holdout()).select(
        "post_id", "label", model.probability("text").alias("probability")
    )
    return scored.withColumn("predicted", binarize(col("probability")))


def count_bands(
    scored: DataFrame, cutoffs: Cutoffs = STRICT_CUTOFFS, codes: Sequence = (-1, 0, 1)
) -> DataFrame:
    """Count ``posts`` and ``leaning_positive`` posts (probability above 0.5) per band, including empty bands."""
    predicted_band = cutoffs.band(codes)
    leans_positive = col("probability") > 0.5
    band_counts = [
        struct(
            lit(code).alias("band"),
            count_if(predicted_band == code).alias("posts"),
            count_if((predicted_band == code) & leans_positive).alias(
                "leaning_positive"
            ),
        )
        for code in codes
    ]
    return scored.agg(array(*band_counts).alias("tallies")).select(inline("tallies"))


def report_cutoffs(scored: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> DataFrame:
    """Report the precision/recall trade-off per band when low-confidence posts are classified as neutral."""
    actual_band = when(col("label") == 1, "positive").otherwise("negative")
    return classification_report(
        scored, actual_band, cutoffs.band(), SENTIMENT_BANDS
    ).withColumnRenamed("label", "band")


def aggregate_sentiment_by_grid_cell(
    raw_messages: DataFrame,
    model: NaiveBayes,
    bounding_box: BoundingBox = DEFAULT_BOUNDING_BOX,
    cells_per_degree: int = 100,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Compute band counts and mean probability of archived messages per grid cell within ``bounding_box``."""
    cell_x, cell_y = (
        floor(col(coord_col) * cells_per_degree).cast("int")
        for coord_col in ("lon", "lat")
    )
    return (
        parse_messages(raw_messages, bounding_box)
        .withColumn("probability", model.probability("text"))
        .groupBy(cell_x.alias("cell_x"), cell_y.alias("cell_y"))
        .agg(*cutoffs.band_counts(), avg("probability").alias("mean_probability"))
    )
