"""Survival queries over the ``passengers`` and ``csv_files`` tables."""

from pyspark.sql import DataFrame, SparkSession

from quintet.operators.distributions import (
    box_plot_stats,
    density_histogram,
    kernel_density,
)
from quintet.operators.profiling import correlations, profile_table
from quintet.plans.deliveries.loads import filter_by_folder
from quintet.plans.passengers import models
from quintet.plans.passengers.exploration import (
    count_titles_and_ports,
    fare_series,
    format_survival_rates_by_age,
    survival_rates_by_age,
    survival_rates_by_class,
)
from quintet.plans.passengers.features import (
    ScaledSplit,
    encode_tickets,
    prepare_passengers,
    rank_features,
    build_sparse_matrix,
    split_and_scale,
)
from quintet.plans.passengers.serving import SurvivalModel, score_delivered_files
from quintet.plans.passengers.tuning import (
    RidgeTuner,
    explain_model,
    predict_survival,
    tune_penalty,
)
from quintet.sources.tables import load
from quintet.workspace import resolve_output_folder, ensure_parallelism


def _load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "passengers")


def _load_scaled_split(spark: SparkSession, data_dir: str) -> ScaledSplit:
    return split_and_scale(_load_passengers(spark, data_dir))


def passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: null and distinct counts, mode, moments and quartiles."""
    return profile_table(_load_passengers(spark, data_dir))


def passenger_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the survival label and the numeric columns."""
    return correlations(
        _load_passengers(spark, data_dir),
        ["survived", "pclass", "age", "sibsp", "parch", "fare"],
    )


def passenger_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger counts and percentages by title and by port of embarkation."""
    return count_titles_and_ports(_load_passengers(spark, data_dir))


def survival_by_age_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survivor counts and survival rates by sex and age band."""
    return survival_rates_by_age(_load_passengers(spark, data_dir))


def survival_age_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survivor counts by sex and age band, with axis and bar labels for a chart."""
    return format_survival_rates_by_age(_load_passengers(spark, data_dir))


def survival_by_class_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survivor counts and survival rates by passenger class and sex."""
    return survival_rates_by_class(_load_passengers(spark, data_dir))


def fare_spread_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare box plot statistics by passenger class: moments, quartiles, whiskers and outliers."""
    fare_stats = box_plot_stats(_load_passengers(spark, data_dir), "fare", ["pclass"])
    return fare_stats.withColumnsRenamed(
        {"size": "n_fares", "lowest": "min_fare", "highest": "max_fare"}
    )


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of raw and log-transformed fares, deriving the bin count from the data."""
    return density_histogram(
        fare_series(_load_passengers(spark, data_dir)), "fare", ["series"]
    )


def fare_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of raw and log-transformed fares."""
    return kernel_density(
        fare_series(_load_passengers(spark, data_dir)), "fare", ["series"]
    )


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single feature table for training and test passengers, with missing values imputed."""
    return prepare_passengers(_load_passengers(spark, data_dir))


def ticket_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each ticket as its holders' out-of-fold survival rate, excluding the passenger's own label."""
    return encode_tickets(_load_passengers(spark, data_dir))


def passenger_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preprocessed passengers as a sparse numeric feature matrix."""
    return build_sparse_matrix(_load_passengers(spark, data_dir))


def passenger_scaled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input: labelled passengers split 70/30 and min-max scaled using the training set's ranges."""
    return _load_scaled_split(spark, data_dir).cells()


def chi2_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by chi-square score against survival; the top k have a ``place`` of 1 to k."""
    return rank_features(_load_passengers(spark, data_dir))


def survival_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with ordinary least squares and ridge regression."""
    return models.score_least_squares(
        _load_scaled_split(spark, data_dir), {"linear_score": 0.0, "ridge_score": 1.0}
    )


def survival_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lasso models at three penalties to show which features have non-zero weights."""
    return models.lasso_path(_load_scaled_split(spark, data_dir))


def survival_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict survival probabilities for the holdout set with regularized logistic regression."""
    scores = models.score_logistic_regression(_load_scaled_split(spark, data_dir))
    return scores.withColumnRenamed("score", "probability")


def survival_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with a random forest."""
    return models.random_forest(_load_scaled_split(spark, data_dir))


def survival_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with gradient-boosted trees."""
    return models.boosted_trees(_load_scaled_split(spark, data_dir))


def survival_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with the signed margin of a linear support vector machine."""
    return models.score_linear_svm(_load_scaled_split(spark, data_dir))


def survival_model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank seven model types by holdout ROC AUC."""
    return models.compare_models(
        _load_scaled_split(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def feature_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate every feature count to choose how many top-ranked features to use."""
    return RidgeTuner(_load_passengers(spark, data_dir)).sweep()


def ridge_grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Grid-search twelve ridge penalties with five-fold cross-validation, then refit and save the best model."""
    return tune_penalty(
        _load_passengers(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def survival_coefficient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tuned model's significant features by absolute weight and report the sign of each."""
    return explain_model(_load_passengers(spark, data_dir))


def survival_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict survival for every unlabelled passenger with the tuned model and write the results as CSV."""
    return predict_survival(
        _load_passengers(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def survival_score_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save ``model`` with its preprocessing, then score newly delivered passenger files without refitting."""
    out_dir = resolve_output_folder(spark, out_dir)
    SurvivalModel.fit(_load_passengers(spark, data_dir)).save(f"{out_dir}/model")
    files = ensure_parallelism(
        filter_by_folder(load(spark, data_dir, "csv_files"), "passengers")
    )
    return score_delivered_files(files, f"{out_dir}/model", out_dir)
