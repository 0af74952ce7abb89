"""Exploratory analysis of the passenger data: value counts, survival rates by cohort and the fare distribution."""

from collections.abc import Sequence
from itertools import pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    nullif,
    try_divide,
    when,
)

from quintet.functions.numbers import log_shift, percent_label, range_label
from quintet.functions.text import personal_title
from quintet.operators.imputation import column_medians
from quintet.operators.profiling import value_counts
from quintet.plans.passengers.features import FARE_LOG_OFFSET
from quintet.sources.tables import create_inline_table

# Cohort dimensions for the survival rate reports.
SEXES = ("female", "male")
TRAVEL_CLASSES = (1, 2, 3)
AGE_BIN_EDGES = (0, 10, 20, 30, 40, 50, 60, 120)


def count_titles_and_ports(passengers: DataFrame) -> DataFrame:
    """Count all passengers by title, and labelled passengers by port of embarkation."""
    attributes = passengers.select(
        personal_title("full_name").alias("title"),
        when(isnotnull("survived"), col("embarked")).alias("embarked"),
    )
    categories = attributes.unpivot([], attributes.columns, "attribute", "category")
    return value_counts(categories, "category", ["attribute"], "n_passengers")


def survival_rates_by_age(
    passengers: DataFrame, bin_edges: Sequence[int] = AGE_BIN_EDGES
) -> DataFrame:
    """Compute survival rates by sex and age bin. Bins are right-inclusive: ``(low, high]``."""
    bins = list(pairwise(bin_edges))
    age_low = coalesce(
        *(when((col("age") > low) & (col("age") <= high), low) for low, high in bins)
    )
    cohort_rows = [(sex, *age_bin) for sex, age_bin in product(SEXES, bins)]
    cohorts = create_inline_table(
        passengers.sparkSession, cohort_rows, "sex string, age_low int, age_high int"
    )
    return _survival_rates(
        passengers.withColumn("age_low", age_low), cohorts, ["sex", "age_low"]
    )


def format_survival_rates_by_age(
    passengers: DataFrame, bin_edges: Sequence[int] = AGE_BIN_EDGES
) -> DataFrame:
    """Format ``survival_rates_by_age`` with age range and percentage labels for charts. The last bin is open-ended."""
    age_label = range_label(
        col("age_low") + 1, nullif("age_high", lit(bin_edges[-1]))
    ).alias("ages")
    rate_label = percent_label(col("survivors"), col("n_passengers")).alias(
        "rate_label"
    )
    return survival_rates_by_age(passengers, bin_edges).select(
        "sex", "age_low", age_label, "survivors", rate_label
    )


def survival_rates_by_class(passengers: DataFrame) -> DataFrame:
    """Compute survival rates by travel class and sex."""
    cohorts = create_inline_table(
        passengers.sparkSession,
        product(TRAVEL_CLASSES, SEXES),
        "pclass int, sex string",
    )
    return _survival_rates(passengers, cohorts, cohorts.columns)


def _survival_rates(
    passengers: DataFrame, cohorts: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute the survival rate of labelled passengers, returning one row per cohort, including empty cohorts."""
    counts = passengers.groupBy(*keys).agg(
        count("survived").alias("n_passengers"),
        count_if(col("survived") == 1).alias("survivors"),
    )
    return (
        cohorts.join(counts, keys, "left")
        .fillna(0, ["n_passengers", "survivors"])
        .withColumn("rate", try_divide("survivors", "n_passengers"))
    )


def fare_series(passengers: DataFrame) -> DataFrame:
    """Return fares as two ``series``: ``raw`` and ``log`` (log-transformed and median-imputed, as the models use)."""
    fares = passengers.select(
        col("fare").alias("raw"), log_shift(col("fare"), FARE_LOG_OFFSET).alias("log")
    )
    return fares.fillna(column_medians(fares, ["log"])).unpivot(
        [], fares.columns, "series", "fare"
    )
