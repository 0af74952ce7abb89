"""Bar chart data for the reports, with columns ``chart``, ``bar_no`` (1-based), ``series``, ``label`` and ``value``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    call_function,
    col,
    format_string,
    lit,
    nullifzero,
    when,
)

from quintet.plans.films.genres import top_genres_by_rating_count
from quintet.plans.notebooks.corpus import SIZE_BIN_EDGES, size_histograms
from quintet.plans.passengers.exploration import (
    AGE_BIN_EDGES,
    SEXES,
    survival_rates_by_age,
)


def survival_bars(passengers: DataFrame) -> DataFrame:
    """Return the survival rate per age bin and sex as a whole percentage.

    Integer division avoids the floating-point error that would truncate 29 out of 100 to 28.
    """
    bin_no = _position_in(AGE_BIN_EDGES, "age_low")
    sex_no = _position_in(SEXES, "sex")
    label = _range_label(
        col("age_low") + 1,
        col("age_high"),
        is_last=col("age_high") == AGE_BIN_EDGES[-1],
    )
    percentage = call_function(
        "div", 100 * col("survivors"), nullifzero("n_passengers")
    )
    bar_no = (bin_no - 1) * len(SEXES) + sex_no
    return _select_bar_columns(
        survival_rates_by_age(passengers),
        "survival_by_age",
        bar_no,
        label,
        percentage,
        series=col("sex"),
    )


def size_bars(sizes: DataFrame) -> DataFrame:
    """Return one chart per ``corpus_sizes`` measure, with the number of values in each bin."""
    bins = size_histograms(sizes)

    def build_chart(measure: str, edges: Sequence[int]) -> DataFrame:
        label = _range_label(
            col("low"), col("high") - 1, is_last=col("high") == edges[-1]
        )
        measure_bins = bins.filter(col("measure") == measure)
        return _select_bar_columns(
            measure_bins, measure, _position_in(edges, "low"), label, col("n_values")
        )

    return reduce(
        DataFrame.union,
        (build_chart(measure, edges) for measure, edges in SIZE_BIN_EDGES.items()),
    )


def genre_bars(movies: DataFrame | str, ratings: DataFrame | str) -> DataFrame:
    """Return the rating counts, in millions, of the ten most rated genres."""
    millions = col("rating_num") / 1_000_000
    return _select_bar_columns(
        top_genres_by_rating_count(movies, ratings),
        "ratings_by_genre",
        col("place"),
        col("genre"),
        millions,
    )


def _select_bar_columns(
    df: DataFrame,
    chart: str,
    bar_no: Column,
    label: Column,
    value: Column,
    series: Column | None = None,
) -> DataFrame:
    return df.select(
        lit(chart).alias("chart"),
        bar_no.cast("int").alias("bar_no"),
        lit(series).cast("string").alias("series"),
        label.alias("label"),
        value.cast("double").alias("value"),
    )


def _position_in(values: Sequence, column: str) -> Column:
    return array_position(lit(list(values)), col(column))


def _range_label(low: Column, high: Column, is_last: Column) -> Column:
    return when(is_last, format_string("over %d", low - 1)).otherwise(
        format_string("%d to %d", low, high)
    )
