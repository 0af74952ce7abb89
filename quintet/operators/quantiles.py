"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task, and ``percentile_approx`` does not
interpolate. This module counts the values and uses a distributed running total to find those at the target ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, when

from quintet.operators.ranking import with_running_totals

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}


def value_frequencies(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` of each non-null ``value`` of a numeric column per group."""
    non_null_df = df.filter(isnotnull(column))
    return non_null_df.groupBy(*by, col(column).cast("double").alias("value")).agg(
        count("*").alias("n")
    )


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one column per named probability p, linearly interpolated at index p*(n-1) of the group's sorted values.

    Nulls are ignored, and groups with no values are omitted. Without ``by``, the result always has exactly one row.
    """
    return quantiles_from_frequencies(
        value_frequencies(df, column, by), probabilities, by
    )


def quantiles_from_frequencies(
    counts_df: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``quantiles`` from a frequency table with ``value`` and ``n`` columns."""
    end = col("n_running")
    start = end - col("n")

    def value_at(rank: Column) -> Column:
        return F.max(when((start <= rank) & (rank < end), col("value")))

    def interpolate(probability: float) -> Column:
        position = (col("n_total") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    ranked_df = with_running_totals(
        counts_df.select(*by, "value", "n"), ["n"], ["value"], by
    )
    return ranked_df.groupBy(*by).agg(
        *(
            interpolate(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
