"""Median and mode imputation. Unlike in Spark ML's ``Imputer``, medians are exact and can be computed per group."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct

from quintet.operators.joins import Lookup, join_lookup
from quintet.operators.quantiles import MEDIAN, quantiles


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's median as a dict for ``fillna``, omitting all-null columns."""
    unpivoted = df.select(*columns).unpivot([], list(columns), "column", "amount")
    return dict(quantiles(unpivoted, "amount", MEDIAN, by=["column"]).collect())


def column_mode(df: DataFrame, column: str) -> object:
    """Return the most frequent non-null value, or None if there is none. Ties go to the smallest value."""
    frequencies = df.filter(isnotnull(column)).groupBy(column).count()
    return frequencies.agg(F.min(struct(-col("count"), column))[column]).first()[0]


@dataclass(frozen=True)
class GroupMedians:
    """An imputer that fills a column's nulls with per-group medians."""

    column: str
    by: Sequence[str]
    medians: Lookup

    @classmethod
    def fit(cls, df: DataFrame, column: str, by: Sequence[str]) -> "GroupMedians":
        """Compute the median of each group with at least one non-null value."""
        return cls(column, by, Lookup.of(quantiles(df, column, {"_median": 0.5}, by)))

    def fill(self, df: DataFrame) -> DataFrame:
        """Replace the column's nulls with the group median, where available."""
        joined = join_lookup(df, self.medians, self.by, "left")
        return joined.withColumn(self.column, coalesce(self.column, "_median")).select(
            *df.columns
        )
