"""Column profiles, correlations and frequency tables."""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, NumericType, StructField

from quintet.functions.numbers import percent
from quintet.operators.joins import join_lookup
from quintet.operators.quantiles import QUARTILES, quantiles_from_frequencies
from quintet.workspace import materialize

# A HyperLogLog sketch with 2^14 registers has a standard error below 1%, and is exact for small counts.
HLL_PRECISION_BITS = 14


def approx_distinct(value: Column | str) -> Column:
    """Return an aggregate that estimates the distinct count of non-null values of any type, using a few kilobytes."""
    hashed = when(isnotnull(value), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, HLL_PRECISION_BITS))


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column: null and distinct counts, mode, moments and quartiles.

    The table is unpivoted, so the number of scans and shuffles does not grow with the number of columns.
    """
    unpivoted_df = df.select(inline(array(*map(_to_value_struct, df.schema))))
    value_cols = ["text", "number", "whole"]
    counts_df = materialize(
        unpivoted_df.filter(isnotnull("text") | isnotnull("number"))
        .groupBy("column_name", *value_cols)
        .agg(count("*").alias("n"))
    )
    mode = F.min(struct(-col("n"), *value_cols))
    frequency_stats_df = counts_df.groupBy("column_name").agg(
        count("*").alias("n_distinct"),
        F.max("n").alias("top_count"),
        mode["text"].alias("top_text"),
        mode["number"].alias("top_number"),
    )
    numeric_counts_df = counts_df.filter(isnotnull("number")).withColumnRenamed(
        "number", "value"
    )
    return (
        _summarize_columns(
            df,
            lambda value, numeric_value: {
                "mean": avg(numeric_value),
                "std_dev": stddev_samp(numeric_value),
            },
        )
        .join(frequency_stats_df, "column_name", "left")
        .join(
            quantiles_from_frequencies(numeric_counts_df, QUARTILES, ["column_name"]),
            "column_name",
            "left",
        )
        .withColumn("n_distinct", zeroifnull("n_distinct"))
        .select(
            *(
                "column_name",
                "kind",
                "n_rows",
                "n_missing",
                "n_distinct",
                "top_count",
                "top_text",
                "top_number",
            ),
            *("mean", "std_dev", "min_value", *QUARTILES, "max_value"),
        )
    )


def approx_profile_table(df: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Profile all columns in a single scan: exact counts, min and max, approximate distinct counts and quartiles."""

    def approx_aggregates(value: Column, numeric_value: Column) -> dict[str, Column]:
        quartiles = percentile_approx(
            numeric_value, list(QUARTILES.values()), round(1 / rank_error)
        )
        return {
            "n_distinct": approx_distinct(value),
            **{name: quartiles[i] for i, name in enumerate(QUARTILES)},
        }

    return _summarize_columns(df, approx_aggregates).drop("kind")


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where both are non-null; null if either is constant there."""

    def correlate_pair(a: str, b: str) -> Column:
        x = col(a).cast("double")
        y = col(b).cast("double")
        correlation = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
        return struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            regr_count(y, x).alias("n_rows"),
            correlation.alias("correlation"),
        )

    pairs = array(*(correlate_pair(a, b) for a, b in combinations(sorted(columns), 2)))
    return df.agg(pairs.alias("pairs")).select(inline("pairs"))


def _summarize_columns(
    df: DataFrame, extra_aggregates: Callable[[Column, Column], dict[str, Column]]
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot the result to one row per column."""

    def summarize(column: StructField) -> Column:
        value = _quoted_col(column)
        numeric_value = _as_double(column)
        return struct(
            lit(column.name).alias("column_name"),
            lit("number" if isinstance(column.dataType, NumericType) else "text").alias(
                "kind"
            ),
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_missing"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            *(
                aggregate.alias(name)
                for name, aggregate in extra_aggregates(value, numeric_value).items()
            ),
        )

    return df.agg(array(*map(summarize, df.schema)).alias("summaries")).select(
        inline("summaries")
    )


def _to_value_struct(column: StructField) -> Column:
    """Convert a column of any type to a common struct. ``whole`` preserves integers that exceed double precision."""
    is_numeric, is_integral = (
        isinstance(column.dataType, data_type)
        for data_type in (NumericType, IntegralType)
    )
    return struct(
        lit(column.name).alias("column_name"),
        (lit(None) if is_numeric else _quoted_col(column)).cast("string").alias("text"),
        _as_double(column).alias("number"),
        (_quoted_col(column) if is_integral else lit(None))
        .cast("bigint")
        .alias("whole"),
    )


def _quoted_col(column: StructField) -> Column:
    return col("`" + column.name.replace("`", "``") + "`")


def _as_double(column: StructField) -> Column:
    return (
        _quoted_col(column) if isinstance(column.dataType, NumericType) else lit(None)
    ).cast("double")


def value_counts(
    df: DataFrame, column: str, by: Sequence[str], count_col: str = "n"
) -> DataFrame:
    """Count each non-null value per group, with its ``percent`` of the group and an ``is_mode`` flag.

    Ties for the mode are broken by the smallest value.
    """
    counts_df = materialize(
        df.filter(isnotnull(column))
        .groupBy(*by, column)
        .agg(count("*").alias(count_col))
    )
    totals_df = counts_df.groupBy(*by).agg(
        F.sum(count_col).alias("_total"),
        F.min(struct(-col(count_col), column))[column].alias("_mode"),
    )
    return join_lookup(counts_df, totals_df, by).select(
        *counts_df.columns,
        percent(col(count_col), col("_total")).alias("percent"),
        (col(column) == col("_mode")).alias("is_mode"),
    )
