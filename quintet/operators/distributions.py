"""Statistics for box plots, histograms and kernel density estimates."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    cbrt,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quintet.functions.numbers import percent, percent_label
from quintet.operators.joins import Lookup, join_lookup
from quintet.operators.quantiles import (
    QUARTILES,
    value_frequencies,
    quantiles_from_frequencies,
)
from quintet.workspace import materialize

WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9
# Beyond this many bandwidths the normal density is exactly 0 in double precision.
KERNEL_CUTOFF_BANDWIDTHS = 39


def is_within_fences(value: Column, q1: Column, q3: Column) -> Column:
    """Return whether a value is within Tukey's fences (1.5 IQR beyond the quartiles), i.e. is not an outlier."""
    margin = WHISKER_IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
    return value.between(q1 - margin, q3 + margin)


def box_plot_stats(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute summary statistics, exact quartiles, whiskers and the outlier count per group, ignoring nulls."""
    frequencies = materialize(value_frequencies(df, column, by))
    is_inlier = is_within_fences(col("value"), col("q1"), col("q3"))
    box_stats = (
        join_lookup(
            frequencies, quantiles_from_frequencies(frequencies, QUARTILES, by), by
        )
        .groupBy(*by, *QUARTILES)
        .agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            F.sum(when(~is_inlier, col("n"))).alias("outliers"),
        )
    )
    return (
        _summary_stats(df, column, by)
        .join(box_stats, list(by), "left")
        .fillna({"outliers": 0})
        .select(
            *by,
            "size",
            "mean",
            "std_dev",
            "lowest",
            *QUARTILES,
            "highest",
            "whisker_low",
            "whisker_high",
            "outliers"
        )
    )


def histogram_from_edges(df: DataFrame, column: str, edges: Sequence[int]) -> DataFrame:
    """Return one row per bin, including empty bins, with its count and its percentage of all binned values.

    Bins are half-open, ``[low, high)``, except for the last, which also includes its ``high`` edge.
    """
    value = col(column)
    bins = [
        struct(
            lit(low).alias("low"),
            lit(high).alias("high"),
            count_if(
                (value >= low) & (value <= high if high == edges[-1] else value < high)
            ).alias("n_values"),
        )
        for low, high in pairwise(edges)
    ]
    n_values = col("n_values")
    n_binned = col("binned")
    return (
        df.agg(
            array(*bins).alias("bins"),
            count_if(value.between(edges[0], edges[-1])).alias("binned"),
        )
        .select(inline("bins"), n_binned)
        .withColumns(
            {
                "percent": percent(n_values, n_binned),
                "percent_label": percent_label(n_values, n_binned),
            }
        )
        .drop("binned")
    )


def density_histogram(
    df: DataFrame, column: str, by: Sequence[str], max_bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram with total area 1 for each group with at least two distinct values.

    Empty bins are included. The number of bins follows the Freedman-Diaconis rule, or the square root rule if the IQR
    is zero.
    """
    frequencies = materialize(value_frequencies(df, column, by))
    size = col("size")
    span = col("highest") - col("lowest")
    n_bins = col("n_bins")
    raw_bins = coalesce(
        try_divide(span, 2 * (col("q3") - col("q1")) / cbrt(size)), floor(sqrt(size))
    )
    bin_specs = Lookup.of(
        frequencies.groupBy(*by)
        .agg(
            F.sum("n").alias("size"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .filter(span > 0)
        .join(quantiles_from_frequencies(frequencies, QUARTILES, by), list(by))
        .select(
            *by,
            "size",
            "lowest",
            "highest",
            ceil(least(raw_bins, lit(max_bins))).cast("int").alias("n_bins")
        )
    )
    bin_index = least(
        floor((col("value") - col("lowest")) / span * n_bins).cast("int"), n_bins - 1
    )
    all_bins = bin_specs.rows.select(
        "*", explode(sequence(lit(0), n_bins - 1)).alias("bin_no")
    )
    width = span / n_bins
    n_values = zeroifnull(F.sum("n"))
    return (
        join_lookup(frequencies, bin_specs, by)
        .withColumn("bin_no", bin_index)
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*all_bins.columns)
        .agg(
            (col("lowest") + col("bin_no") * width).alias("low"),
            (col("lowest") + (col("bin_no") + 1) * width).alias("high"),
            n_values.alias("n_values"),
            (n_values / (size * width)).alias("density"),
        )
        .select(*by, "bin_no", "low", "high", "n_values", "density")
    )


def kernel_density(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    n_points: int = 100,
    min_density: float = 1e-12,
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth for each group with at least two distinct values.

    The grid runs from three bandwidths below the minimum to three above the maximum. Each distinct value contributes
    only to grid points within the kernel cutoff, so repeated values and smaller bandwidths reduce the work.
    """
    bandwidth = col("bandwidth")
    step = col("step")
    grids = Lookup.of(
        _summary_stats(df, column, by)
        .filter(col("highest") > col("lowest"))
        .withColumn("bandwidth", col("std_dev") * F.pow("size", -0.2))
        .withColumn("start", col("lowest") - 3 * bandwidth)
        .withColumn(
            "step", (col("highest") + 3 * bandwidth - col("start")) / (n_points - 1)
        )
        .select(*by, "size", "bandwidth", "start", "step")
    )

    def explode_grid_points(first: Column, last: Column) -> Column:
        first = greatest(first, lit(0))
        last = least(last, lit(n_points - 1))
        return explode(
            sequence(floor(first).cast("int"), ceil(last).cast("int"))
        ).alias("point_no")

    centre = (col("value") - col("start")) / step
    radius = KERNEL_CUTOFF_BANDWIDTHS * bandwidth / step
    all_points = grids.rows.select("*", explode_grid_points(lit(0), lit(n_points)))
    x = col("start") + col("point_no") * step
    kernel_sum = F.sum(col("n") * exp(-0.5 * F.pow((x - col("value")) / bandwidth, 2)))
    density = kernel_sum / (col("size") * bandwidth * math.sqrt(2 * math.pi))
    return (
        join_lookup(value_frequencies(df, column, by), grids, by)
        .select("*", explode_grid_points(centre - radius, centre + radius))
        .unionByName(all_points, allowMissingColumns=True)
        .groupBy(*all_points.columns)
        .agg(
            x.alias("x"),
            when(density >= min_density, density).otherwise(0.0).alias("density"),
        )
        .select(*by, "point_no", "x", "density")
    )


def _summary_stats(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        count(column).alias("size"),
        avg(column).alias("mean"),
        stddev_samp(column).alias("std_dev"),
        F.min(column).alias("lowest"),
        F.max(column).alias("highest"),
    )
