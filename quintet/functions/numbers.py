"""Numeric expressions that handle empty and zero inputs safely, with or without ANSI mode."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    exp,
    floor,
    from_json,
    lit,
    log,
    nullifzero,
    rint,
    sqrt,
    try_divide,
    when,
)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(value: Column, total: Column) -> Column:
    """Return ``value`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(value * 100.0, total)


def percent_label(count: Column, total: Column) -> Column:
    """Format ``count / total`` as a percentage such as ``12.5%``. Integer arithmetic ensures half-up rounding."""
    return concat(_format_one_decimal(count * 100, total), lit("%"))


def millions_label(count: Column) -> Column:
    """Format a count in millions, such as ``2.5M``, rounding half up."""
    return concat(_format_one_decimal(count, lit(1_000_000)), lit("M"))


def range_label(lower: Column, upper: Column) -> Column:
    """Format an inclusive integer range: ``6-10``, ``6`` for a single value, or ``6+`` if ``upper`` is null."""
    suffix = (
        when(upper.isNull(), "+")
        .when(upper > lower, concat(lit("-"), upper))
        .otherwise("")
    )
    return concat(lower.cast("string"), suffix)


def _format_one_decimal(dividend: Column, divisor: Column) -> Column:
    tenths = call_function(
        "div", dividend.cast("bigint") * 20 + divisor, nullifzero(divisor * 2)
    )
    return concat(
        floor(tenths / 10).cast("string"), lit("."), (tenths % 10).cast("string")
    )


def quantize_score(value: Column | str, decimals: int) -> Column:
    """Round a score to ``decimals`` places so that floating-point noise cannot break ties.

    Uses floating-point arithmetic because ``round`` allocates a decimal per value and makes sorts several times slower.
    """
    return (
        rint((col(value) if isinstance(value, str) else value) * 10.0**decimals)
        / 10.0**decimals
    )


def harmonic_mean(a: Column, b: Column) -> Column:
    """Return the harmonic mean, which is high only if both values are: 0 if either is 0, null if either is null."""
    return when(a + b == 0, 0.0).otherwise(try_divide(2.0 * a * b, a + b))


def log_shift(value: Column, shift: float) -> Column:
    """Return ``ln(value + shift)``, a log transform that reduces skew and handles zeros."""
    return log(value + shift)


def clip_upper(value: Column, cap: int) -> Column:
    """Clip ``value`` to at most ``cap``, preserving nulls."""
    return when(value > cap, cap).otherwise(value)


def binarize(score: Column, threshold: float = 0.5, inclusive: bool = False) -> Column:
    """Return 1 if the score exceeds the threshold (or equals it when ``inclusive``), otherwise 0."""
    return (score >= threshold if inclusive else score > threshold).cast("int")


def band(probability: Column, low: float, high: float, labels: Sequence) -> Column:
    """Bucket a probability into one of three labels: at most ``low``, between the thresholds, or at least ``high``."""
    negative, neutral, positive = labels
    return (
        when(probability <= low, negative)
        .when(probability >= high, positive)
        .when(probability < high, neutral)
    )


def binary_correlation(
    n_both: Column, n_x: Column, n_y: Column, total: Column
) -> Column:
    """Compute the Pearson correlation of two binary variables from their counts of ones; null if either is constant."""
    n_both, n_x, n_y, total = (
        count.cast("double") for count in (n_both, n_x, n_y, total)
    )
    return try_divide(
        total * n_both - n_x * n_y, sqrt(n_x * (total - n_x) * (n_y * (total - n_y)))
    )


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles from a single literal instead of one expression per element."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability. Extreme values saturate to exactly 0 or 1, never NaN."""
    return 1 / (1 + exp(-log_odds))
