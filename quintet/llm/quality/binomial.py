"""The exact lower tail of the binomial distribution, as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

MAX_EXACT_FACTORIAL = 20


def lower_tail_p_value(k: Column, n: Column, rate: float) -> Column:
    """Return the p-value for the null hypothesis "the true rate is at least ``rate``", given ``k`` events in ``n`` trials.

    This is the binomial CDF at ``k``, except that it returns 1 when ``k`` is at or above the mean. The sum covers terms
    from ``k`` downwards, omitting those over ten standard deviations lower, which are negligible at double precision.
    """
    log_binomial_coeff = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    pmf_at_k = exp(
        log_binomial_coeff + k * math.log(rate) + (n - k) * math.log1p(-rate)
    )
    lower_bound = greatest(lit(0), k - 50 - ceil(10 * sqrt(k)))
    cdf_to_pmf_ratio = aggregate(
        sequence(lower_bound, k),
        lit(0.0),
        lambda acc, i: 1 + acc * i * (1 - rate) / ((n - i + 1) * rate),
    )
    return when(k < n * rate, pmf_at_k * cdf_to_pmf_ratio).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    stirling = (
        x * log(x)
        - x
        + log(2 * math.pi * x) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
        + 1 / (1260 * x**5)
    )
    return when(n <= MAX_EXACT_FACTORIAL, log(factorial(n))).otherwise(stirling)
