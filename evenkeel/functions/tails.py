"""Tail probabilities (survival functions), which Spark has no built-ins for."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, least, lit, sequence, sqrt, when

from evenkeel.functions.numeric import as_column

# The z-score cutoff beyond which the tail is below 1e-15, and the series terms needed up to it.
_FAR, _TERMS = 8.0, 110


def normal_tail(z: Column | str) -> Column:
    """Compute the probability that a standard normal variable exceeds `z`, accurate to 1e-14.

    Uses the series 1/2 - pdf(z) * (z + z^3 / 3 + z^5 / (3 * 5) + ...) from Marsaglia (2004).
    """
    z = as_column(z)
    divisors = sequence(lit(2 * _TERMS + 1), lit(3), lit(-2))
    series_sum = aggregate(
        divisors, lit(1.0), lambda acc, divisor: 1 + z * z / divisor * acc
    )
    tail = 0.5 - exp(-z * z / 2) / math.sqrt(2 * math.pi) * z * series_sum
    bounded_tail = when(z.isNotNull(), least(F.abs(tail), lit(1.0)))
    return when(z > _FAR, 0.0).when(z < -_FAR, 1.0).otherwise(bounded_tail)


def chi_squared_tail(statistic: Column | str, degrees_of_freedom: int) -> Column:
    """Compute the chi-squared upper tail probability for one or two degrees of freedom."""
    statistic = as_column(statistic)
    return {1: 2 * normal_tail(sqrt(statistic)), 2: exp(-statistic / 2)}[
        degrees_of_freedom
    ]
