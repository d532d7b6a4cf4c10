"""Numeric expressions that stay accurate over billions of rows."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(value: Column) -> Column:
    """Round a double to two decimal places based on its binary value.

    ``F.round(value, 2)`` uses the decimal string representation instead, so it rounds 201/200,
    which is stored as slightly less than 1.005, to 1.01.
    """
    return F.round(value * 100) / 100


def exact_mean(value: Column, partial_count: Column | None = None) -> Column:
    """Return the mean of decimals or integers as a double, summing without drift or overflow.

    If ``partial_count`` is given, each value is a pre-aggregated sum of that many observations.
    """
    count = F.count(value) if partial_count is None else F.sum(partial_count)
    return F.try_divide(F.sum(value).cast("double"), count)


def meets_min_ratio(count: Column, total: Column, min_ratio: Fraction) -> Column:
    """Check whether ``count`` is at least ``min_ratio`` of ``total``, using exact integer math."""
    return count * min_ratio.denominator >= total * min_ratio.numerator


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds for a proportion, reliable even for small samples."""
    center = successes + z**2 / 2
    margin = z * F.sqrt(successes * (1 - successes / trials) + z**2 / 4)
    return (center - margin) / (trials + z**2), (center + margin) / (trials + z**2)
