"""Ratios, rates and totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    covar_pop,
    greatest,
    least,
    lit,
    nullif,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

RATE_BASE = 100_000


def to_exact_decimal(col: Column | str) -> Column:
    """Cast an integer to ``decimal(38,0)`` so sums and products stay exact beyond 64 bits."""
    return (F.col(col) if isinstance(col, str) else col).cast("decimal(38,0)")


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers, rounding half away from zero; return null if the denominator is 0.

    Uses integer arithmetic for determinism: a floating-point mean can fall on either side of a
    rounding tie, depending on the order in which partitions are summed.
    """
    scale = 10**decimals
    abs_numerator = F.abs(to_exact_decimal(numerator))
    abs_denominator = nullif(F.abs(to_exact_decimal(denominator)), lit(0))
    scaled_quotient = call_function(
        "div", abs_numerator * (2 * scale) + abs_denominator, abs_denominator * 2
    )
    return (
        when((numerator < 0) == (denominator < 0), scaled_quotient).otherwise(
            -scaled_quotient
        )
        / scale
    )


def per_100k(count: Column, population: Column) -> Column:
    """Return the rate per 100,000 residents, or null unless the population is positive."""
    return when(population > 0, try_divide(count, population) * RATE_BASE)


def rounded_per_100k(count: Column, population: Column) -> Column:
    """Return the rate per 100,000 residents to two decimals, or null if the population is 0."""
    return rounded_ratio(to_exact_decimal(count) * RATE_BASE, population, 2)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def correlation(left: Column | str, right: Column | str, min_rows: int) -> Column:
    """Return a group's Pearson's r; null for fewer than ``min_rows`` rows or a constant column."""
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    r = try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right))
    return when(both_vary & (F.count("*") >= min_rows), r)


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds (95% by default), or nulls if there are no trials."""
    margin = z * sqrt(try_divide(successes, trials) * (trials - successes) + z * z / 4)
    centre = successes + z * z / 2
    denominator = trials + z * z
    return (centre - margin) / denominator, (centre + margin) / denominator


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range [``low``, ``high``]."""
    return least(greatest(value, lit(low)), lit(high))
