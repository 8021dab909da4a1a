"""Arithmetic and aggregate expressions that return null when the result is undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

RELATIVE_TOLERANCE = 1e-11


def finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) < math.inf, number)


def zero_if_null(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(100 * part, total)


def array_sum(numbers: Column | str) -> Column:
    return F.aggregate(
        numbers, F.lit(0.0), lambda acc, number: acc + zero_if_null(number)
    )


def array_mean(numbers: Column | str) -> Column:
    """Return the mean of an array's non-null elements."""
    return F.try_divide(array_sum(numbers), F.size(F.array_compact(numbers)))


def has_variance(value: Column | str) -> Column:
    """Aggregate: check whether the values differ by more than floating-point summation error."""
    return F.max(value) - F.min(value) > RELATIVE_TOLERANCE * F.abs(F.max(value))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: the Pearson correlation of two non-null columns, or null if either is constant."""
    std_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_variance(x) & has_variance(y), F.try_divide(F.covar_pop(x, y), std_product)
    )
