"""Floating-point helpers. These rely on Spark ordering NaN above infinity."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Returns false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_min(values: Column) -> Column:
    """Return the smallest finite array element, or null. The filter only runs if the minimum is not finite."""
    min_value = F.array_min(values)
    return F.when(is_finite(min_value), min_value).otherwise(
        F.array_min(F.filter(values, is_finite))
    )


def finite_max(values: Column) -> Column:
    """Return the largest finite array element, or null."""
    max_value = F.array_max(values)
    return F.when(is_finite(max_value), max_value).otherwise(
        F.array_max(F.filter(values, is_finite))
    )


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + F.exp(-value))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated towards zero."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum columns from left to right."""
    return reduce(operator.add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with a logical AND."""
    return reduce(operator.and_, conditions)
