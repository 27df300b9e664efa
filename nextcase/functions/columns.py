"""Scalar and vector column expressions. All use built-in Spark functions and are evaluated in the JVM."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    coalesce,
    col,
    forall,
    lit,
    rint,
    sqrt,
    transform,
    when,
    zip_with,
)


def finite(value: Column) -> Column:
    """Cast ``value`` to double, returning null if it is NaN or infinite.

    Spark orders NaN above every number, so an unguarded NaN would count as a purchase.
    """
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def any_null(column_names: Iterable[str]) -> Column:
    """Check whether any of the columns is null. Unlike ``dropna``, the negated predicate is pushed down to the scan."""
    return reduce(operator.or_, (col(name).isNull() for name in column_names))


def total(value: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def rounded(value: Column, decimals: int | None = 2) -> Column:
    """Scale, round half to even and scale back. ``decimals=None`` returns the value unchanged.

    ``round`` and ``bround`` work on the decimal expansion and differ from NumPy on values such
    as 1.015. This expression matches the scoring tasks, including adding 0 to normalize -0.0 to 0.0.
    """
    if decimals is None:
        return value
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def root_mean_square(error: Column) -> Column:
    """Compute the root mean square of ``error`` over a group."""
    return sqrt(avg(F.pow(error, 2)))


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors in double precision, returning null if either is null."""
    terms = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def is_zero_vector(vector: Column | str) -> Column:
    """Check whether every element is 0. Models use zero vectors to mark IDs with no learned factors."""
    return forall(vector, lambda element: element == 0)


def scale_vector(vector: Column | str, factor: Column) -> Column:
    """Multiply each element of ``vector`` by ``factor``."""
    return transform(vector, lambda element: element * factor)


def zero_vector(size: Column) -> Column:
    """Return a vector of ``size`` zeros."""
    return array_repeat(lit(0).cast("float"), size)
