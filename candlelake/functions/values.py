"""Predicates for raw values, which may be null, NaN or infinite."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. False for infinities and for NaN, which Spark orders above infinity."""
    return (value > -math.inf) & (value < math.inf)


def is_price(value: Column) -> Column:
    """Check whether a value is positive and finite."""
    return (value > 0) & (value < math.inf)


def differs(left: Column, right: Column) -> Column:
    """Check null-safe inequality, equivalent to SQL ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def fields_differ(left: Column, right: Column, fields: Iterable[str]) -> Column:
    """Check whether two structs differ in any of the given fields."""
    return any_of(differs(left[field], right[field]) for field in fields)
