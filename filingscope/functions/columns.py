"""General helpers for building column expressions."""

import json
from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    from_json,
    lit,
    transform,
    try_divide,
)


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder for non-Column arguments, since large expressions take thousands of JVM calls."""
    cached_build = lru_cache(maxsize=64)(build)

    @wraps(build)
    def wrapper(*args) -> Column:
        return (
            build if any(isinstance(arg, Column) for arg in args) else cached_build
        )(*args)

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def literal(value, data_type: str) -> Column:
    """Convert a nested Python value to a single typed literal."""
    return from_json(lit(json.dumps(value)), data_type)


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce_zero(try_divide(numerator, denominator))


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, number: acc + number)


def is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")
