"""Vector arithmetic on array columns, in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_max,
    array_min,
    coalesce,
    expr,
    lit,
    size,
    sqrt,
    zip_with,
)

from filingscope.functions.columns import built_once, is_finite, share
from filingscope.settings import RECORDED_DIMENSIONS

SCORE_DECIMALS = 9


def dot(left: Column | str, right: Column | str) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two vectors, or 0 if either is all zeros."""
    return share(dot(left, right), norm(left) * norm(right))


def round_score(score: Column | str) -> Column:
    """Round a score for ranking so that floating-point noise does not break ties."""
    return F.round(score, SCORE_DECIMALS)


@built_once
def is_usable(vector: Column | str, dimensions: int = RECORDED_DIMENSIONS) -> Column:
    """Check whether the vector has the expected length and only finite elements. The result is never null."""
    # The NaN check returns null if the array contains a null element, which rejects those vectors as well.
    is_complete = (size(vector) == dimensions) & ~array_contains(
        vector, lit(float("nan")).cast("float")
    )
    return coalesce(
        is_complete & is_finite(array_min(vector)) & is_finite(array_max(vector)),
        lit(False),
    )


def is_nonzero_vector(vector: Column | str) -> Column:
    """Check whether any element is nonzero."""
    return (array_min(vector) != 0) | (array_max(vector) != 0)


def mean_vector(vector: str, dimensions: int = RECORDED_DIMENSIONS) -> Column:
    """Aggregate a vector column to its element-wise mean, with partial aggregation before the shuffle."""
    return expr(
        f"array({', '.join(f'avg(`{vector}`[{i}])' for i in range(dimensions))})"
    )


def format_counts(vector: Column) -> Column:
    """Format a vector of token counts as comma-separated integers."""
    return array_join(vector.cast("array<int>").cast("array<string>"), ",")
