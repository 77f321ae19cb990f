"""Beta distribution functions as column expressions, since Spark SQL has no built-in equivalent."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    exp,
    lit,
    log,
    log1p,
    sequence,
    try_divide,
    when,
)

from filingscope.functions.columns import let

_STIRLING_SHIFT = 5
_FRACTION_DEPTH = 24
_BISECTION_STEPS = 16


def _log_gamma(x: Column) -> Column:
    """Approximate the log-gamma function with Stirling's series, shifting ``x`` upward for accuracy."""
    shifted = x + _STIRLING_SHIFT
    series = (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + 1 / (12 * shifted)
    )
    return series - sum(log(x + step) for step in range(_STIRLING_SHIFT))


def _continued_fraction(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the incomplete beta function's continued fraction denominator. Converges quickly below the mean."""

    def apply_terms(acc: Column, m: Column) -> Column:
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        return 1 + try_divide(odd * acc, acc + even)

    return a * aggregate(sequence(lit(_FRACTION_DEPTH), lit(0)), lit(1.0), apply_terms)


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Return the beta distribution's quantile (inverse CDF) at ``probability``, to about four decimal places."""

    def cdf(x: Column, log_norm: Column) -> Column:
        prefactor = exp(alpha * log(x) + beta * log1p(-x) + log_norm)
        lower_tail = try_divide(prefactor, _continued_fraction(x, alpha, beta))
        upper_tail = try_divide(prefactor, _continued_fraction(1 - x, beta, alpha))
        return when(x < (alpha + 1) / (alpha + beta + 2), lower_tail).otherwise(
            1 - upper_tail
        )

    def bisect(log_norm: Column) -> Column:
        def refine_estimate(x: Column, step: Column) -> Column:
            return x + when(cdf(x, log_norm) < probability, step).otherwise(-step)

        return aggregate(
            lit([0.25 / 2**i for i in range(_BISECTION_STEPS)]),
            lit(0.5),
            refine_estimate,
        )

    return let(_log_gamma(alpha + beta) - _log_gamma(alpha) - _log_gamma(beta), bisect)
