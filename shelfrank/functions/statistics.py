"""Probabilities as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 500      # of the continued fraction; it settles after about the square root of the degrees of freedom


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for positive numbers, by Stirling's series eight places further up."""
    up = x + 8
    series = 1 / (12 * up) - 1 / (360 * up ** 3) + 1 / (1260 * up ** 5) - 1 / (1680 * up ** 7) + 1 / (1188 * up ** 9)
    product = F.lit(1.0)
    for i in range(8):
        product = product * (x + i)
    return (up - 0.5) * F.log(up) - up + 0.5 * math.log(2 * math.pi) + series - F.log(product)


def _beta_tail(x: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta function for x below (a + 1) / (a + b + 2), as a continued fraction."""
    def term(k: Column) -> Column:
        m = F.floor(k / 2)
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        return F.when(k % 2 == 0, even).otherwise(odd)

    fraction = F.aggregate(F.sequence(F.lit(STEPS), F.lit(1)), F.lit(1.0), lambda below, k: 1 + term(k) / below)
    return F.exp(a * F.log(x) + b * F.log(1 - x) + log_gamma(a + b) - log_gamma(a) - log_gamma(b)) / (a * fraction)


def t_test_p_value(t: Column, freedom: Column) -> Column:
    """Two-sided p-value of Student's t with the given degrees of freedom."""
    square, a, b = t * t, freedom / 2, F.lit(0.5)
    x = freedom / (freedom + square)
    # The rest is 1 - x, without the digits that a subtraction would lose.
    rest = square / (freedom + square)
    return (F.when(square == 0, 1.0).when(x < (a + 1) / (a + b + 2), _beta_tail(x, a, b))
            .otherwise(1 - _beta_tail(rest, b, a)))
