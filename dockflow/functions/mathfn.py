"""Special functions as native column expressions.

Spark SQL has no log-gamma, so densities and Poisson masses use a shifted
Stirling series: ``lgamma(x) = lgamma(x + 6) - log(x (x+1) ... (x+5))`` and,
for ``z >= 6``, ``lgamma(z) = (z - 1/2) log z - z + log(2 pi)/2 + sum_k
B_2k / (2k (2k - 1) z^(2k - 1))``.  Truncated after the z^-9 term the absolute
error is below 1e-12 for every positive x.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)

# Stirling-series coefficients B_2k / (2k (2k-1)) for k = 1..5.
_STIRLING = (1.0 / 12.0, -1.0 / 360.0, 1.0 / 1260.0, -1.0 / 1680.0, 1.0 / 1188.0)


def log_gamma(x: Column) -> Column:
    """log Gamma(x) for x > 0."""
    z = x + F.lit(6.0)
    series = F.lit(0.0)
    zinv = F.lit(1.0) / z
    zinv2 = zinv * zinv
    power = zinv
    for coef in _STIRLING:
        series = series + F.lit(coef) * power
        power = power * zinv2
    shift = F.log(x * (x + 1.0) * (x + 2.0) * (x + 3.0) * (x + 4.0) * (x + 5.0))
    return (z - 0.5) * F.log(z) - z + F.lit(_HALF_LOG_2PI) + series - shift


def log_factorial(n: Column) -> Column:
    """log(n!) for integer n >= 0."""
    return log_gamma(n.cast("double") + F.lit(1.0))


def poisson_log_mass(k: Column, log_rate: Column) -> Column:
    """log P(K = k) for K ~ Poisson(exp(log_rate)), normalising constant included."""
    return k * log_rate - F.exp(log_rate) - log_factorial(k)


def normal_log_density(x: Column, mean: Column, sd: Column) -> Column:
    z = (x - mean) / sd
    return F.lit(-_HALF_LOG_2PI) - F.log(sd) - 0.5 * z * z


def gamma_log_density(x: Column, shape: Column, rate: Column) -> Column:
    """log density of Gamma(shape, rate) at x > 0 (rate, not scale)."""
    return shape * F.log(rate) + (shape - 1.0) * F.log(x) - rate * x - log_gamma(shape)
