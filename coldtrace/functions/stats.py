"""Student's t quantile as a Spark column expression.

Spark SQL has no inverse t distribution. For 30 or more degrees of freedom
the four-term Cornish-Fisher expansion of the normal quantile (Abramowitz and
Stegun 26.7.5) is accurate to better than 1e-7 at the usual levels and is
plain arithmetic. Below 30 the exact quantiles are looked up in a small table
computed once, on import, by inverting the t distribution function with the
regularised incomplete beta function.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_BELOW_DF = 30


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 1e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def _betai(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _betacf(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    """Distribution function of Student's t."""
    tail = 0.5 * _betai(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t >= 0 else tail


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t by bisection on the distribution function (0.5 < p < 1)."""
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def normal_quantile(p: float) -> float:
    """Standard normal quantile by bisection on erf."""
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if 0.5 * math.erfc(-mid / math.sqrt(2.0)) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def exact_table(p: float) -> tuple[float, ...]:
    """t quantiles at ``p`` for 1 .. EXACT_BELOW_DF - 1 degrees of freedom."""
    return tuple(t_quantile(p, df) for df in range(1, EXACT_BELOW_DF))


def cornish_fisher(z: float, df: Column) -> Column:
    """Four-term expansion of the t quantile around the normal quantile ``z``."""
    v = df.cast("double")
    g1 = (z ** 3 + z) / 4.0
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96.0
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384.0
    g4 = (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160.0
    return F.lit(z) + F.lit(g1) / v + F.lit(g2) / (v * v) + F.lit(g3) / (v * v * v) + F.lit(g4) / (v * v * v * v)


_TABLES: dict[float, tuple[float, ...]] = {}


def t_quantile_expr(p: float, df: Column) -> Column:
    """Column: the ``p`` quantile of Student's t with ``df`` degrees of freedom (null below 1)."""
    table = _TABLES.setdefault(p, exact_table(p))
    z = normal_quantile(p)
    exact = F.element_at(F.array(*[F.lit(q) for q in table]), df.cast("int"))
    return (F.when(df < 1, F.lit(None).cast("double"))
             .when(df < EXACT_BELOW_DF, exact)
             .otherwise(cornish_fisher(z, df)))
