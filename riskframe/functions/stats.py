"""p-values of the drift tests.

The test statistics are computed on Spark; these functions turn one row per (group, column)
into a p-value. The Kolmogorov distribution is a JVM-side expression; the chi-square tail and
erfc run as vectorised pandas UDFs over the already-aggregated statistics, which is where Spark
SQL lacks the special functions.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TERMS = 100


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kolmogorov_p_value(lam) -> Column:
    """Upper tail of the Kolmogorov distribution at ``lam``: 2 sum_k (-1)^(k-1) exp(-2 k^2 lam^2).

    The alternating series converges fast for lam >= 1; below that the equivalent theta-function
    form 1 - sqrt(2 pi) / lam * sum_k exp(-(2k-1)^2 pi^2 / (8 lam^2)) is used. Clipped to [0, 1],
    and 1 when lam is 0.
    """
    x = _col(lam).cast("double")
    ks = F.sequence(F.lit(1), F.lit(_TERMS))
    alternating = F.aggregate(
        ks,
        F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * x * x),
    ) * F.lit(2.0)
    theta = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / x * F.aggregate(
        ks,
        F.lit(0.0),
        lambda acc, k: acc + F.exp(-((2 * k - 1) * (2 * k - 1)) * F.lit(math.pi**2) / (F.lit(8.0) * x * x)),
    )
    p = F.when(x <= 0, F.lit(1.0)).when(x >= 1, alternating).otherwise(theta)
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def _upper_gamma_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a): a series below a + 1, a continued fraction above."""
    if x <= 0:
        return 1.0
    log_front = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1:
        term = 1.0 / a
        total = term
        n = 1
        while n < 10_000:
            term *= x / (a + n)
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
            n += 1
        return max(0.0, 1.0 - math.exp(log_front) * total)
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return min(1.0, math.exp(log_front) * h)


def chi_square_sf_values(stat: pd.Series, dof: pd.Series) -> pd.Series:
    out = []
    for s, k in zip(stat, dof):
        if s is None or k is None or (isinstance(s, float) and math.isnan(s)) or pd.isna(k):
            out.append(None)
        elif k <= 0:
            out.append(1.0)
        else:
            out.append(_upper_gamma_regularized(float(k) / 2.0, max(float(s), 0.0) / 2.0))
    return pd.Series(out, dtype="float64")


def erfc_values(x: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(v) else math.erfc(float(v)) for v in x], dtype="float64")


_chi_square_sf_udf = F.pandas_udf(chi_square_sf_values, T.DoubleType())
_erfc_udf = F.pandas_udf(erfc_values, T.DoubleType())


def chi_square_p_value(stat, dof) -> Column:
    """Upper tail of the chi-square distribution; 1 when there are no degrees of freedom."""
    return _chi_square_sf_udf(_col(stat).cast("double"), _col(dof).cast("long"))


def erfc(x) -> Column:
    return _erfc_udf(_col(x).cast("double"))

