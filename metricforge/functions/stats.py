"""Distribution functions as JVM-side column expressions.

Student and normal tail probabilities come from Spark's bundled Apache
Commons Math through ``reflect``; arguments are guarded because the call
cannot take NULL, and the text result is cast back to double.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b); NULL when any argument is NULL."""
    x, a, b = _c(x).cast("double"), _c(a).cast("double"), _c(b).cast("double")
    call = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Beta"),
                           F.lit("regularizedBeta"), x, a, b).cast("double")
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call)


def erfc(x) -> Column:
    x = _c(x).cast("double")
    call = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x).cast("double")
    return F.when(x.isNotNull(), call)


def chi_square_p(x, df) -> Column:
    """Probability that a chi-square variable with ``df`` degrees of freedom exceeds x."""
    a, half = _c(df).cast("double") / 2, _c(x).cast("double") / 2
    call = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Gamma"),
                           F.lit("regularizedGammaQ"), a, half).cast("double")
    return F.when(a.isNotNull() & (a > 0) & half.isNotNull(), call)


def student_two_sided_p(t, df) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    t, df = _c(t), _c(df)
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t)
    return F.when(ok, regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5)))


def normal_two_sided_p(z) -> Column:
    """2 * P(Z > |z|), capped at 1."""
    z = _c(z)
    return F.when(z.isNotNull(), F.least(F.lit(1.0), erfc(F.abs(z) / math.sqrt(2.0))))


def welch(n_a, mean_a, var_a, n_b, mean_b, var_b) -> tuple[Column, Column, Column]:
    """Welch's unequal-variance test of mean_b - mean_a from group moments.

    Returns (t, df, p).  NULL when a group has fewer than two values or both
    variances are zero.
    """
    n_a, n_b = _c(n_a).cast("double"), _c(n_b).cast("double")
    va, vb = _c(var_a) / n_a, _c(var_b) / n_b
    ok = (n_a >= 2) & (n_b >= 2) & ((va + vb) > 0)
    t = F.when(ok, (_c(mean_b) - _c(mean_a)) / F.sqrt(va + vb))
    df = F.when(ok, (va + vb) * (va + vb) / (va * va / (n_a - 1) + vb * vb / (n_b - 1)))
    return t, df, student_two_sided_p(t, df)


def poisson1_from_uniform(u, kmax: int = 16) -> Column:
    """Poisson(1) draw by inverting its distribution function at ``u``.

    The cumulative probabilities e^-1 * sum_{i<=k} 1/i! are computed here;
    beyond ``kmax`` the remaining mass is below 1e-14.
    """
    u = _c(u)
    expr = None
    cdf, term = 0.0, math.exp(-1.0)
    for k in range(kmax + 1):
        cdf += term
        term /= (k + 1)
        expr = F.when(u < cdf, F.lit(k)) if expr is None else expr.when(u < cdf, F.lit(k))
    return expr.otherwise(F.lit(kmax + 1))


def unit_uniform(*cols) -> Column:
    """Deterministic uniform [0, 1) from a 64-bit hash of the columns; the same
    inputs give the same value whatever the partitioning."""
    h = F.xxhash64(*cols)
    return (F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
