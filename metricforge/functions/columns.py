"""Scalar column helpers: ratios, binning, position classes and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_ratio(num, den) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.when(_c(den) != 0, _c(num) / _c(den))


def nan_to_null(col) -> Column:
    """NaN (and +-infinity when ``finite``) read as NULL."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def finite_or_null(col) -> Column:
    c = _c(col)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def equal_width_bin(value, lo, hi, bins: int) -> Column:
    """Bin 0..bins-1 of ``value`` on ``bins`` equal-width intervals from lo to
    hi: left-closed, the last also closed; everything in bin 0 when lo = hi.

    The index comes from the scaled offset and is then corrected against the
    explicit edges ``lo + i * (hi - lo) / bins``, so values lying exactly on an
    edge land where an edge-array histogram puts them.
    """
    v, lo, hi = _c(value), _c(lo), _c(hi)
    width = hi - lo
    raw = F.floor((v - lo) * (F.lit(bins) / width)).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))

    def edge(i):
        # i * step + lo, as an evenly spaced edge array is built
        return F.when(i == bins, hi).otherwise(i.cast("double") * (width / F.lit(bins)) + lo)

    down = F.when((idx > 0) & (v < edge(idx)), idx - 1).otherwise(idx)
    up = F.when((down < bins - 1) & (v >= edge(down + 1)), down + 1).otherwise(down)
    return F.when(v.isNull(), F.lit(None).cast("int")).when(width == 0, F.lit(0)).otherwise(up)


def bin_edges(lo, hi, bins: int, index) -> tuple[Column, Column]:
    """Lower and upper edge of bin ``index``."""
    lo, hi, i = _c(lo), _c(hi), _c(index)
    width = hi - lo
    low = i.cast("double") * (width / F.lit(bins)) + lo
    high = F.when(i == bins - 1, hi).otherwise((i + 1).cast("double") * (width / F.lit(bins)) + lo)
    return low, high


def position_class(pos, total) -> Column:
    """'first' on position 1, else 'last' on the top position, else 'other'."""
    return (F.when(_c(pos) == 1, F.lit("first"))
            .when(_c(pos) == _c(total), F.lit("last"))
            .otherwise(F.lit("other")))


def pearson(x, y) -> Column:
    """Pearson coefficient over rows where both values exist; NULL when
    either column is constant there or fewer than two rows remain."""
    sxy, sxx, syy = F.regr_sxy(_c(y), _c(x)), F.regr_sxx(_c(y), _c(x)), F.regr_syy(_c(y), _c(x))
    r = sxy / F.sqrt(sxx * syy)
    return F.when((F.regr_count(_c(y), _c(x)) >= 2) & (sxx > 0) & (syy > 0),
                  F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
