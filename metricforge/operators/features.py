"""Feature preparation: complete rows, equal-width binning, seeded splits and
folds, standardisation fitted on training rows, and vector assembly."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricforge.functions.stats import unit_uniform


def complete_rows(df: DataFrame, drop: list[str], key: str | None = None) -> DataFrame:
    """Rows with no NULL (or NaN) in the columns left after dropping ``drop``;
    ``key`` is kept alongside when given."""
    keep = [c for c in df.columns if c not in drop]
    cond = F.lit(True)
    for c in keep:
        t = df.schema[c].dataType.simpleString()
        cond = cond & F.col(c).isNotNull()
        if t in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
    cols = ([key] if key else []) + keep
    return df.where(cond).select(*cols)


def right_closed_bins(df: DataFrame, cols: list[str], k: int = 5, suffix: str = "_bin") -> DataFrame:
    """Codes 0..k-1 on k equal-width intervals over each column's min-max,
    right-closed with the minimum in bin 0 (a constant column gives 0).
    The ranges are one aggregate row (two numbers per column)."""
    r = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    out = df
    for c in cols:
        lo, hi = r[f"lo_{c}"], r[f"hi_{c}"]
        if lo is None or hi == lo:
            code = F.lit(0)
        else:
            step = (hi - lo) / k
            code = sum((F.col(c) > F.lit(i * step + lo)).cast("int") for i in range(1, k))
        out = out.withColumn(c + suffix, code.cast("int"))
    return out


def hash_split(key_cols: list[str], seed: int, test_share: float = 0.25) -> Column:
    """'test' for a seeded-hash share of keys, else 'train'; a key's split
    never depends on the other rows."""
    u = unit_uniform(F.lit(seed), *[F.col(c) for c in key_cols])
    return F.when(u < test_share, F.lit("test")).otherwise(F.lit("train"))


def hash_fold(key_cols: list[str], seed: int, folds: int = 3) -> Column:
    """Fold 0..folds-1 from a seeded hash of the key columns."""
    u = unit_uniform(F.lit(seed), F.lit("fold"), *[F.col(c) for c in key_cols])
    return F.floor(u * folds).cast("int")


def fit_standardizer(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation per column (one aggregate row)."""
    r = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]], cols: list[str] | None = None) -> DataFrame:
    """(x - mean) / deviation with training constants; constant columns become 0."""
    cols = cols or list(stats)
    exprs = {}
    for c in cols:
        m, s = stats[c]
        if m is None or not s:
            exprs[c] = F.lit(0.0)
        else:
            exprs[c] = (F.col(c) - F.lit(m)) / F.lit(s)
    return df.withColumns(exprs)


def assemble(df: DataFrame, cols: list[str], name: str = "features") -> DataFrame:
    """Dense feature vector of the columns (as doubles)."""
    return df.withColumn(name, array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])))
