"""Cleaning operators: group-mean and median imputation, spelling
canonicalisation, range trimming and sparse-column removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading settlement-type words removed from locality names, longest first.
LOCALITY_PREFIXES = ["urban settlement ", "settlement ", "village "]


def canonical_locality(col) -> Column:
    """Fold 'ë' to 'e', then remove one leading settlement-type prefix; other
    text (case included) is unchanged."""
    c = F.regexp_replace(F.col(col) if isinstance(col, str) else col, "ë", "e")
    pattern = "^(" + "|".join(LOCALITY_PREFIXES) + ")"
    return F.regexp_replace(c, pattern, "")


def fill_group_mean(df: DataFrame, col: str, levels: list[str]) -> DataFrame:
    """Fill NULLs of ``col`` with the mean of rows sharing the level's key,
    level by level; later means include earlier fills.  Rows whose key is
    NULL, or whose group has no value, stay NULL.

    Each level is a partial aggregate by key joined back on the key; the
    aggregate is as large as the number of distinct keys, so a hot key never
    gathers its rows in one task.
    """
    for key in levels:
        means = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(col).alias("_m"))
        df = (df.join(means, key, "left")
              .withColumn(col, F.coalesce(F.col(col), F.col("_m"))).drop("_m"))
    return df


def fill_median(df: DataFrame, col: str, fit_on: DataFrame | None = None) -> DataFrame:
    """Fill NULLs of ``col`` with the exact interpolated median learned on
    ``fit_on`` (default: ``df`` itself).  The median is one scalar."""
    src = fit_on if fit_on is not None else df
    med = src.agg(F.median(col).alias("m")).first()["m"]
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(med)))


def keep_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows with lo <= col <= hi."""
    return df.where(F.col(col).between(lo, hi))


def cast_columns(df: DataFrame, patterns: list[str], to: str) -> DataFrame:
    """Cast every column whose name contains one of ``patterns`` to type
    ``to`` (a double cast to an integer type truncates)."""
    hit = [c for c in df.columns if any(p in c for p in patterns)]
    return df.withColumns({c: F.col(c).cast(to) for c in hit})


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    """Missing values of the named columns become the given constants."""
    return df.na.fill(values)


def canonicalize(df: DataFrame, mapping: dict[str, str], subset: list[str] | None = None) -> DataFrame:
    """Replace whole-cell spelling variants by their canonical text, in every
    string column by default.  The mapping is a literal map expression, so
    it stays inside code generation."""
    cols = subset or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumns({c: F.coalesce(lookup[F.col(c)], F.col(c)) for c in cols})


def drop_sparse_columns(df: DataFrame, max_pct: float = 75.0, fit_on: DataFrame | None = None,
                        cols: list[str] | None = None) -> DataFrame:
    """Drop columns whose missing percentage on ``fit_on`` (default ``df``),
    rounded half to even to a whole number, exceeds ``max_pct``.  One
    aggregate row of NULL counts decides."""
    src = fit_on if fit_on is not None else df
    cols = cols or src.columns
    r = src.agg(F.count("*").alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    n = r["_n"]
    sparse = [c for c in cols if n and round(100.0 * r[c] / n) > max_pct]
    return df.drop(*sparse)
