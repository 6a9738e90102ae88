"""Exact quantiles of many groups by distributed selection of ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricforge.operators.prefix import running_totals


def group_quantiles(df: DataFrame, by: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """``by`` and one column for each of ``quantiles`` (name: fraction), linearly interpolated.

    Values are counted, and the counts are summed up over the order of (group, value), which is
    dealt out by ranges.  So a group of any size is spread over many tasks, and no buffer
    holds its values.  NULL values are left out, and a group without others has no row.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_v")).agg(F.count("*").alias("_n"))
    ordered = running_totals(counts.withColumn("_order", F.struct(*by, "_v")), "_order", ["_n"], prefix="_end")
    groups = ordered.groupBy(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(by)]).agg(
        F.sum("_n").alias("_size"), F.max("_end_n").alias("_last"))
    same = F.lit(True)
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    end = F.col("_end_n") - F.col("_last") + F.col("_size")  # values of the group up to this one
    rows = ordered.join(groups, same).select(*by, "_v", "_size", (end - F.col("_n")).alias("_from"), end.alias("_to"))

    def at(rank):
        return F.max(F.when((F.col("_from") <= rank) & (rank < F.col("_to")), F.col("_v")))

    found = []
    for name, q in quantiles.items():
        rank = (F.col("_size") - 1) * F.lit(q)
        found += [at(F.floor(rank)).alias(f"_low_{name}"), at(F.ceil(rank)).alias(f"_high_{name}"), F.max(rank - F.floor(rank)).alias(f"_part_{name}")]

    def between(name):
        low, high, part = (F.col(f"_{c}_{name}") for c in ("low", "high", "part"))
        return F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(name)

    return rows.groupBy(*by).agg(*found).select(*by, *map(between, quantiles))


def with_quantiles(stats: DataFrame, df: DataFrame, by: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """``stats``, one row for each group of ``df``, with the columns of ``group_quantiles``."""
    found = group_quantiles(df, by, value, quantiles).withColumnsRenamed({c: f"_of_{c}" for c in by})
    same = F.lit(True)
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return stats.join(found, same, "left").drop(*[f"_of_{c}" for c in by])
