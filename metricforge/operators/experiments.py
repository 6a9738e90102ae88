"""Experiment statistics as aggregates over a per-user table.

Tests run for many comparisons at once: the comparison keys (week, group
pair, replicate, ...) are ordinary grouping columns, so one job tests all of
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import math

from metricforge.functions.stats import erfc, welch
from metricforge.operators.activity import count_action, distinct_events
from metricforge.operators.prefix import running_totals


def user_ctr(feed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per user (and ``by`` keys, e.g. week): exp_group, likes, views and
    ctr = likes / views (NULL without views), redeliveries counted once."""
    by = by or []
    rows = distinct_events(feed)
    keys = [*by, "exp_group", "user_id"]
    return (rows.groupBy(*keys)
            .agg(count_action("like").alias("likes"), count_action("view").alias("views"))
            .withColumn("ctr", F.when(F.col("views") != 0, F.col("likes") / F.col("views"))))


def group_moments(df: DataFrame, keys: list[str], value: str, prefix: str = "") -> DataFrame:
    """Count, mean and sample variance of ``value`` per key (NULLs skipped)."""
    v = F.col(value)
    return df.groupBy(*keys).agg(F.count(v).alias(prefix + "n"), F.avg(v).alias(prefix + "mean"),
                                 F.var_samp(v).alias(prefix + "var"))


def pair_moments(moments: DataFrame, keys: list[str], group: str, pairs: DataFrame | None = None) -> DataFrame:
    """Join group moments into (a, b) pairs: all a < b within ``keys``, or the
    given ``pairs`` rows (columns group_a, group_b)."""
    a = moments.select(*keys, F.col(group).alias("group_a"), *[F.col(c).alias(c + "_a") for c in ("n", "mean", "var")])
    b = moments.select(*keys, F.col(group).alias("group_b"), *[F.col(c).alias(c + "_b") for c in ("n", "mean", "var")])
    if pairs is None:
        return a.join(b, keys).where(F.col("group_a") < F.col("group_b"))
    return pairs.join(a, "group_a").join(b, [*keys, "group_b"])


def welch_columns(prefix_a: str = "_a", prefix_b: str = "_b"):
    return welch(F.col("n" + prefix_a), F.col("mean" + prefix_a), F.col("var" + prefix_a),
                 F.col("n" + prefix_b), F.col("mean" + prefix_b), F.col("var" + prefix_b))


def mann_whitney(values: DataFrame, keys: list[str], value: str, comparisons: DataFrame | None = None) -> DataFrame:
    """Two-sided Mann-Whitney U test per ``keys``.

    ``comparisons`` lists the keys that must have a row, even if they have no values.

    ``values`` has ``keys``, ``side`` ('a' or 'b') and ``value`` (NULLs
    skipped).  Mid-ranks come from counts per distinct value: one aggregate,
    then a distributed running total over (comparison, value) order, so that
    no task orders a large comparison.
    U = R_a - n_a(n_a + 1)/2; the normal approximation uses the tie
    correction and a 0.5 continuity correction, p capped at 1.  p is NULL
    when a side has no values or all values are tied.
    """
    v = values.where(F.col(value).isNotNull())
    counts = v.groupBy(*keys, F.col(value).alias("_v")).agg(
        F.count_if(F.col("side") == "a").alias("_ca"), F.count_if(F.col("side") == "b").alias("_cb"))
    t = F.col("_ca") + F.col("_cb")
    counts = counts.withColumn("_t", t).cache()
    # the totals of the comparisons ordered before it are a table as small as
    # the number of comparisons
    ordered = counts.withColumn("_ord", F.struct(*[F.col(k) for k in keys], F.col("_v")))
    cum = running_totals(ordered, "_ord", ["_t"])
    per_key = counts.groupBy(*keys).agg(F.sum("_t").alias("_kt"))
    earlier = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_key.select(*keys, F.coalesce(F.sum("_kt").over(earlier), F.lit(0)).alias("_koff"))
    ranked = cum.join(offsets, keys).withColumn("_before", F.col("cum__t") - F.col("_t") - F.col("_koff"))
    ranked = ranked.withColumn("_mid", F.col("_before") + (t + 1) / 2.0)
    s = ranked.groupBy(*keys).agg(
        F.sum("_ca").alias("n_a"), F.sum("_cb").alias("n_b"),
        F.sum(F.col("_ca") * F.col("_mid")).alias("_ra"),
        F.sum(t.cast("double") * t * t - t).alias("_ties"))
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = na + nb
    u = F.col("_ra") - na * (na + 1) / 2.0
    var = na * nb / 12.0 * ((n + 1) - F.col("_ties") / (n * (n - 1)))
    z = F.when((na > 0) & (nb > 0) & (var > 0), (F.abs(u - na * nb / 2.0) - 0.5) / F.sqrt(var))
    tests = s.select(*keys, "n_a", "n_b", F.when((na > 0) & (nb > 0), u).alias("statistic"),
                    F.when(z.isNotNull(), F.least(F.lit(1.0), erfc(z / math.sqrt(2.0)))).alias("p_value"))
    if comparisons is None:
        return tests
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_a", "n_b")]
    return comparisons.join(tests, keys, "left").select(*keys, *filled, "statistic", "p_value")
