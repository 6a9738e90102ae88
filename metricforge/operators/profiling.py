"""Profiling: summaries, missing values, frequencies, correlations,
histograms and kernel densities, each as one wide aggregate."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def describe_column(df: DataFrame, col: str) -> list[Column]:
    """Aggregates count, mean, std (sample), min, q25, median, q75, max with
    linearly interpolated quartiles."""
    c = F.col(col)
    q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return [F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
            F.min(c).cast("double").alias("min"), q[0].alias("q25"), q[1].alias("median"), q[2].alias("q75"),
            F.max(c).cast("double").alias("max")]


def kernel_density(tall: DataFrame, grid_by: list[str], by: list[str], value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per ``grid_by + by`` group on a grid shared by
    the ``by`` groups of each ``grid_by`` key.

    Grid: ``points`` evenly spaced values from the ``grid_by`` group's
    minimum to maximum.  Bandwidth h = s * n^(-1/5) with the sample
    deviation s of the group; NULL density when n < 2 or s = 0.  A task adds
    its values to one vector of grid sums for each group, so there is no row for each value and grid point.
    The groups' parameters, one row each, pass through the driver.
    """
    keys, v = [*grid_by, *by], F.col(value)
    vals = tall.where(v.isNotNull())
    rng = vals.groupBy(*grid_by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    st = vals.groupBy(*keys).agg(F.count(value).alias("_n"), F.stddev_samp(value).alias("_s"))
    params = st.join(rng, grid_by).withColumn(
        "_h", F.when((F.col("_n") >= 2) & (F.col("_s") > 0), F.col("_s") * F.pow(F.col("_n"), -0.2)))
    params = params.select(*keys, "_n", *[F.col(c).cast("double").alias(c) for c in ("_lo", "_hi", "_h")])
    rows = params.collect()
    groups = tall.sparkSession.createDataFrame([(*r, i) for i, r in enumerate(rows)], params.select("*").schema.add("_group", "long"))
    grids = [np.append(np.arange(points - 1) * ((r["_hi"] - r["_lo"]) / (points - 1)) + r["_lo"], r["_hi"]) for r in rows]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            group, values = (batch.column(i).to_numpy() for i in (0, 1))
            for g in np.unique(group).tolist():
                own = values[group == g]
                for i in range(0, len(own), 4096):
                    z = (grids[g][:, None] - own[i:i + 4096]) / rows[g]["_h"]
                    sums[g] = sums.get(g, 0.0) + np.exp(-0.5 * z * z).sum(1)
        for g, k in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(points, g)), pa.array(np.arange(points, dtype=np.int32)), pa.array(k)],
                                             names=["_group", "point", "_k"])

    placed = vals.join(F.broadcast(groups.where("_h is not null").select(*keys, "_group")), keys).select("_group", v.cast("double").alias("_v"))
    sums = placed.mapInArrow(add, "_group long, point int, _k double").groupBy("_group", "point").agg(F.sum("_k").alias("_k"))
    grid = groups.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    step = (F.col("_hi") - F.col("_lo")) / (points - 1)
    x = F.when(F.col("point") == points - 1, F.col("_hi")).otherwise(F.col("point") * step + F.col("_lo"))
    dens = F.when(F.col("_h").isNotNull(),
                  F.coalesce(F.col("_k"), F.lit(0.0)) / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi)))
    return grid.join(sums, ["_group", "point"], "left").select(*keys, "point", x.alias("x"), dens.alias("density"))
