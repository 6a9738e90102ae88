"""Exact quantiles and densities of groups against NumPy.  The values are made up for the tests."""

import numpy as np
import pytest

from metricforge.operators.profiling import kernel_density
from metricforge.operators.quantiles import group_quantiles, with_quantiles

FRACTIONS = {"q25": 0.25, "median": 0.5, "q90": 0.9}


def test_quantiles_of_skewed_groups(spark):
    r = np.random.default_rng(1)
    values = {"many equal": [1.0] * 5000 + [2.0] * 10 + [1e9], "spread": r.lognormal(0, 4, 3000).tolist(), "one": [7.0], "two": [1.0, 2.0],
              None: r.integers(0, 5, 500).astype(float).tolist(), "empty": []}
    rows = [(g, v, 1) for g, vs in values.items() for v in [*vs, None]]
    df = spark.createDataFrame(rows, "g string, v double, _n int").repartition(7)
    found = {x.g: tuple(x)[1:] for x in group_quantiles(df, ["g"], "v", FRACTIONS).collect()}
    assert set(found) == set(values) - {"empty"}
    for g, got in found.items():
        assert got == pytest.approx(tuple(np.quantile(values[g], list(FRACTIONS.values()))), rel=1e-12)
    joined = with_quantiles(df.groupBy("g").count(), df, ["g"], "v", {"median": 0.5})
    assert {x.g: x.median for x in joined.collect()} == {g: found.get(g, (0, None))[1] for g in values}
    assert group_quantiles(df.limit(0), ["g"], "v", FRACTIONS).count() == 0


def test_density_equals_the_direct_sum(spark):
    r = np.random.default_rng(2)
    values = {"a": r.normal(size=900), "b": r.normal(3, 2, 50), "same": np.ones(5), "one": np.array([2.0])}
    rows = [("f", g, float(v)) for g, vs in values.items() for v in vs] + [("f", "a", None)]
    found = kernel_density(spark.createDataFrame(rows, "feature string, g string, v double"), ["feature"], ["g"], "v", 40).collect()
    everything = np.concatenate(list(values.values()))
    grid = np.linspace(everything.min(), everything.max(), 40)
    assert len(found) == 160
    for x in found:
        v = values[x.g]
        assert x.x == pytest.approx(grid[x.point])
        if len(v) < 2 or v.std() == 0:
            assert x.density is None
        else:
            h = v.std(ddof=1) * len(v) ** -0.2
            assert x.density == pytest.approx(np.exp(-0.5 * ((grid[x.point] - v) / h) ** 2).sum() / (len(v) * h * np.sqrt(2 * np.pi)))
