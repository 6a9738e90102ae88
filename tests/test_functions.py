import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from metricforge.functions.columns import equal_width_bin, position_class
from metricforge.functions.stats import poisson1_from_uniform, welch
from metricforge.operators.activity import age_band
from metricforge.operators.experiments import mann_whitney
from metricforge.operators.features import right_closed_bins
from metricforge.operators.indexing import dense_index
from metricforge.operators.prefix import running_totals
from metricforge.operators.timeseries import iqr_bands
from metricforge.sources.tables import decimal_comma


def test_decimal_comma(spark):
    df = spark.createDataFrame([("12,5",), ("133406",), ("1816,61",), ("abc",), (None,), ("1,2,3",)], "t string")
    got = [r[0] for r in df.select(decimal_comma("t")).collect()]
    assert got == [12.5, 133406.0, 1816.61, None, None, None]


def test_age_band_edges(spark):
    df = spark.createDataFrame([(9,), (10,), (59,), (60,), (None,)], "age int")
    assert [r[0] for r in df.select(age_band("age")).collect()] == ["-10", "10-19", "50-59", "60+", None]


def test_position_class(spark):
    df = spark.createDataFrame([(1, 1), (5, 5), (3, 5)], "f int, t int")
    assert [r[0] for r in df.select(position_class("f", "t")).collect()] == ["first", "last", "other"]


def test_ring_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2500.0,), (3500.0,)], "d double")
    assert [r[0] for r in df.select(F.bround(F.col("d") / 1000, 0)).collect()] == [2.0, 4.0]


def test_equal_width_bin_matches_numpy_histogram(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=400), np.linspace(-1, 1, 21), [0.1 * 3, 0.7]])
    lo, hi, bins = float(vals.min()), float(vals.max()), 20
    df = spark.createDataFrame(pd.DataFrame({"v": vals}))
    got = np.array([r[0] for r in df.select(equal_width_bin("v", F.lit(lo), F.lit(hi), bins)).collect()])
    counts = np.bincount(got, minlength=bins)
    expected, _ = np.histogram(vals, bins=bins, range=(lo, hi))
    assert counts.tolist() == expected.tolist()


def test_equal_width_bin_constant_column(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    assert [r[0] for r in df.select(equal_width_bin("v", F.lit(2.0), F.lit(2.0), 5)).collect()] == [0, 0]


def test_right_closed_bins_worked_case(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)], "v double")
    got = [r["v_bin"] for r in right_closed_bins(df, ["v"], 5).orderBy("v").collect()]
    assert got == [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4]


def test_welch_worked_case(spark):
    a, b = [1.0, 2, 3, 4, 5], [2.0, 4, 6, 8, 10]
    df = spark.createDataFrame([(len(a), float(np.mean(a)), float(np.var(a, ddof=1)),
                                 len(b), float(np.mean(b)), float(np.var(b, ddof=1)))],
                               "na long, ma double, va double, nb long, mb double, vb double")
    t, d, p = welch(F.col("na"), F.col("mb"), F.col("vb"), F.col("nb"), F.col("ma"), F.col("va"))
    r = df.select(t.alias("t"), d.alias("df"), p.alias("p")).first()
    assert math.isclose(r["t"], -1.897367, abs_tol=1e-6)
    assert math.isclose(r["df"], 5.882353, abs_tol=1e-6)
    assert math.isclose(r["p"], 0.107531, abs_tol=1e-6)


def test_welch_undefined_with_zero_variance(spark):
    df = spark.createDataFrame([(3, 1.0, 0.0, 3, 1.0, 0.0), (1, 1.0, None, 5, 2.0, 1.0)],
                               "na long, ma double, va double, nb long, mb double, vb double")
    t, d, p = welch(F.col("na"), F.col("ma"), F.col("va"), F.col("nb"), F.col("mb"), F.col("vb"))
    assert all(r[0] is None and r[1] is None for r in df.select(t, p).collect())


def test_mann_whitney_worked_case(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 2.0), ("b", 2.0), ("b", 3.0), ("b", 4.0), ("b", None)]
    df = spark.createDataFrame(rows, "side string, v double").withColumn("k", F.lit(1))
    r = mann_whitney(df, ["k"], "v").first()
    assert (r["n_a"], r["n_b"]) == (3, 3)
    assert r["statistic"] == 1.0
    sigma = math.sqrt(4.65)
    z = (abs(1.0 - 4.5) - 0.5) / sigma
    assert math.isclose(r["p_value"], math.erfc(z / math.sqrt(2)), rel_tol=1e-9)


def test_poisson_weights_have_unit_mean(spark):
    u = spark.range(200000).select((F.col("id") + 0.5) / 200000.0).toDF("u")
    r = u.select(poisson1_from_uniform("u").alias("w")).agg(F.avg("w"), F.var_pop("w")).first()
    assert abs(r[0] - 1.0) < 1e-3 and abs(r[1] - 1.0) < 1e-2


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"k": rng.permutation(500).astype(float), "v": rng.integers(0, 9, 500)})
    got = running_totals(spark.createDataFrame(pdf).repartition(7), "k", ["v"], descending=True, partitions=5)
    got = got.toPandas().sort_values("k", ascending=False)
    exp = pdf.sort_values("k", ascending=False)["v"].cumsum().to_numpy()
    assert got["cum_v"].to_numpy().tolist() == exp.tolist()


def test_dense_index_is_a_permutation_per_group(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), "id").repartition(6)
    got = dense_index(df, "g", "i").groupBy("g").agg(F.min("i"), F.max("i"), F.count_distinct("i"), F.count("*"))
    for r in got.collect():
        assert r[1] == 0 and r[2] == r[4] - 1 and r[3] == r[4]


def test_trailing_band_flags_spike(spark):
    vals = [10.0] * 19 + [100.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "ts long, value double").withColumn("m", F.lit("x"))
    out = iqr_bands(df, ["m"]).orderBy("ts").collect()
    assert out[-1]["top"] == 10.0 and out[-1]["bottom"] == 10.0 and out[-1]["flagged"]
    assert all(r["top"] is None for r in out[:11])
    centred = iqr_bands(df, ["m"], smooth="centered").orderBy("ts").collect()
    assert not centred[-1]["flagged"]


def test_mann_whitney_matches_ranks_in_memory(spark):
    rng = np.random.default_rng(11)
    rows = [(int(k), "a" if rng.random() < 0.5 else "b", float(rng.integers(0, 40))) for k in rng.integers(0, 3, 600)]
    rows += [(5, "a", 1.0), (6, "b", None)]
    df = spark.createDataFrame(rows, "k long, side string, v double")
    found = {r.k: r for r in mann_whitney(df, ["k"], "v", df.select("k").distinct()).collect()}
    for k, part in pd.DataFrame(rows, columns=["k", "side", "v"]).groupby("k"):
        part = part.dropna()
        ranks, a = part["v"].rank(), part["side"] == "a"
        assert (found[k].n_a, found[k].n_b) == (a.sum(), (~a).sum())
        if k < 3:
            assert found[k].statistic == pytest.approx(ranks[a].sum() - a.sum() * (a.sum() + 1) / 2) and 0 < found[k].p_value <= 1
        else:
            assert found[k].statistic is None and found[k].p_value is None
