"""Experiment jobs against direct pandas computations on the same users."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from metricforge.functions.stats import chi_square_p
from metricforge.plans import experiments
from metricforge.sources.tables import load


def _users(spark, folder, start=None, end=None):
    feed = load(spark, folder, "feed_actions").toPandas().drop_duplicates()
    feed["date"] = feed["time"].dt.tz_convert("UTC").dt.date if feed["time"].dt.tz is not None \
        else feed["time"].dt.date
    if start is not None:
        feed = feed[(feed["date"] >= start) & (feed["date"] <= end)]
    g = feed.groupby(["exp_group", "user_id"])["action"]
    u = pd.DataFrame({"likes": g.apply(lambda a: (a == "like").sum()), "views": g.apply(lambda a: (a == "view").sum())})
    u = u.reset_index()
    u["ctr"] = np.where(u["views"] > 0, u["likes"] / u["views"].where(u["views"] > 0, 1), np.nan)
    return u, feed


def _mw(a, b):
    pooled = pd.Series(np.concatenate([a, b]))
    ranks = pooled.rank(method="average").to_numpy()
    na, nb = len(a), len(b)
    u = ranks[:na].sum() - na * (na + 1) / 2
    n = na + nb
    ties = pooled.value_counts().to_numpy()
    var = na * nb / 12 * ((n + 1) - (ties ** 3 - ties).sum() / (n * (n - 1)))
    z = (abs(u - na * nb / 2) - 0.5) / math.sqrt(var)
    return u, min(1.0, math.erfc(z / math.sqrt(2)))


def test_experiment_report_matches_pandas(spark, sf001):
    start, end = experiments.TEST_PERIOD
    u, _ = _users(spark, sf001, start, end)
    got = {r["test"]: r for r in experiments.experiment_report(spark, sf001).collect()}
    c, t = u[u.exp_group == 1], u[u.exp_group == 2]
    a, b = c["ctr"].dropna().to_numpy(), t["ctr"].dropna().to_numpy()
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    assert math.isclose(got["welch_ctr"]["statistic"], (b.mean() - a.mean()) / math.sqrt(va + vb), rel_tol=1e-9)
    assert math.isclose(got["welch_ctr"]["df"], (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1)),
                        rel_tol=1e-9)
    ustat, p = _mw(a, b)
    assert got["mann_whitney_ctr"]["statistic"] == ustat
    assert math.isclose(got["mann_whitney_ctr"]["p_value"], p, rel_tol=1e-9)
    r = c["likes"].sum() / c["views"].sum()
    lin_c = (c["likes"] - r * c["views"]).to_numpy()
    assert abs(got["welch_linearized"]["mean_control"]) < 1e-12
    assert got["welch_linearized"]["n_control"] == len(lin_c)


def test_group_pair_tests_cover_all_pairs(spark, sf001):
    got = experiments.group_pair_tests(spark, sf001)
    per_week = got.groupBy("week_start", "test").count().collect()
    assert all(r["count"] == 6 for r in per_week)
    assert got.where("group_a >= group_b").count() == 0


def test_bootstrap_is_seeded_and_brackets_ctr(spark, sf001):
    a = experiments.ctr_poisson_bootstrap(spark, sf001, replicates=300, seed=5).orderBy("series").collect()
    b = experiments.ctr_poisson_bootstrap(spark, sf001, replicates=300, seed=5).orderBy("series").collect()
    assert a == b
    for r in a:
        assert r["replicates"] == 300
        if r["series"] != "difference":
            assert r["boot_lo"] <= r["ctr"] <= r["boot_hi"]
        assert abs(r["boot_mean"] - r["ctr"]) <= 0.1 * (r["boot_hi"] - r["boot_lo"]) + 1e-12


def test_aa_check_is_seeded_and_a_fraction(spark, sf001):
    a = experiments.aa_split_check(spark, sf001, reps=400, size=50, seed=3).first()
    b = experiments.aa_split_check(spark, sf001, reps=400, size=50, seed=3).first()
    assert a == b and 0.0 <= a["share"] <= 1.0 and a["reps"] == 400


def test_user_ctr_histogram_counts_users(spark, sf001):
    h = experiments.user_ctr_histogram(spark, sf001)
    u, _ = _users(spark, sf001)
    total = h.agg(F.sum("users")).first()[0]
    assert total == u["ctr"].notna().sum()
    assert h.groupBy("exp_group").count().where("count <> 20").count() == 0


def test_group_pair_statistics_match_pandas(spark, sf001):
    import datetime as dt

    start = dt.date(2023, 6, 5)
    u, _ = _users(spark, sf001, start, start + dt.timedelta(days=6))
    got = {r["test"]: r for r in experiments.group_pair_tests(spark, sf001)
           .where((F.col("week_start") == F.lit(start)) & (F.col("group_a") == 1) & (F.col("group_b") == 2)).collect()}
    a = u[u.exp_group == 1]["ctr"].dropna().to_numpy()
    b = u[u.exp_group == 2]["ctr"].dropna().to_numpy()
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    assert math.isclose(got["welch"]["statistic"], (b.mean() - a.mean()) / math.sqrt(va + vb), rel_tol=1e-9)
    ustat, p = _mw(a, b)
    assert got["mann_whitney"]["statistic"] == ustat
    assert math.isclose(got["mann_whitney"]["p_value"], p, rel_tol=1e-9)
    assert (got["welch"]["n_a"], got["welch"]["n_b"]) == (len(a), len(b))


def test_linearized_control_mean_is_zero(spark, sf001):
    start, end = experiments.TEST_PERIOD
    u, _ = _users(spark, sf001, start, end)
    for r in experiments.linearized_likes_test(spark, sf001).collect():
        c = u[u.exp_group == r["control"]]
        assert abs(r["mean_control"]) < 1e-12
        assert math.isclose(r["ratio_control"], c["likes"].sum() / c["views"].sum(), rel_tol=1e-12)
        assert r["n_control"] == len(c)


def test_mann_whitney_p_is_null_where_undefined(spark):
    from metricforge.operators.experiments import mann_whitney

    rows = [("tied", s, 1.0) for s in "aabb"] + [("one side", "a", float(i)) for i in range(4)]
    rows += [("apart", "a", float(i)) for i in range(9)] + [("apart", "b", float(i + 20)) for i in range(9)]
    found = {r.k: r for r in mann_whitney(spark.createDataFrame(rows, "k string, side string, v double"), ["k"], "v").collect()}
    assert found["tied"].p_value is None and found["one side"].p_value is None
    assert found["apart"].statistic == 0 and found["apart"].p_value < 0.001


def test_aa_share_does_not_depend_on_partitions(spark, sf001):
    def share(partitions):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            return experiments.aa_split_check(spark, sf001, reps=200, size=50).first()["share"]
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)

    assert share("3") == share("8")


def test_split_balance_laws(spark, sf001):
    got = experiments.experiment_split_balance(spark, sf001).toPandas()
    for _, week in got.groupby("week_start"):
        gap = ((week.users - week.users.mean()) ** 2 / week.users.mean()).sum()
        assert np.isclose(week.share.sum(), 1) and np.allclose(week.statistic, gap)
    # tail of the chi-square distribution, from its tables
    p = spark.range(1).select(chi_square_p(F.lit(7.815), F.lit(3)), chi_square_p(F.lit(0.0), F.lit(3))).first()
    assert abs(p[0] - 0.05) < 1e-4 and p[1] == 1
