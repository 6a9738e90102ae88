"""A/A and A/B analysis of feed CTR by experiment group."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricforge.functions.columns import equal_width_bin
from metricforge.functions.stats import chi_square_p, unit_uniform
from metricforge.functions.timecols import utc_date, week_start
from metricforge.operators.activity import between_dates
from metricforge.operators.experiments import (
    group_moments, mann_whitney, pair_moments, user_ctr, welch_columns,
)
from metricforge.operators.indexing import dense_index
from metricforge.operators.quantiles import with_quantiles
from metricforge.sources.tables import load

TEST_PERIOD = (dt.date(2023, 6, 12), dt.date(2023, 6, 18))
AA_PERIOD = (dt.date(2023, 6, 5), dt.date(2023, 6, 11))
LINEARIZED_PAIRS = [(0, 3), (1, 2)]
TEST_COLUMNS = ["test", "n_control", "n_treatment", "mean_control", "mean_treatment", "statistic", "df", "p_value"]


def _users(spark, folder, period=None, by=None):
    feed = load(spark, folder, "feed_actions")
    if period is not None:
        feed = between_dates(feed, "time", *period)
    return user_ctr(feed, by)


def experiment_group_summary(spark: SparkSession, folder: str, period: tuple | None = None) -> DataFrame:
    """Per experiment group: users, likes, views, ratio CTR, and mean and
    median of the users' CTR (fractions)."""
    users = _users(spark, folder, period)
    groups = users.groupBy("exp_group").agg(
        F.count_distinct("user_id").alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views"),
        F.when(F.sum("views") != 0, F.sum("likes") / F.sum("views")).alias("ratio_ctr"), F.avg("ctr").alias("mean_ctr"))
    return with_quantiles(groups, users, ["exp_group"], "ctr", {"median_ctr": 0.5})


def _side(users: DataFrame, control: int, treatment: int) -> DataFrame:
    return (users.where(F.col("exp_group").isin(control, treatment))
            .withColumn("side", F.when(F.col("exp_group") == control, F.lit("a")).otherwise(F.lit("b"))))


def _welch_row(name: str, sided: DataFrame, value: str) -> DataFrame:
    m = sided.groupBy().agg(
        F.count(F.when(F.col("side") == "a", F.col(value))).alias("n_a"),
        F.avg(F.when(F.col("side") == "a", F.col(value))).alias("mean_a"),
        F.var_samp(F.when(F.col("side") == "a", F.col(value))).alias("var_a"),
        F.count(F.when(F.col("side") == "b", F.col(value))).alias("n_b"),
        F.avg(F.when(F.col("side") == "b", F.col(value))).alias("mean_b"),
        F.var_samp(F.when(F.col("side") == "b", F.col(value))).alias("var_b"))
    t, df, p = welch_columns()
    return m.select(F.lit(name).alias("test"), F.col("n_a").alias("n_control"), F.col("n_b").alias("n_treatment"),
                    F.col("mean_a").alias("mean_control"), F.col("mean_b").alias("mean_treatment"),
                    t.alias("statistic"), df.alias("df"), p.alias("p_value"))


def experiment_report(spark: SparkSession, folder: str, control: int = 1, treatment: int = 2,
                      period: tuple = TEST_PERIOD) -> DataFrame:
    """A/B report of feed CTR between a control and a treatment group:
    Welch and Mann-Whitney tests of user CTR and a Welch test of linearised
    likes (likes - R * views with the control's ratio R)."""
    users = _side(_users(spark, folder, period), control, treatment).cache()
    welch_ctr = _welch_row("welch_ctr", users, "ctr")
    mw = mann_whitney(users.withColumn("_k", F.lit(1)), ["_k"], "ctr", spark.range(1).select(F.lit(1).alias("_k")))
    means = users.groupBy().agg(F.avg(F.when(F.col("side") == "a", F.col("ctr"))).alias("mean_control"),
                                F.avg(F.when(F.col("side") == "b", F.col("ctr"))).alias("mean_treatment"))
    mw_row = mw.join(means.withColumn("_k", F.lit(1)), "_k").select(
        F.lit("mann_whitney_ctr").alias("test"), F.col("n_a").alias("n_control"), F.col("n_b").alias("n_treatment"),
        "mean_control", "mean_treatment", "statistic", F.lit(None).cast("double").alias("df"), "p_value")
    ratio = users.where(F.col("side") == "a").agg(
        F.when(F.sum("views") != 0, F.sum("likes") / F.sum("views")).alias("r"))
    lin = _linearize(users, ratio)
    return welch_ctr.unionByName(mw_row).unionByName(_welch_row("welch_linearized", lin, "lin"))


def _linearize(users: DataFrame, ratio: DataFrame) -> DataFrame:
    """likes - R * views, with the control's R taken as a literal (one scalar)."""
    r = ratio.first()["r"]
    return users.withColumn("lin", F.col("likes") - F.lit(r) * F.col("views"))


def group_pair_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Welch and Mann-Whitney CTR tests for every pair of groups in every
    Monday-to-Sunday week, in one job."""
    feed = load(spark, folder, "feed_actions").withColumn("week_start", week_start(utc_date("time")))
    users = user_ctr(feed, ["week_start"]).cache()
    mom = group_moments(users, ["week_start", "exp_group"], "ctr")
    pairs = pair_moments(mom, ["week_start"], "exp_group")
    t, _, p = welch_columns()
    welch_rows = pairs.select("week_start", "group_a", "group_b", F.lit("welch").alias("test"),
                              F.col("n_a"), F.col("n_b"), t.alias("statistic"), p.alias("p_value"))
    pair_keys = pairs.select("week_start", "group_a", "group_b")
    a = users.join(pair_keys.withColumnRenamed("group_a", "exp_group"), ["week_start", "exp_group"]) \
        .select("week_start", F.col("exp_group").alias("group_a"), "group_b", F.lit("a").alias("side"), "ctr")
    b = users.join(pair_keys.withColumnRenamed("group_b", "exp_group"), ["week_start", "exp_group"]) \
        .select("week_start", "group_a", F.col("exp_group").alias("group_b"), F.lit("b").alias("side"), "ctr")
    mw = mann_whitney(a.unionByName(b), ["week_start", "group_a", "group_b"], "ctr", pair_keys)
    mw_rows = mw.select("week_start", "group_a", "group_b", F.lit("mann_whitney").alias("test"),
                        "n_a", "n_b", "statistic", "p_value")
    return welch_rows.unionByName(mw_rows)


def linearized_likes_test(spark: SparkSession, folder: str, pairs: list[tuple[int, int]] = LINEARIZED_PAIRS,
                          period: tuple = TEST_PERIOD) -> DataFrame:
    """Welch test of linearised likes for each (control, treatment) pair,
    with the control's likes / views ratio used in both arms."""
    users = _users(spark, folder, period).cache()
    pair_df = spark.createDataFrame(pairs, "control int, treatment int")
    ratios = users.groupBy("exp_group").agg(
        F.when(F.sum("views") != 0, F.sum("likes") / F.sum("views")).alias("ratio_control"))
    pr = pair_df.join(ratios.withColumnRenamed("exp_group", "control"), "control")
    arms = (pr.select("control", "treatment", "ratio_control", F.col("control").alias("exp_group"),
                      F.lit("a").alias("side"))
            .unionByName(pr.select("control", "treatment", "ratio_control", F.col("treatment").alias("exp_group"),
                                   F.lit("b").alias("side"))))
    vals = users.join(arms, "exp_group").withColumn(
        "lin", F.col("likes") - F.col("ratio_control") * F.col("views"))
    keys = ["control", "treatment", "ratio_control"]
    m = vals.groupBy(*keys).agg(
        *[f(F.when(F.col("side") == s, F.col("lin"))).alias(f"{n}_{s}")
          for s in ("a", "b") for n, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))])
    t, df, p = welch_columns()
    return m.select("control", "treatment", "ratio_control", F.col("n_a").alias("n_control"),
                    F.col("n_b").alias("n_treatment"), F.col("mean_a").alias("mean_control"),
                    F.col("mean_b").alias("mean_treatment"), t.alias("statistic"), p.alias("p_value"))


def ctr_poisson_bootstrap(spark: SparkSession, folder: str, control: int = 1, treatment: int = 2,
                          period: tuple = TEST_PERIOD, replicates: int = 2000, seed: int = 42) -> DataFrame:
    """Poisson bootstrap of the groups' ratio CTR and of their difference.

    Each user has an independent Poisson(1) weight in each replicate.  Users of a group with equal likes and
    views form a class, whose total weight is one Poisson draw around its number of users.  So the
    work is classes x replicates, and a task returns one row for each replicate.
    Draws depend on the seed and the class alone.
    """
    users = _side(_users(spark, folder, period), control, treatment)
    classes = users.groupBy("side", "likes", "views").agg(F.count("*").alias("n")).cache()
    columns = ["likes_a", "views_a", "likes_b", "views_b"]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((replicates, 4), np.int64)
        for batch in batches:
            for side, likes, views, n in zip(*(batch.column(c).to_pylist() for c in ("side", "likes", "views", "n"))):
                place = 0 if side == "a" else 2
                weights = np.random.default_rng([seed, place, likes, views]).poisson(n, replicates)
                sums[:, place:place + 2] += weights[:, None] * np.array([likes, views])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(replicates)), *map(pa.array, sums.T)], names=["rep", *columns])

    sums = classes.mapInArrow(draw, "rep long, " + ", ".join(f"{c} long" for c in columns)).groupBy("rep").agg(*[F.sum(c).alias(c) for c in columns])
    boot = sums.select(
        F.try_divide("likes_a", "views_a").alias("control"),
        F.try_divide("likes_b", "views_b").alias("treatment")
    ).withColumn("difference", F.col("treatment") - F.col("control"))
    full = classes.groupBy().agg(
        *[F.sum(F.when(F.col("side") == s, F.col(c) * F.col("n"))).alias(f"{c}_{s}") for s in ("a", "b") for c in ("likes", "views")])
    full = full.select(F.try_divide("likes_a", "views_a").alias("control"),
                       F.try_divide("likes_b", "views_b").alias("treatment")) \
               .withColumn("difference", F.col("treatment") - F.col("control"))
    series = ["control", "treatment", "difference"]
    stats = boot.agg(*[F.struct(F.count(s).alias("replicates"), F.avg(s).alias("boot_mean"),
                                F.percentile(s, 0.025).alias("boot_lo"),
                                F.percentile(s, 0.975).alias("boot_hi")).alias(s) for s in series])
    f = full.first()
    st = stats.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("series"), F.lit(f[s]).cast("double").alias("ctr"), F.col(f"{s}.*"))
        for s in series])).alias("r"))
    return st.select("r.series", "r.ctr", "r.replicates", "r.boot_mean", "r.boot_lo", "r.boot_hi")


def aa_split_check(spark: SparkSession, folder: str, group_a: int = 2, group_b: int = 3,
                   period: tuple = AA_PERIOD, reps: int = 10000, size: int = 500, alpha: float = 0.05,
                   seed: int = 42) -> DataFrame:
    """A/A check: share of replicates whose Welch test between ``size`` users
    drawn with replacement from each group has p < ``alpha``.

    Users get a dense index per group (partition offsets, no single-task
    ranking); each of reps x size draws per group hashes (seed, group, draw)
    to an index and is joined to its user's CTR.  The work is
    reps x size x 2 rows whatever the input size.
    """
    users = (_users(spark, folder, period).where(F.col("ctr").isNotNull()
                                                 & F.col("exp_group").isin(group_a, group_b))
             .select("exp_group", "user_id", "ctr"))
    # numbered in the order of a seeded hash, wherever the rows lie
    order = [F.xxhash64(F.lit(seed), "user_id"), F.col("user_id")]
    users = users.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = dense_index(users, "exp_group", "idx").checkpoint()
    sizes = {r["exp_group"]: r["n"] for r in indexed.groupBy("exp_group").agg(F.count("*").alias("n")).collect()}
    n_a, n_b = sizes.get(group_a, 0), sizes.get(group_b, 0)
    draws = spark.range(reps * size).select((F.col("id") / size).cast("long").alias("rep"), F.col("id").alias("draw"))
    draws = draws.withColumn("exp_group", F.explode(F.array(F.lit(group_a), F.lit(group_b))))
    n_of = F.when(F.col("exp_group") == group_a, F.lit(n_a)).otherwise(F.lit(n_b))
    draws = draws.withColumn("idx", F.floor(unit_uniform(F.lit(seed), F.col("exp_group"), F.col("draw")) * n_of)
                             .cast("long"))
    picked = draws.join(indexed.select("exp_group", "idx", "ctr"), ["exp_group", "idx"])
    m = picked.groupBy("rep").agg(
        *[f(F.when(F.col("exp_group") == g, F.col("ctr"))).alias(f"{n}_{s}")
          for s, g in (("a", group_a), ("b", group_b)) for n, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))])
    _, _, p = welch_columns()
    tested = m.withColumn("p", p)
    share = tested.agg(F.avg(F.when(F.col("p") < alpha, 1.0).otherwise(0.0)).alias("share"))
    return share.select(F.lit(group_a).alias("group_a"), F.lit(group_b).alias("group_b"),
                        F.lit(reps).cast("long").alias("reps"), F.lit(n_a).cast("long").alias("n_a"),
                        F.lit(n_b).cast("long").alias("n_b"), "share")


def user_ctr_histogram(spark: SparkSession, folder: str, bins: int = 20, period: tuple | None = None) -> DataFrame:
    """Equal-width histogram of user CTR per experiment group, on edges shared
    by all groups; empty bins included."""
    everyone = _users(spark, folder, period).select("exp_group", "ctr").cache()
    users = everyone.where(F.col("ctr").isNotNull())
    r = users.agg(F.min("ctr").alias("lo"), F.max("ctr").alias("hi")).first()
    lo, hi = r["lo"], r["hi"]
    counts = (users.select("exp_group", equal_width_bin("ctr", F.lit(lo), F.lit(hi), bins).alias("bin"))
              .groupBy("exp_group", "bin").agg(F.count("*").alias("users")))
    groups = everyone.select("exp_group").distinct()
    grid = groups.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    width = (F.lit(hi) - F.lit(lo)) / bins if lo is not None else F.lit(None)
    out = grid.join(counts, ["exp_group", "bin"], "left")
    return out.select("exp_group", "bin", (F.col("bin") * width + F.lit(lo)).alias("lo"),
                      F.when(F.col("bin") == bins - 1, F.lit(hi)).otherwise((F.col("bin") + 1) * width + F.lit(lo))
                      .alias("hi"),
                      F.coalesce(F.col("users"), F.lit(0).cast("long")).alias("users"))


def experiment_split_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly users per experiment group against an even split, with a chi-square test."""
    feed = load(spark, folder, "feed_actions").where(F.col("exp_group").isNotNull())
    users = feed.select(week_start(utc_date("time")).alias("week_start"), "exp_group", "user_id").distinct()
    counts = users.groupBy("week_start", "exp_group").agg(F.count("*").alias("users"))
    # one row per week and group from here on
    counts = counts.withColumn("groups", F.collect_set("exp_group").over(Window.partitionBy()))
    weeks = counts.groupBy("week_start").agg(
        F.map_from_entries(F.collect_list(F.struct("exp_group", "users"))).alias("held"),
        F.sum("users").alias("total"), F.first("groups").alias("groups"))
    rows = weeks.select("week_start", "total", F.size("groups").alias("n"), "held", F.explode("groups").alias("exp_group"))
    rows = rows.withColumn("users", F.coalesce(F.col("held")[F.col("exp_group")], F.lit(0)).cast("long"))
    expected = F.col("total") / F.col("n")
    gap = F.sum((F.col("users") - expected) ** 2 / expected).over(Window.partitionBy("week_start"))
    rows = rows.withColumn("statistic", F.when(F.col("n") > 1, gap))
    return rows.select("week_start", "exp_group", "users", expected.alias("expected"),
                       (F.col("users") / F.col("total")).alias("share"), "statistic",
                       chi_square_p("statistic", F.col("n") - 1).alias("p_value"))
