import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from metricforge.plans import feed
from tests.oracle import assert_same, sql_text


def test_feed_weekly_report_matches_sql(spark, sf001, tmp_folder):
    df = feed.feed_weekly_report(spark, sf001, outbox=tmp_folder + "/outbox")
    assert_same(df, sf001, sql_text("feed_weekly_report"))
    box = spark.read.parquet(tmp_folder + "/outbox")
    assert box.where("metric = 'digest'").count() == 1


def test_weekly_report_outbox_rerun_replaces(spark, sf001, tmp_folder):
    for _ in range(2):
        feed.feed_weekly_report(spark, sf001, outbox=tmp_folder + "/box")
    assert spark.read.parquet(tmp_folder + "/box").count() == 5


def test_approx_dau_within_five_percent(spark, sf001):
    exact = feed.daily_active_users(spark, sf001).withColumnRenamed("users", "exact")
    approx = feed.approx_daily_active_users(spark, sf001)
    j = exact.join(approx, ["date", "product"])
    assert j.count() == exact.count()
    assert j.where(F.abs(F.col("users") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    assert j.where((F.col("users") == 0) != (F.col("exact") == 0)).count() == 0


def test_retention_equals_a_count_over_sets(spark, sf001):
    parts = [pd.read_parquet(f"{sf001}/{t}.parquet", columns=["user_id", "time"]).assign(product=p)
             for t, p in (("feed_actions", "feed"), ("message_actions", "messenger"))]
    acts = pd.concat(parts)
    acts["d"] = acts["time"].dt.date
    first = acts.groupby("user_id")["d"].min()
    active = set(zip(acts["user_id"], acts["product"], acts["d"]))
    want = {}
    for date, users in first.groupby(first).groups.items():
        for product in ("feed", "messenger"):
            for day in (1, 7, 14):
                later = date + dt.timedelta(days=day)
                if later <= acts["d"].max():
                    want[date, product, day] = (len(users), sum((u, product, later) in active for u in users))
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in feed.feed_retention(spark, sf001).collect()}
    assert got == want
