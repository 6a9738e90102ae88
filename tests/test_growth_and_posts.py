"""Jobs on rows made up for the tests: several years of weeks, a hot post, calls at the edges of half hours."""

import collections
import datetime as dt
import random

from metricforge.plans.calls import call_load
from metricforge.plans.experiments import experiment_report
from metricforge.plans.feed import feed_weekly_report, messenger_weekly_report, metric_alerts
from metricforge.plans.growth import user_growth_weekly
from metricforge.plans.posts import post_performance

START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
FEED = "user_id long, post_id long, action string, time timestamp, gender int, age int, os string, exp_group int"


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_growth_over_several_years(spark, tmp_folder):
    r = random.Random(2)
    acts = [(u, START + dt.timedelta(days=r.choice([r.randrange(1300), 7 * (u % 170), 7 * (u % 170) + 7]))) for u in range(200) for _ in range(r.randint(1, 9))]
    write(spark, tmp_folder, "feed_actions", acts[::2] + acts[:4:2], "user_id long, time timestamp")
    write(spark, tmp_folder, "message_actions", acts[1::2], "user_id long, time timestamp")
    active = collections.defaultdict(set)
    for user, time in acts:
        active[(time - dt.timedelta(days=time.weekday())).date()].add(user)
    week, seen, before, want = min(active), set(), set(), []
    while week <= max(active):
        now = active.get(week, set())
        want.append((week, len(now), len(now - seen), len(now & before), len((now & seen) - before), len(before - now)))
        seen, before, week = seen | now, now, week + dt.timedelta(days=7)
    assert [tuple(x) for x in user_growth_weekly(spark, tmp_folder).orderBy("week_start").collect()] == want


def test_half_of_the_likes_of_a_hot_post(spark, tmp_folder):
    r = random.Random(4)
    rows = [(r.randrange(300), 1 if r.random() < 0.8 else r.randrange(2, 20), "like" if r.random() < 0.6 else "view",
             START + dt.timedelta(microseconds=r.choice([r.randrange(10 ** 12), 500 * 10 ** 9 + r.randrange(40)])), 1, 30, "iOS", i) for i in range(4000)]
    write(spark, tmp_folder, "feed_actions", rows + rows[:50], FEED)
    found = {x.post_id: x for x in post_performance(spark, tmp_folder).collect()}
    for post in {x[1] for x in rows}:
        mine = [x for x in rows if x[1] == post]
        likes = sorted(x[3] for x in mine if x[2] == "like")
        hours = (likes[(len(likes) + 1) // 2 - 1] - min(x[3] for x in mine)) / dt.timedelta(hours=1) if likes else None
        got = found.pop(post)
        assert (got.views, got.likes, got.likers) == (len(mine) - len(likes), len(likes), len({x[0] for x in mine if x[2] == "like"}))
        assert got.half_likes_hours == hours or abs(got.half_likes_hours - hours) < 1e-9
    assert not found


def test_load_at_the_edges_of_half_hours(spark, tmp_folder):
    def call(i, *events):
        return [(None, f"{i}.5", t, 1, verb, None, None, None) for t, verb in events]

    rows = (call(1, (0.0, "INFO"), (1800.0, "ABANDON")) + call(2, (1800.0, "INFO"), (1900.0, "CONNECT"), (7000.0, "COMPLETEAGENT"))
            + call(3, (1850.0, "INFO"), (1850.0, "ABANDON")) + call(4, (100.0, "CONNECT"), (50.0, "COMPLETEAGENT"))
            + call("x", (90000.0, "INFO")) + call(5, (9000.0, "INFO")))
    write(spark, tmp_folder, "call_events", rows, "row_id long, call_id string, time_id double, agent long, verb string, data string, "
          "call_duration double, queue_duration double")
    found = [tuple(x)[1:] for x in call_load(spark, tmp_folder).orderBy("start").collect()]
    assert found == [(2, 1850 / 1800, 0, 0.0), (1, 1.0, 1, 1700 / 1800), (1, 1.0, 1, 1.0), (1, 1600 / 1800, 1, 1600 / 1800), (0, 0.0, 0, 0.0), (0, 0.0, 0, 0.0)]


def test_empty_tables(spark, tmp_folder):
    write(spark, tmp_folder, "feed_actions", [], FEED)
    write(spark, tmp_folder, "message_actions", [], "user_id long, reciever_id long, time timestamp, gender int, age int, os string")
    for report in (feed_weekly_report, messenger_weekly_report, metric_alerts):
        assert report(spark, tmp_folder, outbox=tmp_folder + "/outbox").count() == 0
    tests = experiment_report(spark, tmp_folder).collect()
    assert sorted(r.test for r in tests) == ["mann_whitney_ctr", "welch_ctr", "welch_linearized"] and not any(r.p_value for r in tests)
    assert user_growth_weekly(spark, tmp_folder).count() == post_performance(spark, tmp_folder).count() == 0
