"""Written side outputs: the alert outbox and the call quarantine table."""

import datetime as dt
import time

from pyspark.sql import functions as F

from metricforge.operators.calls import invalid_id
from metricforge.plans import calls, feed
from metricforge.sources.tables import load


def test_alert_rerun_replaces_its_outbox_entries(spark, sf001, tmp_folder):
    box = tmp_folder + "/outbox"
    as_of = dt.datetime(2023, 6, 28, 21, 0, tzinfo=dt.timezone.utc)
    first = feed.metric_alerts(spark, sf001, as_of=as_of, emit="all", outbox=box)
    feed.metric_alerts(spark, sf001, as_of=as_of, emit="all", outbox=box)
    sent = spark.read.parquet(box)
    assert sent.count() == first.count() == 6
    assert sent.where(F.size("series") == 0).count() == 0


def test_quarantine_table_holds_invalid_rows_unchanged(spark, sf001, tmp_folder):
    path = tmp_folder + "/quarantine"
    report = calls.call_log_quarantine(spark, sf001, table_path=path)
    raw = load(spark, sf001, "call_events")
    bad = raw.where(invalid_id())
    written = spark.read.parquet(path)
    assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, bad.collect()), key=str)
    assert report.agg(F.sum("rows")).first()[0] == bad.count()


def test_default_alert_window_ignores_the_local_time_zone(spark, sf001, tmp_folder, monkeypatch):
    def rows():
        got = feed.metric_alerts(spark, sf001, outbox=tmp_folder + "/outbox")
        return sorted(map(tuple, got.select("metric", F.unix_seconds("ts"), "value").collect()))

    here = rows()
    with monkeypatch.context() as m:
        m.setenv("TZ", "Asia/Tokyo")
        time.tzset()
        there = rows()
    time.tzset()
    assert here == there
