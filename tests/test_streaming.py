"""Streams must equal their batch twins and survive a restart."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from metricforge.plans import feed
from metricforge.streaming import metrics as streams


def _sorted(df, key):
    return [tuple(r) for r in df.orderBy(*key).collect()]


@pytest.fixture(scope="module")
def split_input(spark, data_dir, tmp_path_factory):
    """The sf0.001 feed and message tables as three files in arrival order.

    Rows of the last two hours of a file are moved to the next file (late
    arrivals), and rows of its last three hours are also redelivered in the
    next file (copies arriving in a later trigger)."""
    src = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path_factory.mktemp("split"))
    for name in ("feed_actions", "message_actions"):
        pdf = pd.read_parquet(f"{src}/{name}.parquet").sort_values("time").reset_index(drop=True)
        cuts = pdf["time"].quantile([1 / 3, 2 / 3]).tolist()
        part = np.searchsorted(np.array(cuts, dtype="datetime64[us]"), pdf["time"].to_numpy(dtype="datetime64[us]"))
        os.makedirs(f"{out}/{name}.parquet")
        late = np.zeros(len(pdf), dtype=bool)
        copies = []
        for k, cut in enumerate(cuts):
            t = pdf["time"]
            late |= (part == k) & (t >= cut - pd.Timedelta(hours=2))
            copies.append(pdf[(part == k) & (t >= cut - pd.Timedelta(hours=3))])
        for k in range(3):
            rows = pdf[((part == k) & ~late) | ((part == k - 1) & late)]
            if k > 0:
                rows = pd.concat([rows, copies[k - 1]])
            rows.to_parquet(f"{out}/{name}.parquet/part-{k}.parquet", index=False)
    return out


def test_stream_bucket_metrics_equal_batch_and_restart(spark, split_input, tmp_path):
    kw = dict(checkpoint=str(tmp_path / "ck"), sink=str(tmp_path / "out"), max_files=1)
    got = streams.stream_bucket_metrics(spark, split_input, **kw)
    batch = feed.bucket_metrics(spark, split_input).where(F.col("likes") + F.col("views") > 0) \
        .select("ts", "feed_users", "likes", "views", "ctr")
    assert _sorted(got, ["ts"]) == _sorted(batch, ["ts"])
    again = streams.stream_bucket_metrics(spark, split_input, **kw)
    assert _sorted(again, ["ts"]) == _sorted(batch, ["ts"])


def test_stream_combined_metrics_equal_batch(spark, split_input, tmp_path):
    got = streams.stream_combined_metrics(spark, split_input, checkpoint=str(tmp_path / "ck"),
                                          sink=str(tmp_path / "out"), max_files=1)
    batch = feed.bucket_metrics(spark, split_input).where(F.col("likes") + F.col("views") + F.col("messages") > 0)
    assert _sorted(got, ["ts"]) == _sorted(batch, ["ts"])


def test_stream_approx_users_within_bound(spark, split_input, tmp_path):
    got = streams.stream_approx_bucket_users(spark, split_input, checkpoint=str(tmp_path / "ck"),
                                             sink=str(tmp_path / "out"), max_files=1)
    exact = streams.stream_bucket_metrics(spark, split_input, checkpoint=str(tmp_path / "ck2"),
                                          sink=str(tmp_path / "out2"), max_files=1)
    j = got.alias("a").join(exact.alias("b"), "ts")
    assert j.count() == exact.count() == got.count()
    assert j.where(F.abs(F.col("a.feed_users") - F.col("b.feed_users")) > 0.05 * F.col("b.feed_users")).count() == 0
    assert j.where((F.col("a.likes") != F.col("b.likes")) | (F.col("a.views") != F.col("b.views"))).count() == 0


def test_stream_alerts_equal_flagged_batch_rows(spark, split_input, tmp_path):
    got = streams.stream_alerts(spark, split_input, base=str(tmp_path / "alerts"), max_files=1)
    batch = feed.bucket_anomaly_bands(spark, split_input).where("flagged").select("metric", "ts", "value", "top",
                                                                                 "bottom")
    cols = ["metric", "ts", "value", "top", "bottom"]
    rnd = lambda rows: [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]
    assert rnd(_sorted(got.select(*cols), ["metric", "ts"])) == rnd(_sorted(batch, ["metric", "ts"]))
    again = streams.stream_alerts(spark, split_input, base=str(tmp_path / "alerts"), max_files=1)
    assert again.count() == got.count()
    outbox = spark.read.parquet(str(tmp_path / "alerts" / "outbox"))
    assert _sorted(outbox.select(*cols), ["metric", "ts"]) == _sorted(got.select(*cols), ["metric", "ts"])


def test_alerts_cover_an_outage_between_two_batches(spark, tmp_path):
    # one made-up row a minute for two days, a file for each day
    minute = np.arange(2 * 1440)
    rows = pd.DataFrame({"user_id": minute % 30, "post_id": 1, "reciever_id": 1, "action": np.where(minute % 2, "like", "view"),
                         "time": pd.Timestamp("2023-06-01", tz="UTC") + pd.to_timedelta(minute, unit="min"),
                         "gender": 0, "age": 30, "os": "iOS", "exp_group": 0})
    rows = rows.astype({"time": "datetime64[us, UTC]", "gender": "int32", "age": "int32", "exp_group": "int32"})
    # the first batch closes the buckets of its first 17 hours; nothing arrives an hour either way
    closed = pd.Timestamp("2023-06-01 17:00", tz="UTC")
    rows = rows[(rows["time"] < closed - pd.Timedelta("1h")) | (rows["time"] >= closed + pd.Timedelta("1h"))]
    for name, other in (("feed_actions", ["reciever_id"]), ("message_actions", ["post_id", "action", "exp_group"])):
        os.makedirs(tmp_path / f"{name}.parquet")
        for day, part in rows.drop(columns=other).groupby(rows["time"].dt.day):
            part.to_parquet(tmp_path / f"{name}.parquet" / f"part-{day}.parquet", index=False)
    folder = str(tmp_path)
    got = streams.stream_alerts(spark, folder, base=str(tmp_path / "alerts"), max_files=1).select("metric", "ts")
    batch = feed.bucket_anomaly_bands(spark, folder).where("flagged").select("metric", "ts")
    during = F.abs(F.unix_seconds("ts") - int(closed.timestamp())) <= 3600
    assert batch.where(during).count() > 0
    assert _sorted(got, ["metric", "ts"]) == _sorted(batch, ["metric", "ts"])
    sent = spark.read.parquet(str(tmp_path / "alerts" / "outbox"))
    assert sent.count() == batch.count()
    assert sent.where(during).count() == batch.where(during).count()


def test_incremental_rollup_equals_batch(spark, split_input, tmp_path):
    got = streams.incremental_daily_rollup(spark, split_input, base=str(tmp_path / "roll"), max_files=1)
    batch = feed.activity_slices(spark.read.parquet(f"{split_input}/feed_actions.parquet"),
                                 spark.read.parquet(f"{split_input}/message_actions.parquet"))
    assert _sorted(got, ["event_date", "metric"]) == _sorted(batch, ["event_date", "metric"])
    again = streams.incremental_daily_rollup(spark, split_input, base=str(tmp_path / "roll"), max_files=1)
    assert _sorted(again, ["event_date", "metric"]) == _sorted(batch, ["event_date", "metric"])


def test_bucket_streams_hold_only_rows_of_open_buckets(spark, split_input, tmp_path):
    seen = []
    streams.run_buckets(spark, split_input, streams.PRODUCTS, streams._bucket_agg, lambda df, epoch: seen.append(df.count()),
                        str(tmp_path / "ck"), str(tmp_path / "open"), max_files=1)
    assert len(seen) == 3 and min(seen) > 0
    rows = spark.read.parquet(str(tmp_path / "open" / "0"))
    first, last = rows.agg(F.min(F.unix_seconds("time")), F.max(F.unix_seconds("time"))).first()
    assert last - first < 12 * 3600
    assert rows.count() == rows.distinct().count() < 0.1 * spark.read.parquet(f"{split_input}/feed_actions.parquet").count()
    # nothing is left as state of operators, which would hold every row of a batch in memory
    assert not (tmp_path / "ck" / "state").exists()
