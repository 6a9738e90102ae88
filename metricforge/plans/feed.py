"""Feed and messenger jobs: daily slices, weekly digests, active users,
15-minute bucket metrics, anomaly bands and alerts.

Inputs are ``feed_actions`` (one row per view or like) and
``message_actions`` (one row per message).  Redelivered identical rows count
once everywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricforge.functions.timecols import floor_time, hour_minute, utc_date, utc_span
from metricforge.operators.activity import (
    count_action, date_range, distinct_events, last_days, latest_date, mode_from_counts, ratio_ctr,
    slice_label, user_mode_attributes,
)
from metricforge.operators.timeseries import fill_grid, gap_free_grid, iqr_bands, relative_change
from metricforge.session import job_folder
from metricforge.sources.sinks import write_daily, write_outbox
from metricforge.sources.tables import load

BUCKET_SECONDS = 900
# The six product metrics checked by the alerts, in report order.
ALERT_METRICS = ["feed_users", "likes", "views", "ctr", "messenger_users", "messages"]
ROLLUP_COLUMNS = ["event_date", "metric", "users", "likes", "views", "messages_sent",
                  "messages_received", "users_sent", "users_received"]


def _feed(spark, folder):
    return load(spark, folder, "feed_actions")


def _messages(spark, folder):
    return load(spark, folder, "message_actions")


# --------------------------------------------------------------------------- daily rollup

def activity_slices(feed: DataFrame, messages: DataFrame, users: str = "distinct",
                    attr_feed: DataFrame | None = None, attr_messages: DataFrame | None = None,
                    attr_counts: DataFrame | None = None) -> DataFrame:
    """Per date and demographic slice: users and summed per-user measures.

    Per user and UTC date: likes and views, messages sent and received,
    distinct receivers and senders.  Receive-only users count.  Each user's
    gender, OS and age are the most frequent non-null values over their own
    feed and sent-message rows; users with an unknown attribute are left out
    of that dimension.  ``users="sum"`` sums user ids instead of counting
    users (the behaviour of an older version of this report).  Attributes
    come from ``attr_feed``/``attr_messages`` when given (all rows of the
    users concerned), or from ready ``attr_counts`` (see
    ``attribute_counts``), for incremental recomputation of a few dates.
    """
    attr_feed = distinct_events(attr_feed) if attr_feed is not None else None
    attr_messages = distinct_events(attr_messages) if attr_messages is not None else None
    # The ids are never NULL; saying so before de-duplication keeps inferred
    # filters from giving each branch its own copy of the de-duplication.
    feed = distinct_events(feed.where(F.col("user_id").isNotNull())).withColumn("event_date", utc_date("time"))
    messages = distinct_events(messages.where(F.col("user_id").isNotNull() & F.col("reciever_id").isNotNull())) \
        .withColumn("event_date", utc_date("time"))

    zero = F.lit(0).cast("long")
    feed_u = (feed.groupBy("event_date", "user_id")
              .agg(count_action("like").alias("likes"), count_action("view").alias("views"))
              .select("event_date", "user_id", "likes", "views",
                      zero.alias("messages_sent"), zero.alias("users_sent"),
                      zero.alias("messages_received"), zero.alias("users_received")))
    # Each message counts once for its sender and once for its receiver: one
    # pass over the de-duplicated messages feeds both sides.
    sides = messages.select("event_date", F.explode(F.array(
        F.struct(F.col("user_id").alias("uid"), F.col("reciever_id").alias("other"), F.lit(True).alias("sent")),
        F.struct(F.col("reciever_id").alias("uid"), F.col("user_id").alias("other"), F.lit(False).alias("sent")),
    )).alias("m")).select("event_date", "m.*")
    side_u = (sides.groupBy("event_date", F.col("uid").alias("user_id"), "sent")
              .agg(F.count("*").alias("n"), F.count_distinct("other").alias("d")))
    msg_u = side_u.select(
        "event_date", "user_id", zero.alias("likes"), zero.alias("views"),
        F.when(F.col("sent"), F.col("n")).otherwise(0).alias("messages_sent"),
        F.when(F.col("sent"), F.col("d")).otherwise(0).alias("users_sent"),
        F.when(~F.col("sent"), F.col("n")).otherwise(0).alias("messages_received"),
        F.when(~F.col("sent"), F.col("d")).otherwise(0).alias("users_received"))
    measures = ["likes", "views", "messages_sent", "messages_received", "users_sent", "users_received"]
    per_user = (feed_u.unionByName(msg_u)
                .groupBy("event_date", "user_id")
                .agg(*[F.sum(m).alias(m) for m in measures]))

    if attr_counts is not None:
        modes = mode_from_counts(attr_counts)
    else:
        af = attr_feed if attr_feed is not None else feed
        am = attr_messages if attr_messages is not None else messages
        own = af.select("user_id", "gender", "age", "os").unionByName(am.select("user_id", "gender", "age", "os"))
        modes = user_mode_attributes(own)
    attrs = modes.select(
        "user_id", slice_label(F.col("attribute"), F.col("num"), F.col("txt")).alias("metric"))

    user_measure = F.count("*") if users == "distinct" else F.sum("user_id")
    out = (per_user.join(attrs, "user_id")
           .groupBy("event_date", "metric")
           .agg(user_measure.cast("long").alias("users"), *[F.sum(m).cast("long").alias(m) for m in measures]))
    return out.select(*ROLLUP_COLUMNS)


def daily_activity_rollup(spark: SparkSession, folder: str, table_path: str | None = None,
                          mode: str = "dates") -> DataFrame:
    """Daily feed and messenger activity by gender, OS and age band, written
    as a table partitioned by ``event_date``.

    A rerun replaces only the dates it computes (``mode="replace"`` replaces
    the whole table).  Returns the written rows of the computed dates.
    """
    path = table_path or job_folder(spark, "tables/daily_activity_rollup")
    result = activity_slices(_feed(spark, folder), _messages(spark, folder)).cache()
    write_daily(result, path, "event_date", mode=mode)
    return result


# --------------------------------------------------------------------------- weekly digests

def _digest_outbox(spark, series: DataFrame, as_of: dt.date, job: str, columns: list[str],
                   outbox: str | None) -> None:
    """Write yesterday's digest and the seven-day series of every column."""
    path = outbox or job_folder(spark, "outbox")
    y = series.where(F.col("date") == F.lit(as_of - dt.timedelta(days=1)))
    def shown(c):
        # counts as integers, ratios with two decimals
        kind = dict(series.dtypes)[c]
        v = F.col(c).cast("string") if kind in ("bigint", "int") else F.format_number(F.col(c), 2)
        return F.format_string("%s: %s", F.lit(c), F.coalesce(v, F.lit("n/a")))

    parts = [shown(c) for c in columns]
    text = F.concat(F.lit(f"{job} for "), F.col("date").cast("string"), F.lit(": "), F.concat_ws(", ", *parts))
    points = series.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col("date").cast("string").alias("x"), F.col(c).cast("double").alias("y"))
        for c in columns])).alias("p")).select("p.*")
    chart = points.groupBy("metric").agg(F.array_sort(F.collect_list(F.struct("x", "y"))).alias("series"))
    digest = y.select(F.lit("digest").alias("metric"), text.alias("message"))
    entries = (digest.join(chart, "metric", "left")
               .unionByName(chart.select("metric", F.lit(None).cast("string").alias("message"), "series")))
    write_outbox(entries, path, job, as_of.isoformat())


def _report_days(rows: DataFrame, as_of: dt.date | None) -> tuple[dt.date, int]:
    """The day that a report is made and how many days it covers: none if no day is given and no row has one."""
    latest = None if as_of else latest_date(rows, "time")
    if as_of is None and latest is None:
        return dt.date(1970, 1, 1), 0
    return as_of or latest + dt.timedelta(days=1), 7


def feed_weekly_report(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                       outbox: str | None = None) -> DataFrame:
    """Seven-day feed digest: DAU, likes, views and CTR (percent) for the
    seven complete days before ``as_of`` (default: the day after the latest
    date of the feed).  Dates without rows give zeros and NULL CTR.  The
    digest of the last day and the series are written to the outbox."""
    feed = _feed(spark, folder)
    as_of, days = _report_days(feed, as_of)
    rows = distinct_events(last_days(feed.select("user_id", "post_id", "action", "time", "gender", "age", "os",
                                                 "exp_group"), "time", as_of, 7))
    daily = (rows.groupBy(utc_date("time").alias("date"))
             .agg(F.count_distinct("user_id").alias("dau"),
                  count_action("like").alias("likes"), count_action("view").alias("views")))
    grid = date_range(spark, as_of - dt.timedelta(days=7), days)
    out = (fill_grid(grid, daily, ["date"], ["dau", "likes", "views"])
           .withColumn("ctr", ratio_ctr("likes", "views"))
           .select("date", "dau", "likes", "views", "ctr")).cache()
    _digest_outbox(spark, out, as_of, "feed_weekly_report", ["dau", "likes", "views", "ctr"], outbox)
    return out


def first_active_dates(feed: DataFrame, messages: DataFrame, start: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    """Per user: first active UTC date within [start, end] and whether they
    had a feed row or sent a message on it.  Active means a feed row or a sent
    message; receiving does not count."""
    acts = (feed.select("user_id", utc_date("time").alias("d"), F.lit(True).alias("is_feed"))
            .unionByName(messages.select("user_id", utc_date("time").alias("d"), F.lit(False).alias("is_feed"))))
    if start is not None:
        acts = acts.where(F.col("d") >= F.lit(start))
    if end is not None:
        acts = acts.where(F.col("d") <= F.lit(end))
    per_user = acts.groupBy("user_id").agg(
        F.min("d").alias("first_date"),
        F.min(F.when(F.col("is_feed"), F.col("d"))).alias("first_feed"),
        F.min(F.when(~F.col("is_feed"), F.col("d"))).alias("first_msg"))
    return per_user.select("user_id", "first_date",
                           (F.col("first_feed") == F.col("first_date")).alias("via_feed"),
                           F.coalesce(F.col("first_msg") == F.col("first_date"), F.lit(False)).alias("via_messenger"))


def messenger_weekly_report(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                            lookback: int = 30, outbox: str | None = None) -> DataFrame:
    """Seven-day messenger digest: senders, messages, messages per sender and
    new app users per day.  A user is new on the first date they were active
    (feed row or sent message) within the ``lookback`` days before
    ``as_of``; users absent for that long count as new again."""
    feed, msgs = _feed(spark, folder), _messages(spark, folder)
    as_of, days = _report_days(msgs, as_of)
    week = distinct_events(last_days(msgs, "time", as_of, 7))
    daily = (week.groupBy(utc_date("time").alias("date"))
             .agg(F.count_distinct("user_id").alias("senders"), F.count("*").alias("messages")))
    firsts = first_active_dates(last_days(feed, "time", as_of, lookback),
                                last_days(msgs, "time", as_of, lookback))
    new = (firsts.where(F.col("first_date") >= F.lit(as_of - dt.timedelta(days=7)))
           .groupBy(F.col("first_date").alias("date")).agg(F.count("*").alias("new_users")))
    grid = date_range(spark, as_of - dt.timedelta(days=7), days)
    out = (fill_grid(fill_grid(grid, daily, ["date"], ["senders", "messages"]), new, ["date"], ["new_users"])
           .withColumn("per_sender", F.when(F.col("senders") != 0, F.col("messages") / F.col("senders")))
           .select("date", "senders", "messages", "per_sender", "new_users")).cache()
    _digest_outbox(spark, out, as_of, "messenger_weekly_report",
                   ["senders", "messages", "per_sender", "new_users"], outbox)
    return out


# --------------------------------------------------------------------------- active users

def _daily_users(spark, folder, approx: bool) -> DataFrame:
    feed = _feed(spark, folder).select(utc_date("time").alias("date"), "user_id", F.lit("feed").alias("product"))
    msgs = _messages(spark, folder).select(utc_date("time").alias("date"), "user_id",
                                           F.lit("messenger").alias("product"))
    acts = feed.unionByName(msgs)
    measure = (F.approx_count_distinct("user_id", 0.01) if approx else F.count_distinct("user_id"))
    counts = acts.groupBy("date", "product").agg(measure.cast("long").alias("users"))
    bounds = acts.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"),
                         F.explode(F.array(F.lit("feed"), F.lit("messenger"))).alias("product"))
    return fill_grid(grid, counts, ["date", "product"], ["users"]).select("date", "product", "users")


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact daily active users of the feed and senders of the messenger, for
    every date from the first to the last date of either table."""
    return _daily_users(spark, folder, approx=False)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """As ``daily_active_users`` with HyperLogLog++ sketches (1% relative
    standard error): fixed-size buffers per date instead of user sets."""
    return _daily_users(spark, folder, approx=True)


def first_seen_users(spark: SparkSession, folder: str) -> DataFrame:
    """New app users by first active date over the whole history, and how
    many of them used the feed or sent a message on that date."""
    firsts = first_active_dates(_feed(spark, folder), _messages(spark, folder))
    return (firsts.groupBy(F.col("first_date").alias("date"))
            .agg(F.count("*").alias("new_users"),
                 F.count_if("via_feed").alias("via_feed"),
                 F.count_if("via_messenger").alias("via_messenger")))


def feed_retention(spark: SparkSession, folder: str, days: tuple[int, ...] = (1, 7, 14)) -> DataFrame:
    """Share of each first-seen cohort active again some days later, per product.

    Days after the last date of either table are left out."""
    feed, msgs = _feed(spark, folder), _messages(spark, folder)
    acts = (feed.select("user_id", utc_date("time").alias("d"), F.lit(True).alias("is_feed"))
            .unionByName(msgs.select("user_id", utc_date("time").alias("d"), F.lit(False).alias("is_feed"))))
    active = acts.groupBy("user_id", "d").agg(F.bool_or("is_feed").alias("feed"), F.bool_or(~F.col("is_feed")).alias("messenger"))
    # a user has at most one row per date
    seen = active.withColumn("first_date", F.min("d").over(Window.partitionBy("user_id")))
    age = F.date_diff("d", "first_date")
    cells = [(p, k) for p in ("feed", "messenger") for k in days]
    cohorts = seen.groupBy("first_date").agg(
        F.count_if(age == 0).alias("cohort_users"), F.max("d").alias("last"),
        F.array(*[F.struct(F.lit(p).alias("product"), F.lit(k).alias("day"),
                           F.count_if((age == k) & F.col(p)).alias("returned")) for p, k in cells]).alias("cells"))
    # one row per date from here on
    known = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    out = known.select("first_date", "last", "cohort_users", F.inline("cells"))
    return out.where(F.date_add("first_date", F.col("day")) <= F.col("last")).select(
        "first_date", "product", "day", "cohort_users", "returned", (F.col("returned") / F.col("cohort_users")).alias("share"))


# --------------------------------------------------------------------------- 15-minute buckets

def bucket_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Deduplicated feed and message rows tagged with their 15-minute bucket."""
    f = distinct_events(feed).select(floor_time("time", BUCKET_SECONDS).alias("ts"), "user_id", "action",
                                     F.lit(True).alias("is_feed"))
    m = distinct_events(messages).select(floor_time("time", BUCKET_SECONDS).alias("ts"), "user_id",
                                         F.lit(None).cast("string").alias("action"), F.lit(False).alias("is_feed"))
    return f.unionByName(m)


def bucket_aggregates(rows: DataFrame) -> DataFrame:
    """Per bucket: distinct feed users, likes, views, distinct senders, messages.

    Rows are first reduced per (bucket, product, user) and then per bucket:
    two partial aggregations, with no row expansion for the two distinct
    counts."""
    per_user = rows.groupBy("ts", "is_feed", "user_id").agg(
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count("*").alias("n"))
    return per_user.groupBy("ts").agg(
        F.count_if("is_feed").alias("feed_users"),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
        F.count_if(~F.col("is_feed")).alias("messenger_users"),
        F.coalesce(F.sum(F.when(~F.col("is_feed"), F.col("n"))), F.lit(0)).alias("messages"))


def finish_bucket_metrics(grid: DataFrame, aggs: DataFrame) -> DataFrame:
    counts = ["feed_users", "likes", "views", "messenger_users", "messages"]
    out = fill_grid(grid, aggs, ["ts"], counts)
    return out.select("ts", utc_date("ts").alias("date"), hour_minute("ts").alias("hm"),
                      "feed_users", "likes", "views", ratio_ctr("likes", "views").alias("ctr"),
                      "messenger_users", "messages")


def bucket_metrics_frame(feed: DataFrame, messages: DataFrame, start=None, end=None) -> DataFrame:
    """Gap-free 15-minute metrics.  The grid spans the data, or [start, end)
    when both are given."""
    aggs = bucket_aggregates(bucket_rows(feed, messages))
    if start is not None and end is not None:
        spark = feed.sparkSession
        n = int((end - start).total_seconds() // BUCKET_SECONDS)
        grid = spark.range(n).select(
            F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("id") * BUCKET_SECONDS).alias("ts"))
    else:
        # copies never move a minimum or maximum, so the grid's range comes
        # from a scan of the time column alone, without de-duplication
        times = feed.select("time").unionByName(messages.select("time"))
        grid = gap_free_grid(times.select(floor_time("time", BUCKET_SECONDS).alias("ts")), "ts", BUCKET_SECONDS)
    return finish_bucket_metrics(grid, aggs)


def bucket_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Feed and messenger metrics per 15-minute bucket on a gap-free grid."""
    return bucket_metrics_frame(_feed(spark, folder), _messages(spark, folder))


def metrics_long(buckets: DataFrame, metrics: list[str] = ALERT_METRICS) -> DataFrame:
    """One series per metric: rows (metric, ts, value double)."""
    return buckets.select("ts", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        "ts", metrics, "metric", "value")


def bucket_anomaly_bands(spark: SparkSession, folder: str, a: float = 3.0, n: int = 6,
                         smooth: str = "trailing") -> DataFrame:
    """Rolling inter-quartile band and anomaly flag for the six bucket metrics."""
    series = metrics_long(bucket_metrics(spark, folder))
    return iqr_bands(series, ["metric"], a=a, n=n, smooth=smooth).select(
        "metric", "ts", "value", "q25", "q75", "top", "bottom", "flagged")


def metric_alerts(spark: SparkSession, folder: str, as_of: dt.datetime | None = None, a: float = 3.0,
                  n: int = 6, emit: str = "flagged", outbox: str | None = None) -> DataFrame:
    """Latest closed bucket of six metrics checked against its rolling band.

    The window runs from 00:00 of the day before ``as_of`` up to the bucket
    holding ``as_of`` (default: the end of the last bucket with data); empty
    buckets count as zeros.  Flagged metrics (every metric with
    ``emit="all"``) are written to the outbox with their series; a rerun for
    the same ``as_of`` replaces that run's entries.  Without ``as_of`` and without any row there are no alerts.
    """
    feed, msgs = _feed(spark, folder), _messages(spark, folder)
    empty = False
    if as_of is None:
        # copies never move a maximum: the latest bucket comes from the time columns alone
        times = feed.select("time").unionByName(msgs.select("time"))
        span = utc_span(times, floor_time("time", BUCKET_SECONDS))
        empty = span is None
        as_of = dt.datetime(1970, 1, 1) if empty else span[1] + dt.timedelta(seconds=BUCKET_SECONDS)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    as_of = as_of.astimezone(dt.timezone.utc)
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    epoch = int(as_of.timestamp())
    end = dt.datetime.fromtimestamp(epoch - epoch % BUCKET_SECONDS, dt.timezone.utc)
    in_window = lambda df: df.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    buckets = bucket_metrics_frame(in_window(feed), in_window(msgs), start, end)
    bands = iqr_bands(metrics_long(buckets), ["metric"], a=a, n=n)
    bands = bands.withColumn("change", relative_change("value", ["metric"])).cache()
    last_ts = end - dt.timedelta(seconds=BUCKET_SECONDS)
    latest = bands.where((F.col("ts") == F.lit(last_ts)) & F.lit(not empty))
    message = F.format_string(
        "Metric %s, %s to %s: value %s, change %s",
        F.col("metric"), F.lit(start.date().isoformat()), F.lit(last_ts.date().isoformat()),
        F.coalesce(F.format_number("value", 2), F.lit("n/a")),
        F.coalesce(F.concat(F.format_number(F.col("change") * 100, 2), F.lit("%")), F.lit("n/a")))
    out = latest.select("metric", "ts", "value", "top", "bottom", "flagged", "change",
                        message.alias("message")).cache()
    chart = (bands.groupBy("metric")
             .agg(F.array_sort(F.collect_list(F.struct(F.col("ts").cast("string").alias("x"),
                                                       F.col("value").alias("y")))).alias("series")))
    sent = out if emit == "all" else out.where("flagged")
    write_outbox(sent.select("metric", "message").join(chart, "metric", "left"),
                 outbox or job_folder(spark, "outbox"), "metric_alerts", as_of.isoformat())
    return out
