"""Streaming 15-minute bucket metrics, alerts and the incremental daily rollup.

Sources are the raw tables read as file streams.  A bucket closes once no row
up to six hours late can reach it, with one more hour to spare.  Each batch
emits the buckets that it closes, once, and keeps the rows of open buckets in a
table for the next batch.  So a batch with the whole history is aggregated like
any other table, and only the newest hours are held.  Redelivered rows count
once.  Checkpoints live in the shared checkpoint folder, so a stopped job
resumes without loss or double counting.

When the input ends, the newest buckets are still open (late rows
may still reach them).  The final result of a run is the emitted buckets plus
those open buckets, computed in batch from the rows since the last emitted
one, so every bucket appears exactly once and no run reads the history again.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricforge.functions.timecols import hour_minute, utc_date, utc_span
from metricforge.operators.activity import attribute_counts, distinct_events
from metricforge.operators.timeseries import iqr_bands
from metricforge.plans import feed as batch
from metricforge.session import job_folder
from metricforge.sources.sinks import write_daily
from metricforge.sources.tables import load

LATENESS_SECONDS = 7 * 3600
BUCKET = "15 minutes"
BUCKET_SECONDS = 900
# How Spark reports a table folder that no batch has written rows to.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
# Layout version of the bucket streams' state: a new layout never resumes older state.
BUCKET_STATE_VERSION = 3
# The part of the alerts' outbox for buckets that no batch has closed yet.
OPEN = -1
PRODUCTS = ["feed_actions", "message_actions"]
ALERT_COLUMNS = ["metric", "ts", "value", "top", "bottom", "message"]


def _tag(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A raw table read as a file stream with its declared schema."""
    schema = load(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        # a single-file table: stream the folder, restricted to that file
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from the checkpoint)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _read_or_empty(spark, path, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in NOTHING_WRITTEN:
            raise
        return spark.createDataFrame([], schema)


def _closed_before(rows: DataFrame, tables: list[str]) -> dt.datetime | None:
    """The end of the newest closed bucket: every table has moved on so far that
    late rows cannot reach it.  None while a table has no rows."""
    newest = rows.groupBy("source").agg(F.max(F.unix_seconds("time")).alias("t")).where("t IS NOT NULL").collect()
    if len(newest) < len(tables):
        return None
    end = min(r["t"] for r in newest) - LATENESS_SECONDS
    return dt.datetime.fromtimestamp(end // BUCKET_SECONDS * BUCKET_SECONDS, dt.timezone.utc)


def run_buckets(spark: SparkSession, folder: str, tables: list[str], aggregate, emit, checkpoint: str, kept: str,
                max_files: int | None = None) -> None:
    """Stream ``tables`` and call ``emit(buckets, batch id)`` with the buckets that each batch closes.

    Rows of open buckets are kept in two tables below ``kept`` that batches
    write in turn, so a replayed batch finds what its predecessor left.
    """
    streams = {t: stream_table(spark, folder, t, max_files) for t in tables}
    rows = None
    for t, stream in streams.items():
        part = stream.withColumn("source", F.lit(t))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)

    def on_batch(df: DataFrame, epoch: int) -> None:
        every = df.where(F.col("time").isNotNull())
        if epoch:
            earlier = _read_or_empty(spark, f"{kept}/{(epoch - 1) % 2}", df.schema)
            done = _closed_before(earlier, tables)
            if done is not None:
                every = every.where(F.col("time") >= F.lit(done))
            every = every.unionByName(earlier)
        end = _closed_before(every, tables)
        still_open = every
        if end is not None:
            closed = every.where(F.col("time") < F.lit(end))
            emit(aggregate(*[distinct_events(closed.where(F.col("source") == t).select(*stream.columns))
                             for t, stream in streams.items()]), epoch)
            still_open = every.where(F.col("time") >= F.lit(end))
        distinct_events(still_open).write.mode("overwrite").parquet(f"{kept}/{epoch % 2}")

    run_available(rows.writeStream.foreachBatch(on_batch), checkpoint)


def _write_epoch(df: DataFrame, epoch: int, path: str) -> None:
    """A batch's rows of a table; a replayed batch replaces its own."""
    (df.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


def _open_buckets(emitted: DataFrame, aggregate, *tables: DataFrame) -> DataFrame:
    """Buckets after the last emitted one, from the rows since then.  Buckets are emitted in order of time."""
    span = utc_span(emitted)
    if span is not None:
        since = span[1] + dt.timedelta(seconds=BUCKET_SECONDS)
        tables = [t.where(F.col("time") >= F.lit(since)) for t in tables]
    return aggregate(*map(distinct_events, tables))


# --------------------------------------------------------------------------- feed buckets

def _tagged(feed: DataFrame, msgs: DataFrame | None = None) -> DataFrame:
    rows = feed.select("time", "user_id", "action", F.lit(True).alias("is_feed"))
    if msgs is None:
        return rows
    return rows.unionByName(msgs.select("time", "user_id", F.lit(None).cast("string").alias("action"), F.lit(False).alias("is_feed")))


def _bucket_agg(feed: DataFrame, msgs: DataFrame | None = None) -> DataFrame:
    """Users and events by bucket."""
    users = _tagged(feed, msgs).groupBy(F.window("time", BUCKET).alias("w"), "is_feed", "user_id").agg(
        F.count_if(F.col("action") == "like").alias("likes"), F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(~F.col("is_feed")).alias("messages"))
    return users.groupBy(F.window(F.window_time("w"), BUCKET).alias("b")).agg(
        F.count_if("is_feed").alias("feed_users"), F.sum("likes").alias("likes"), F.sum("views").alias("views"),
        F.count_if(~F.col("is_feed")).alias("messenger_users"), F.sum("messages").alias("messages")).select(
        F.col("b.start").alias("ts"), "feed_users", "likes", "views", "messenger_users", "messages")


def _approx_feed_agg(feed: DataFrame) -> DataFrame:
    return feed.groupBy(F.window("time", BUCKET).alias("w")).agg(
        F.approx_count_distinct("user_id", 0.01).alias("feed_users"),
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_if(F.col("action") == "view").alias("views")).select(F.col("w.start").alias("ts"), "feed_users", "likes", "views")


def _with_ctr(df):
    return df.withColumn("ctr", F.when(F.col("views") != 0, 100.0 * F.col("likes") / F.col("views")))


def _bucket_stream(spark, folder, name, tables, aggregate, checkpoint, sink, max_files) -> DataFrame:
    ck = checkpoint or job_folder(spark, f"streams/{name}-v{BUCKET_STATE_VERSION}-{_tag(folder)}/checkpoint")
    out = sink or job_folder(spark, f"streams/{name}-v{BUCKET_STATE_VERSION}-{_tag(folder)}/output")
    raw = [load(spark, folder, t) for t in tables]
    run_buckets(spark, folder, tables, aggregate, lambda df, epoch: _write_epoch(df, epoch, out), ck, f"{ck}-open", max_files)
    emitted = _read_or_empty(spark, out, T.StructType(aggregate(*raw).schema.fields).add("epoch", "long")).drop("epoch")
    return emitted.unionByName(_open_buckets(emitted, aggregate, *raw))


def stream_bucket_metrics(spark: SparkSession, folder: str, checkpoint: str | None = None,
                          sink: str | None = None, max_files: int | None = None) -> DataFrame:
    """Streaming 15-minute feed users, likes, views and CTR; each bucket is
    emitted once it closes."""
    out = _bucket_stream(spark, folder, "stream_bucket_metrics", ["feed_actions"], _bucket_agg, checkpoint, sink, max_files)
    return _with_ctr(out).select("ts", "feed_users", "likes", "views", "ctr")


def stream_approx_bucket_users(spark: SparkSession, folder: str, checkpoint: str | None = None,
                               sink: str | None = None, max_files: int | None = None) -> DataFrame:
    """Streaming approximate distinct feed users per bucket (a HyperLogLog++
    sketch of fixed size per bucket) with exact likes and views."""
    out = _bucket_stream(spark, folder, "stream_approx_bucket_users", ["feed_actions"], _approx_feed_agg, checkpoint, sink, max_files)
    return out.select("ts", "feed_users", "likes", "views")


# --------------------------------------------------------------------------- combined buckets

def _combined_columns(df: DataFrame) -> DataFrame:
    return _with_ctr(df).select("ts", utc_date("ts").alias("date"), hour_minute("ts").alias("hm"), "feed_users",
                                "likes", "views", "ctr", "messenger_users", "messages")


def stream_combined_metrics(spark: SparkSession, folder: str, checkpoint: str | None = None,
                            sink: str | None = None, max_files: int | None = None) -> DataFrame:
    """Streaming feed and messenger metrics side by side per 15-minute bucket
    (aggregates over the tagged union; no stream-stream join)."""
    return _combined_columns(_bucket_stream(spark, folder, "stream_combined_metrics", PRODUCTS, _bucket_agg, checkpoint, sink, max_files))


# --------------------------------------------------------------------------- alerts

def _gap_free(buckets: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Bucket rows on every bucket start in [start, end], zeros where empty."""
    spark = buckets.sparkSession
    n = int((end - start).total_seconds() // BUCKET_SECONDS) + 1
    grid = spark.range(n).select(
        F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("id") * BUCKET_SECONDS).alias("ts"))
    return batch.finish_bucket_metrics(grid, buckets.drop("ctr", "date", "hm"))


def alerts_for(buckets: DataFrame, first: dt.datetime, lo: dt.datetime, hi: dt.datetime,
               a: float = 3.0, n: int = 6) -> DataFrame:
    """Flagged metric rows with bucket start in [lo, hi], using every bucket
    from ``first`` (the series start) as history; the band needs the 2n - 1
    buckets before ``lo``."""
    hist_start = max(first, lo - dt.timedelta(seconds=BUCKET_SECONDS * (2 * n)))
    grid = _gap_free(buckets.where((F.col("ts") >= F.lit(hist_start)) & (F.col("ts") <= F.lit(hi))), hist_start, hi)
    bands = iqr_bands(batch.metrics_long(grid), ["metric"], a=a, n=n)
    if hist_start > first:
        # rows whose frames reach before the loaded history are not final here
        bands = bands.where(F.col("ts") >= F.lit(lo))
    msg = F.format_string("Metric %s at %s: value %s outside [%s, %s]", F.col("metric"),
                          F.date_format("ts", "yyyy-MM-dd HH:mm"), F.format_number("value", 2),
                          F.format_number("bottom", 2), F.format_number("top", 2))
    return (bands.where(F.col("flagged") & (F.col("ts") >= F.lit(lo)) & (F.col("ts") <= F.lit(hi)))
            .select("metric", "ts", "value", "top", "bottom", msg.alias("message")))


def stream_alerts(spark: SparkSession, folder: str, checkpoint: str | None = None, base: str | None = None,
                  max_files: int | None = None, a: float = 3.0, n: int = 6) -> DataFrame:
    """Streaming anomaly alerts on the six bucket metrics.

    Each micro-batch of newly closed buckets is appended to a bucket table
    and checked against the trailing band computed with the earlier buckets
    of that table; its alerts are written to the outbox under the batch id,
    so a replayed batch replaces rather than repeats its alerts.  Alerts of the buckets that
    are still open when the input ends form one more part of the outbox, which each run
    replaces.  The outbox and the result hold every alert once.
    """
    root = base or job_folder(spark, f"streams/stream_alerts-v{BUCKET_STATE_VERSION}-{_tag(folder)}")
    ck = checkpoint or f"{root}/checkpoint"
    bucket_path, outbox = f"{root}/buckets", f"{root}/outbox"
    raw = [load(spark, folder, t) for t in PRODUCTS]
    schema = T.StructType(_bucket_agg(*raw).schema.fields).add("epoch", "long")
    step = dt.timedelta(seconds=BUCKET_SECONDS)

    def on_batch(df: DataFrame, epoch: int) -> None:
        _write_epoch(df, epoch, bucket_path)
        every = spark.read.schema(schema).parquet(bucket_path)
        span = utc_span(every.where(F.col("epoch") == epoch))
        if span is None:
            return
        # empty buckets since the last batch are checked too
        earlier = utc_span(every.where(F.col("epoch") < epoch))
        first, lo = (earlier[0], earlier[1] + step) if earlier else (span[0], span[0])
        alerts = alerts_for(every.drop("epoch"), first, lo, span[1], a, n)
        _write_epoch(alerts, epoch, outbox)

    run_buckets(spark, folder, PRODUCTS, _bucket_agg, on_batch, ck, f"{root}/open", max_files)
    emitted = _read_or_empty(spark, bucket_path, schema).drop("epoch")
    still_open = _open_buckets(emitted, _bucket_agg, *raw).cache()
    done, span = utc_span(emitted), utc_span(still_open)
    if span is None:
        newest = spark.createDataFrame([], _alert_schema()).drop("epoch")
    else:
        first, lo = (done[0], done[1] + step) if done else (span[0], span[0])
        newest = alerts_for(emitted.unionByName(still_open), first, lo, span[1], a, n)
    newest = newest.select(*ALERT_COLUMNS)
    newest.write.mode("overwrite").parquet(f"{outbox}/epoch={OPEN}")
    # not read back from the outbox: a later run may replace that part while this result is in use
    return _read_or_empty(spark, outbox, _alert_schema()).where(F.col("epoch") != OPEN).drop("epoch").unionByName(newest)


def _alert_schema():
    return T.StructType([T.StructField("metric", T.StringType()), T.StructField("ts", T.TimestampType()),
                         T.StructField("value", T.DoubleType()), T.StructField("top", T.DoubleType()),
                         T.StructField("bottom", T.DoubleType()), T.StructField("message", T.StringType()),
                         T.StructField("epoch", T.LongType())])


# --------------------------------------------------------------------------- incremental rollup

ATTRIBUTE_BUCKETS = 64
# Layout version of the rollup's state folder: a new layout never resumes older state.
ROLLUP_STATE_VERSION = 2


def incremental_daily_rollup(spark: SparkSession, folder: str, base: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """The daily activity rollup kept current from the feed and message streams.

    Each micro-batch
    1. lands its rows in a table partitioned by event date and batch id (a
       replayed batch replaces its own partitions);
    2. keeps only rows not landed by an earlier batch on the same dates (a
       redelivered row counts once even across batches), and stores their
       per-user attribute counts partitioned by user bucket and batch id;
    3. rebuilds the dates it touches: the dates of its rows and the active
       dates of users whose attribute counts it changed.  Activity comes from
       the landed partitions of those dates, attributes from the summed
       counts of the affected users' buckets, and the dates are written with
       dynamic partition overwrite.
    The table therefore always equals the batch rollup of the rows received
    so far, and no step scans every landed row with all its columns.
    """
    root = base or job_folder(spark, f"streams/incremental_daily_rollup-v{ROLLUP_STATE_VERSION}-{_tag(folder)}")
    landed = {n: f"{root}/landed/{n}" for n in ("feed_actions", "message_actions")}
    counts = {n: f"{root}/attribute_counts/{n}" for n in ("feed_actions", "message_actions")}
    table = f"{root}/table"

    def lander(name):
        def on_batch(df: DataFrame, epoch: int) -> None:
            rows = df.withColumn("event_date", utc_date("time"))
            dates = [r[0] for r in rows.select("event_date").distinct().collect()]
            if not dates:
                return
            fresh = df.dropDuplicates()
            earlier = _read_landed(spark, landed[name])
            if earlier is not None:
                earlier = earlier.where(F.col("event_date").isin(dates) & (F.col("epoch") < epoch)).select(*df.columns)
                same = [fresh[c].eqNullSafe(earlier[c]) for c in df.columns]
                fresh = fresh.join(earlier, same, "left_anti")
            fresh = fresh.checkpoint()
            (rows.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "epoch").parquet(landed[name]))
            delta = (attribute_counts(fresh.select("user_id", "gender", "age", "os"))
                     .withColumn("bucket", _bucket("user_id")).withColumn("epoch", F.lit(epoch)))
            (delta.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                  .partitionBy("bucket", "epoch").parquet(counts[name]))
            _refresh(spark, landed, counts, table, rows, fresh.select("user_id").distinct())
        return on_batch

    for name in ("feed_actions", "message_actions"):
        run_available(stream_table(spark, folder, name, max_files).writeStream.foreachBatch(lander(name)),
                      f"{root}/checkpoint/{name}")
    return spark.read.parquet(table).select(*batch.ROLLUP_COLUMNS)


def _bucket(col: str):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(ATTRIBUTE_BUCKETS)).cast("int")


def _refresh(spark, landed: dict, counts: dict, table: str, rows: DataFrame, changed: DataFrame) -> None:
    feed = _read_landed(spark, landed["feed_actions"])
    msgs = _read_landed(spark, landed["message_actions"])
    if feed is None:
        feed = spark.createDataFrame([], _feed_schema().add("event_date", T.DateType()).add("epoch", T.IntegerType()))
    if msgs is None:
        msgs = spark.createDataFrame([], _msg_schema().add("event_date", T.DateType()).add("epoch", T.IntegerType()))
    # dates to rebuild: the batch's own, and every active date of users whose attributes changed
    user_dates = (feed.select("user_id", "event_date").unionByName(msgs.select("user_id", "event_date"))
                  .unionByName(msgs.select(F.col("reciever_id").alias("user_id"), "event_date"))
                  .join(changed, "user_id", "left_semi").select("event_date"))
    dates = rows.select("event_date").unionByName(user_dates).distinct()
    touched = [r["event_date"] for r in dates.collect()]
    if not touched:
        return
    on_dates = F.col("event_date").isin(touched)
    feed_d = feed.where(on_dates).drop("event_date", "epoch")
    msgs_d = msgs.where(on_dates).drop("event_date", "epoch")
    active = (feed_d.select("user_id").unionByName(msgs_d.select("user_id"))
              .unionByName(msgs_d.select(F.col("reciever_id").alias("user_id"))).distinct())
    buckets = [r[0] for r in active.select(_bucket("user_id")).distinct().collect()]
    parts = []
    for path in counts.values():
        got = _read_landed(spark, path)
        if got is not None:
            parts.append(got.where(F.col("bucket").isin(buckets)))
    attr = spark.createDataFrame([], "user_id long, attribute string, num long, txt string, count long")
    for p in parts:
        attr = attr.unionByName(p.select("user_id", "attribute", "num", "txt", "count"))
    attr = attr.join(active, "user_id", "left_semi")
    result = batch.activity_slices(feed_d, msgs_d, attr_counts=attr)
    write_daily(result.checkpoint(), table, "event_date")


def _read_landed(spark, path):
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in NOTHING_WRITTEN:
            raise
        return None


def _feed_schema():
    return T.StructType([T.StructField("user_id", T.LongType()), T.StructField("post_id", T.LongType()),
                         T.StructField("action", T.StringType()), T.StructField("time", T.TimestampType()),
                         T.StructField("gender", T.IntegerType()), T.StructField("age", T.IntegerType()),
                         T.StructField("os", T.StringType()), T.StructField("exp_group", T.IntegerType())])


def _msg_schema():
    return T.StructType([T.StructField("user_id", T.LongType()), T.StructField("reciever_id", T.LongType()),
                         T.StructField("time", T.TimestampType()), T.StructField("gender", T.IntegerType()),
                         T.StructField("age", T.IntegerType()), T.StructField("os", T.StringType())])
