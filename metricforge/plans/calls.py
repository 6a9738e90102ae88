"""Call-centre jobs over the raw ``call_events`` log.

Every job except the raw profiles starts from the clean log: invalid call
ids quarantined, exported duplicates dropped, times typed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricforge.functions.timecols import EVERY_SECONDS, floor_time, utc_date, utc_hour, weekday_name
from metricforge.operators.calls import (
    CLEAN_COLUMNS, COMPLETIONS, call_starts, clean_log, copies, hold_times, invalid_id, milestones, unix_seconds_to_ts,
)
from metricforge.operators.intervals import in_progress
from metricforge.operators.profiling import describe_column
from metricforge.operators.timeseries import fill_grid, gap_free_grid
from metricforge.session import job_folder
from metricforge.sources.sinks import write_table
from metricforge.sources.tables import load, read_delimited

RESAMPLE_EVERY = ["1d", "3h", "30min"]
FUNNEL_STAGES = ["INFO", "ENTERQUEUE", "CONNECT"]
SEPARATORS = {"comma": ",", "semicolon": ";", "tab": "\t"}
LOG_SCHEMA = ("row_id long, call_id string, time_id double, agent long, verb string, data string, "
              "call_duration double, queue_duration double")
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _raw(spark, folder):
    return load(spark, folder, "call_events")


def _clean(spark, folder):
    return clean_log(_raw(spark, folder))


def call_log_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The validated, de-duplicated call event log with typed timestamps."""
    return _clean(spark, folder).select(*CLEAN_COLUMNS)


def call_log_import(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One typed log from delivered text files.

    ``paths`` gives the files of each kind of separator: comma, semicolon or tab.  The columns are those
    of the log, whose first one has no name in the files, and separator, the kind of
    file that a row came from.  Text stays as it is: call ids keep their last zeros, and NULL and empty text differ.
    """
    logs = [read_delimited(spark, path, SEPARATORS[kind], LOG_SCHEMA).withColumn("separator", F.lit(kind)) for kind, path in paths.items()]
    return reduce(DataFrame.unionByName, logs)


def call_log_quarantine(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Frequency of each invalid call id (NULL is its own row) and its share
    of all log rows.  Invalid rows are written unchanged to a quarantine
    table, replaced on each run."""
    raw = _raw(spark, folder)
    bad = raw.where(invalid_id())
    write_table(bad, table_path or job_folder(spark, "tables/call_quarantine"))
    total = raw.count()
    return (bad.groupBy("call_id").agg(F.count("*").alias("rows"))
            .select("call_id", "rows", (F.lit(100.0) * F.col("rows") / F.lit(total)).alias("pct")))


def call_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of raw rows equal in every column but ``row_id`` that occur more
    than once, with their copies and surplus."""
    g = copies(_raw(spark, folder)).where(F.col("copies") > 1)
    return g.select("first_row_id", "call_id", "time_id", "agent", "verb", "data", "call_duration",
                    "queue_duration", "copies", (F.col("copies") - 1).alias("surplus"))


def call_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct calls reaching the voice menu, the queue and an operator, and
    the percentage of the previous stage (stages counted independently)."""
    per_call = _clean(spark, folder).groupBy("call_id").agg(
        *[F.max(F.col("verb") == s).alias(f"s{i}") for i, s in enumerate(FUNNEL_STAGES, 1)])
    totals = per_call.agg(*[F.count_if(f"s{i}").alias(f"c{i}") for i in range(1, 4)])
    rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(s).alias("stage"), F.col(f"c{i}").alias("calls"),
                 (F.lit(None).cast("double") if i == 1 else
                  F.when(F.col(f"c{i-1}") != 0, F.bround(F.lit(100.0) * F.col(f"c{i}") / F.col(f"c{i-1}"), 2))
                  ).alias("pct_of_previous"))
        for i, s in enumerate(FUNNEL_STAGES, 1)])).alias("r"))
    return rows.select("r.*")


def call_service_level(spark: SparkSession, folder: str, limit: float = 20.0) -> DataFrame:
    """Share of queued calls answered or abandoned after waiting strictly less
    than ``limit`` seconds (distinct calls on both sides)."""
    per_call = _clean(spark, folder).groupBy("call_id").agg(
        F.max(F.col("verb") == "ENTERQUEUE").alias("queued"),
        F.max(F.col("queue_duration") < limit).alias("fast"))
    t = per_call.agg(F.count_if("queued").alias("queued"),
                     F.count_if(F.col("queued") & F.coalesce(F.col("fast"), F.lit(False))).alias("fast"))
    return t.select(F.lit(float(limit)).alias("limit_seconds"), "queued", "fast",
                    F.when(F.col("queued") != 0, F.lit(100.0) * F.col("fast") / F.col("queued")).alias("pct"))


def call_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Calls by starting hour, weekday and date (zeros included); a call
    starts at its earliest event."""
    starts = call_starts(_clean(spark, folder)).select(
        utc_hour("start").alias("h"), utc_date("start").alias("d"))
    parts = starts.select(F.explode(F.array(
        F.struct(F.lit("hour").alias("part"), F.col("h").cast("string").alias("value")),
        F.struct(F.lit("weekday").alias("part"), weekday_name("d").alias("value")),
        F.struct(F.lit("date").alias("part"), F.col("d").cast("string").alias("value")))).alias("p")).select("p.*")
    counts = parts.groupBy("part", "value").agg(F.count("*").alias("calls"))
    spark = starts.sparkSession
    fixed = spark.createDataFrame(
        [("hour", str(h)) for h in range(24)] + [("weekday", d) for d in WEEKDAYS], "part string, value string")
    dates = (starts.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
             .select(F.lit("date").alias("part"),
                     F.explode(F.transform(F.sequence("lo", "hi"), lambda d: d.cast("string"))).alias("value")))
    return fill_grid(fixed.unionByName(dates), counts, ["part", "value"], ["calls"]).select("part", "value", "calls")


def _daily_handle(raw: DataFrame) -> DataFrame:
    clean = clean_log(raw)
    # the date range of the clean log is that of the valid rows: copies never
    # move a minimum or maximum
    days = raw.where(~invalid_id()).select(utc_date(unix_seconds_to_ts("time_id")).alias("date"))
    grid = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))
    done = (clean.where(F.col("call_duration").isNotNull())
            .groupBy(utc_date("ts").alias("date"))
            .agg(F.count("*").alias("completed"), F.avg("call_duration").alias("mean_duration")))
    return fill_grid(grid, done, ["date"], ["completed"]).select("date", "completed", "mean_duration")


def daily_handle_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean talk time of completed calls per UTC date of the clean log."""
    return _daily_handle(_raw(spark, folder))


def handle_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, interpolated quartiles and
    maximum of the daily mean talk time (dates with completions only)."""
    daily = _daily_handle(_raw(spark, folder)).where(F.col("mean_duration").isNotNull())
    d = describe_column(daily, "mean_duration")
    return daily.agg(*d).withColumnRenamed("count", "days").select(
        "days", "mean", "std", "min", "q25", "median", "q75", "max")


def held_call_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean call duration of calls that were put on hold, per operator and UTC
    hour, two decimals (half to even), voice menu excluded."""
    clean = _clean(spark, folder)
    held = clean.where(F.col("verb").isin("CALLERONHOLD", "CALLEROFFHOLD")).select("call_id")
    rows = clean.where(F.col("agent") != 0).join(held, "call_id", "left_semi")
    return (rows.groupBy("agent", utc_hour("ts").alias("hour"))
            .agg(F.bround(F.avg("call_duration"), 2).alias("mean_call_duration")))


def call_hold_times(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from putting a caller on hold to taking them off, per hold."""
    return hold_times(_clean(spark, folder))


def _resample(events: DataFrame, ts: str, aggs: dict, zero_cols: list[str], grid_source: DataFrame) -> DataFrame:
    out = None
    for every in RESAMPLE_EVERY:
        secs = EVERY_SECONDS[every]
        vals = events.groupBy(floor_time(ts, secs).alias("start")).agg(*[e.alias(n) for n, e in aggs.items()])
        grid = gap_free_grid(grid_source.select(floor_time("t", secs).alias("start")), "start", secs, name="start")
        part = fill_grid(grid, vals, ["start"], zero_cols).select(F.lit(every).alias("every"), "start", *aggs)
        out = part if out is None else out.unionByName(part)
    return out


def hold_time_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Holds and mean hold seconds per day, three hours and half hour on
    gap-free UTC grids; each hold sits at its off-hold time."""
    holds = hold_times(_clean(spark, folder)).cache()
    return _resample(holds, "ts", {"holds": F.count("*"), "mean_hold_seconds": F.avg("hold_seconds")},
                     ["holds"], holds.select(F.col("ts").alias("t")))


def call_load(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and talks in progress at once per UTC half hour: the peak and the mean.

    A call lasts from its first event to its last one.  Its talk lasts from the first CONNECT to the
    first completion, if that is later.  Half hours run from the first event of a
    valid call to the last one, without gaps.  Copies of an event change nothing here, so they are not removed first.
    """
    valid = _raw(spark, folder).where(~invalid_id()).select("call_id", "verb", F.unix_micros(unix_seconds_to_ts("time_id")).alias("at"))
    calls = valid.groupBy("call_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min(F.when(F.col("verb") == "CONNECT", F.col("at"))).alias("connected"),
        F.min(F.when(F.col("verb").isin(*COMPLETIONS), F.col("at"))).alias("completed"))
    spans = calls.select(F.explode(F.array(
        F.struct(F.lit("calls").alias("name"), F.col("first").alias("begin"), F.col("last").alias("end")),
        F.struct(F.lit("talks").alias("name"), F.col("connected").alias("begin"), F.col("completed").alias("end")))).alias("s")).select("s.*")
    load = in_progress(spans, valid.agg(F.min("at"), F.max("at")).toDF("low", "high"), ["calls", "talks"], EVERY_SECONDS["30min"])
    columns = [F.max(F.when(F.col("name") == name, F.col(measure))).alias(f"{measure}_{name}")
               for name in ("calls", "talks") for measure in ("peak", "mean")]
    return load.groupBy("start").agg(*columns)


def call_volume_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Calls started and clean events per half hour, three hours and day on
    gap-free UTC grids."""
    clean = _clean(spark, folder).cache()
    starts = call_starts(clean)
    tagged = (clean.select(F.col("ts").alias("t"), F.lit(0).alias("is_start"))
              .unionByName(starts.select(F.col("start").alias("t"), F.lit(1).alias("is_start"))))
    return _resample(tagged, "t", {"calls": F.count_if(F.col("is_start") == 1),
                                   "events": F.count_if(F.col("is_start") == 0)},
                     ["calls", "events"], clean.select(F.col("ts").alias("t")))


def call_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of operators and event types in the raw log, with their
    share of the column's non-null rows."""
    raw = _raw(spark, folder).select(F.col("agent").cast("string").alias("agent"), "verb")
    tall = raw.unpivot([], ["agent", "verb"], "column_name", "value").where(F.col("value").isNotNull())
    counts = tall.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", "rows", (F.lit(100.0) * F.col("rows") / total).alias("pct"))


def call_sample(spark: SparkSession, folder: str, n: int = 10, seed: int = 7) -> DataFrame:
    """``n`` clean events chosen uniformly without replacement.

    The order is a seeded hash of ``row_id``, so the sample does not depend
    on partitioning; Spark keeps only the best ``n`` per partition before
    merging (a distributed top-k)."""
    clean = _clean(spark, folder)
    key = F.xxhash64(F.lit(seed), F.col("row_id"))
    return clean.orderBy(key, "row_id").limit(n).select(*CLEAN_COLUMNS)


def call_mart(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """One row per call and connected agent with milestone times and
    durations, written as a table (created if missing, replaced each run)."""
    path = table_path or job_folder(spark, "tables/call_mart")
    write_table(milestones(_clean(spark, folder)), path)
    return spark.read.parquet(path)
