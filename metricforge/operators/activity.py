"""Building blocks for feed and messenger activity metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricforge.functions.timecols import utc_date

# Age bands of the activity slices, left-closed: below 10, decades, 60 and over.
AGE_BAND_EDGES = [10, 20, 30, 40, 50, 60]
AGE_BAND_LABELS = ["-10", "10-19", "20-29", "30-39", "40-49", "50-59", "60+"]


def distinct_events(df: DataFrame) -> DataFrame:
    """Rows identical in every column are one event (redeliveries count once).

    Spark plans this as a partial (map-side) distinct followed by one shuffle
    on the hash of all columns, so a hot user or post does not make a hot
    partition.
    """
    return df.dropDuplicates()


def age_band(col) -> Column:
    """Age band label; NULL age stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    lo = None
    for edge, label in zip(AGE_BAND_EDGES, AGE_BAND_LABELS):
        expr = expr.when(c < edge, F.lit(label))
        lo = edge
    return expr.otherwise(F.lit(AGE_BAND_LABELS[-1]))


def count_action(action: str) -> Column:
    return F.count_if(F.col("action") == action)


def ratio_ctr(likes, views, scale: float = 100.0) -> Column:
    """``scale`` x likes / views; NULL when views is 0."""
    lk = F.col(likes) if isinstance(likes, str) else likes
    vw = F.col(views) if isinstance(views, str) else views
    return F.when(vw != 0, F.lit(scale) * lk / vw)


def last_days(df: DataFrame, ts: str, as_of: dt.date, days: int) -> DataFrame:
    """Rows in the ``days`` complete UTC days before ``as_of`` (half-open on the
    raw timestamp, so Parquet row groups outside are skipped)."""
    start = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time(), tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(as_of, dt.time(), tzinfo=dt.timezone.utc)
    return df.where((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))


def between_dates(df: DataFrame, ts: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows whose UTC date lies in [start, end], both inclusive; None is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= F.lit(dt.datetime.combine(start, dt.time(), tzinfo=dt.timezone.utc)))
    if end is not None:
        stop = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        cond = cond & (F.col(ts) < F.lit(stop))
    return df.where(cond)


def latest_date(df: DataFrame, ts: str) -> dt.date:
    """Latest UTC date of a timestamp column (one scalar to the driver)."""
    return df.select(F.max(utc_date(ts)).alias("d")).first()["d"]


def date_range(spark, start: dt.date, days: int, name: str = "date") -> DataFrame:
    """``days`` consecutive dates from ``start``, one row each."""
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def attribute_counts(rows: DataFrame, user: str = "user_id") -> DataFrame:
    """Rows ``(user_id, attribute, num, txt, count)``: how often each user
    shows each non-null gender, os and age.  A partial aggregate, bounded by
    the distinct values of an attribute per user."""
    tall = rows.select(
        F.col(user).alias("user_id"),
        F.explode(F.array(
            F.struct(F.lit("gender").alias("attribute"), F.col("gender").cast("long").alias("num"),
                     F.lit(None).cast("string").alias("txt")),
            F.struct(F.lit("os").alias("attribute"), F.lit(None).cast("long").alias("num"),
                     F.col("os").alias("txt")),
            F.struct(F.lit("age").alias("attribute"), F.col("age").cast("long").alias("num"),
                     F.lit(None).cast("string").alias("txt")),
        )).alias("a"),
    ).select("user_id", "a.*").where(F.col("num").isNotNull() | F.col("txt").isNotNull())
    return tall.groupBy("user_id", "attribute", "num", "txt").agg(F.count("*").alias("count"))


def mode_from_counts(counts: DataFrame) -> DataFrame:
    """Each user's most frequent value per attribute (ties to the smaller),
    from ``attribute_counts`` rows (counts of one value may be split over
    several rows, e.g. one per batch)."""
    total = counts.groupBy("user_id", "attribute", "num", "txt").agg(F.sum("count").alias("count"))
    best = total.groupBy("user_id", "attribute").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), "num", "txt")).alias("b"))
    return best.select("user_id", "attribute", "b.num", "b.txt")


def user_mode_attributes(rows: DataFrame, user: str = "user_id") -> DataFrame:
    """Each user's most frequent non-null gender, os and age (ties to the
    smaller value), as rows ``(user, attribute, num, txt)``.

    The first aggregate counts (user, attribute, value) with map-side
    combining; the second keeps the best value per user and attribute.
    Buffers are bounded by the number of distinct values of an attribute,
    never by the rows of a user.
    """
    return mode_from_counts(attribute_counts(rows, user))


def slice_label(attribute: Column, num: Column, txt: Column) -> Column:
    """Metric label of a demographic slice: 'gender: male', 'os: iOS', 'age:20-29'."""
    return (F.when(attribute == "gender",
                   F.when(num == 1, F.lit("gender: male")).otherwise(F.lit("gender: female")))
            .when(attribute == "os", F.concat(F.lit("os: "), txt))
            .otherwise(F.concat(F.lit("age:"), age_band(num))))
