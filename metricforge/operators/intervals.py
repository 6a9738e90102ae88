"""How many intervals are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricforge.functions.timecols import MICROS_PER_SECOND

#: Time that one task sweeps for one kind of interval.
PIECE_SECONDS = 60


def in_progress(spans: DataFrame, bounds: DataFrame, names: list[str], seconds: int) -> DataFrame:
    """Peak and mean number of open intervals per name and gap-free bucket of time.

    ``spans`` has name, begin and end in microseconds since 1970; an interval is open from begin up to, excluding,
    end.  Those without a begin, without an end or with an end not later count nowhere.  ``bounds`` has one row with low and
    high: buckets of ``seconds`` (a multiple of 60, from midnight UTC) run from the one that holds low to the one that holds high.

    Beginnings and ends are changes of a level.  Changes of one moment are added first, then
    each minute is swept on its own; the level at its start is the sum of all minutes before,
    from a table of one row for each minute with a change.
    """
    bucket, piece = seconds * MICROS_PER_SECOND, PIECE_SECONDS * MICROS_PER_SECOND
    changes = spans.where("begin < end").select("name", F.explode(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("c")).select("name", "c.*")
    starts = bounds.where("low is not null").select(
        F.explode(F.sequence(*[F.floor(F.col(c) / bucket) * bucket for c in ("low", "high")], F.lit(bucket))).alias("at"))
    marks = starts.select(F.explode(F.array(*map(F.lit, names))).alias("name"), "at", F.lit(0).alias("change"))
    moments = (changes.unionByName(marks).groupBy("name", "at").agg(F.sum("change").alias("change"))
               .withColumn("piece", F.floor(F.col("at") / piece)))
    before = Window.partitionBy("name").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("name", "piece").agg(F.sum("change").alias("change")).select(
        "name", "piece", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("name", "piece").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    start = F.floor(F.col("at") / bucket) * bucket
    levels = (moments.withColumn("so_far", F.sum("change").over(so_far)).join(carried, ["name", "piece"])
              .withColumn("start", start).withColumn("level", F.col("carried") + F.col("so_far")))
    # each change counts for the rest of its bucket, and the level before the bucket for all of it
    rest = F.sum(F.col("change") * (F.col("start") + bucket - F.col("at")))
    whole = F.max(F.when(F.col("at") == F.col("start"), F.col("carried"))) * bucket
    return levels.groupBy("name", "start").agg(F.max("level").alias("peak"), ((whole + rest) / bucket).alias("mean")).withColumn(
        "start", F.timestamp_micros("start"))
