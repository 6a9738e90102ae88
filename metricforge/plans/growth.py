"""Jobs about the growth of the user base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricforge.functions.timecols import SECONDS_PER_DAY, MICROS_PER_SECOND
from metricforge.sources.tables import load

#: Weeks that one long of the activity bitmaps covers; shifts by one week stay positive.
WORD = 60
#: From 1970-01-01, a Thursday, to the Monday of its week.
MONDAY = 3


def active_weeks(users: DataFrame) -> DataFrame:
    """Columns user_id, word and bits: bit i is set if the user was active in week ``WORD * word + i`` since 1970.

    ``users`` has user_id and time.  A bitmap is one long for each user and 60 weeks, and joins
    partial ones by a bitwise or, so repeated rows change nothing.
    """
    week = F.floor((F.floor(F.unix_micros("time") / (SECONDS_PER_DAY * MICROS_PER_SECOND)) + MONDAY) / 7)
    return users.select("user_id", week.alias("week")).groupBy("user_id", F.floor(F.col("week") / WORD).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("week", F.lit(WORD)).cast("int"))).alias("bits"))


def user_growth_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Active, new, retained, returning and lost users of every week from the first to the last with a row.

    Active means a feed row or a sent message.  New: in no earlier week.  Retained: also in the week before.  Returning:
    in an earlier week, but not the one before.  Lost: in the week before, but not in this one.
    """
    acts = load(spark, folder, "feed_actions").select("user_id", "time").unionAll(load(spark, folder, "message_actions").select("user_id", "time"))
    by_word = Window.partitionBy("user_id").orderBy("word")
    last, bits = F.lag("word").over(by_word), F.col("bits")
    carried = F.when(last == F.col("word") - 1, F.shiftright(F.lag("bits").over(by_word), WORD - 1)).otherwise(0)
    before = F.shiftleft(bits, 1).bitwiseOR(carried)
    seen = active_weeks(acts).select("word", "bits", bits.bitwiseAND(before).alias("retained"),
                                     F.when(last.isNull(), bits.bitwiseAND(-bits)).otherwise(0).alias("new"))
    # users with equal bitmaps count together, which leaves far fewer rows than users
    alike = seen.groupBy("word", "bits", "retained", "new").agg(F.count("*").alias("users"))
    weeks = alike.select("*", F.explode(F.sequence(F.lit(0), F.lit(WORD - 1))).alias("i"))
    sums = [F.sum(F.col("users") * F.getbit(c, F.col("i"))).alias(c) for c in ("bits", "new", "retained")]
    weeks = weeks.groupBy((F.col("word") * WORD + F.col("i")).alias("week")).agg(*sums)
    span = weeks.where("bits > 0").agg(F.min("week").alias("low"), F.max("week").alias("high")).where("low is not null")
    grid = span.select(F.explode(F.sequence("low", "high")).alias("week"))
    counts = grid.join(weeks, "week", "left").select("week", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("bits", "new", "retained")])
    lost = F.lag("bits", 1, 0).over(Window.orderBy("week")) - F.col("retained")
    return counts.select(F.date_from_unix_date((F.col("week") * 7 - MONDAY).cast("int")).alias("week_start"), F.col("bits").alias("active_users"),
                         F.col("new").alias("new_users"), "retained", (F.col("bits") - F.col("new") - F.col("retained")).alias("returning"), lost.alias("lost"))
