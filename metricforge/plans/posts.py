"""Jobs about feed posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricforge.functions.timecols import MICROS_PER_SECOND
from metricforge.operators.activity import distinct_events, ratio_ctr
from metricforge.operators.ordinals import kth_time
from metricforge.sources.tables import load


def post_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Views, likes, distinct viewers and likers and CTR of every post, and the hours until half of its likes had come in.

    Redelivered rows count once.  The hours run from the post's first view or
    like to its ceil(likes / 2)-th like; NULL without likes.
    """
    events = distinct_events(load(spark, folder, "feed_actions"))
    # one row for each user first: a post with a tenth of all rows meets partial sums only
    users = events.groupBy("post_id", "user_id").agg(
        F.min("time").alias("first"), F.count_if(F.col("action") == "view").alias("views"), F.count_if(F.col("action") == "like").alias("likes"))
    posts = users.groupBy("post_id").agg(
        F.min("first").alias("first_seen"), F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.count_if(F.col("views") > 0).alias("viewers"), F.count_if(F.col("likes") > 0).alias("likers"))
    likes = events.where("action = 'like'").groupBy("post_id", F.unix_micros("time").alias("at")).agg(F.count("*").alias("n"))
    half = likes.groupBy("post_id").agg(F.ceil(F.sum("n") / 2).alias("k"))
    reached = kth_time(likes, half, "post_id")
    hours = (F.col("at") - F.unix_micros("first_seen")) / (3600 * MICROS_PER_SECOND)
    return posts.join(reached, "post_id", "left").select(
        "post_id", "first_seen", "views", "likes", "viewers", "likers", ratio_ctr("likes", "views").alias("ctr"), hours.alias("half_likes_hours"))
