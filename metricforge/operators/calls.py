"""Call-centre event log: validation, de-duplication and per-call milestones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_COLUMNS = ["call_id", "time_id", "agent", "verb", "data", "call_duration", "queue_duration"]
CLEAN_COLUMNS = ["row_id", "call_id", "ts", "agent", "verb", "data", "call_duration", "queue_duration"]

HOLD_ON, HOLD_OFF = "CALLERONHOLD", "CALLEROFFHOLD"
COMPLETIONS = ["COMPLETECALLER", "COMPLETEAGENT"]


def invalid_id(col: str = "call_id") -> Column:
    """A call id is invalid when NULL or when it contains a Latin letter."""
    return F.col(col).isNull() | F.col(col).rlike("[a-zA-Z]")


def unix_seconds_to_ts(col) -> Column:
    """Timestamp from Unix seconds with a fraction, rounded to microseconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.round(c * F.lit(1_000_000)).cast("long"))


def copies(log: DataFrame, ignore: str = "row_id") -> DataFrame:
    """Groups of rows equal in every column but ``ignore`` (NULL matching
    NULL), with their size and smallest ``ignore`` value.  Partial
    aggregation keeps the shuffle to one row per group and partition."""
    cols = [c for c in log.columns if c != ignore]
    return log.groupBy(*cols).agg(F.min(ignore).alias("first_" + ignore), F.count("*").alias("copies"))


def clean_log(raw: DataFrame) -> DataFrame:
    """Validated, de-duplicated log with typed timestamps.

    Rows with invalid call ids are dropped; rows equal in every column but
    ``row_id`` count once, keeping the smallest ``row_id``; ``ts`` is
    ``time_id`` read as UTC Unix seconds, fraction kept.
    """
    valid = raw.select("row_id", *EVENT_COLUMNS).where(~invalid_id())
    kept = copies(valid).withColumnRenamed("first_row_id", "row_id").drop("copies")
    return kept.select("row_id", "call_id", unix_seconds_to_ts("time_id").alias("ts"), "agent", "verb", "data",
                       "call_duration", "queue_duration")


def call_starts(clean: DataFrame) -> DataFrame:
    """Each call's start: its earliest event time."""
    return clean.groupBy("call_id").agg(F.min("ts").alias("start"))


def hold_times(clean: DataFrame, pairs: str = "on_off") -> DataFrame:
    """Length of each hold in whole seconds, on the off-hold row.

    Within a call, hold rows are ordered by time then row id; an off-hold row
    whose previous hold row is an on-hold row closes a hold.  With
    ``pairs="all"`` every hold row after the first gets the gap to its
    predecessor, whatever the two verbs.
    """
    holds = clean.where(F.col("verb").isin(HOLD_ON, HOLD_OFF))
    w = Window.partitionBy("call_id").orderBy("ts", "row_id")
    prev_verb = F.lag("verb").over(w)
    prev_ts = F.lag("ts").over(w)
    secs = ((F.unix_micros("ts") - F.unix_micros(prev_ts)) / F.lit(1_000_000)).cast("long")
    out = holds.select("row_id", "call_id", "ts", "agent", "verb", prev_verb.alias("_pv"),
                       secs.alias("hold_seconds"))
    if pairs == "on_off":
        out = out.where((F.col("verb") == HOLD_OFF) & (F.col("_pv") == HOLD_ON))
    else:
        out = out.where(F.col("_pv").isNotNull())
    return out.select("row_id", "call_id", "ts", "agent", "hold_seconds")


def milestones(clean: DataFrame) -> DataFrame:
    """One row per call with an INFO event and per agent it was connected to.

    Call-level times come from one aggregate by call; connect times from one
    aggregate by (call, agent) over CONNECT rows.  Both aggregate partially
    before shuffling, and a call without CONNECT gets agent 0 (the voice
    menu).  Durations are the call's smallest non-null value, truncated, 0
    when none.
    """
    def first(cond: Column) -> Column:
        return F.min(F.when(cond, F.col("ts")))

    verb = F.col("verb")
    calls = (clean.groupBy("call_id")
             .agg(first(verb == "INFO").alias("call_start"),
                  first(F.col("data") == "IVRGOAL").alias("ivr_out_time"),
                  first(verb == "ENTERQUEUE").alias("queue_in"),
                  first(verb.isin(*COMPLETIONS)).alias("call_end_time"),
                  F.min("call_duration").alias("_cd"), F.min("queue_duration").alias("_qd"))
             .where(F.col("call_start").isNotNull()))
    connects = (clean.where(verb == "CONNECT")
                .groupBy("call_id", "agent").agg(F.min("ts").alias("op_connect_time")))
    out = calls.join(connects, "call_id", "left")
    return out.select(
        "call_id", F.coalesce(F.col("agent"), F.lit(0).cast("long")).alias("agent"),
        "call_start", "ivr_out_time", "queue_in", "op_connect_time", "call_end_time",
        F.coalesce(F.col("_cd").cast("long"), F.lit(0).cast("long")).alias("call_duration"),
        F.coalesce(F.col("_qd").cast("long"), F.lit(0).cast("long")).alias("queue_duration"))
