"""Mix sources to target weights by weighted fair queueing.

The documents of a source, shuffled, stand in a queue.  Each gets a virtual
finish time: the words of its source up to its own end, divided by the source's
target.  Taking documents in order of finish time keeps all sources at the same
share of their targets at any moment, and the order is cut where the
total budget is spent.  A source queues up twice, so its documents can be
taken up to two times.

Running totals go over explicit parts of the shuffled order, so a source with a
third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricforge.llm.storage import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Budget as a share of all words, and how often a document may be taken.
SHARE, REPEATS = 1.5, 2
#: Ranges that finish times are summed up in at a time.
RANGES = 4096


def word_count(text: str) -> F.Column:
    """Number of runs outside ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size and target for a table of source and size.

    Sources share the budget by weight.  None gets more than ``REPEATS`` times its
    size; what is left over goes to the others by weight.  Names are ordered by code
    point, NULL last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    everything = Window.partitionBy()
    # sources fill up in order of full_at; the level is the highest that any of them sees
    level = (SHARE * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
             ) / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight).withColumn("most", REPEATS * F.col("source_size"))
            .withColumn("full_at", F.col("most") / F.col("weight")).withColumn("level", level)
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target")))


def finish_times(sizes: DataFrame, seed: int = 7) -> DataFrame:
    """Add source_size, target, finish, again and copies to a stored table.

    finish is the virtual finish time of the first copy; each further one follows ``again`` later.

    ``sizes`` has ``key`` (any value to shuffle by), source and size.  Rows with equal
    keys and sizes are interchangeable.  Documents without words are never
    taken; a source that has no others gets the target 0.  An empty table gives an empty result.
    """
    targets = stored(source_targets(sizes), "targets")
    parts = int(sizes.count() ** 0.5) + 1  # neither the parts nor the rows in one grow with all rows
    queued = sizes.withColumn("_order", F.xxhash64("key", F.lit(seed)))
    queued = queued.withColumn("_part", F.shiftrightunsigned("_order", 32) % parts)
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = queued.groupBy("source", "_part").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("_s"), F.col("_part").alias("_p"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("source", "_part").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, 0)
    timed = (queued.withColumn("_so_far", F.sum("size").over(inside))
             .join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))
             .join(targets.withColumnRenamed("source", "_t"), F.col("source").eqNullSafe(F.col("_t")))
             .withColumn("finish", F.when(F.col("size") > 0, F.try_divide(F.col("_before") + F.col("_so_far"), "target")))
             .withColumn("again", F.try_divide("source_size", "target"))
             .select(*sizes.columns, "source_size", "target", "finish", "again"))
    timed = stored(timed, "finish-times")
    last = last_finish(timed)
    copies = [F.when(F.col("finish") + i * F.col("again") <= last, 1).otherwise(0) for i in range(REPEATS)]
    return timed.withColumn("copies", sum(copies, F.lit(0)))


def last_finish(timed: DataFrame) -> float:
    """The latest finish time up to which all copies together stay within the total budget.

    Sizes are summed up in ranges of time.  The range in which the budget runs out is cut again, until
    a single time is left.
    """
    copies = timed.where("finish is not null").select("size", F.explode(F.array(
        *[F.col("finish") + i * F.col("again") for i in range(REPEATS)])).alias("at"))
    budget = SHARE * (timed.agg(F.sum("size")).first()[0] or 0)
    low, high = copies.agg(F.min("at"), F.max("at")).first()
    latest, spent = float("-inf"), 0
    while low is not None:
        place = F.floor((F.col("at") - low) / (high - low) * RANGES) if low < high else F.lit(0)
        ranges = copies.where(F.col("at").between(low, high)).groupBy(place.alias("place")).agg(
            F.sum("size").alias("n"), F.min("at").alias("low"), F.max("at").alias("high")).orderBy("place").collect()
        spends = next((r for r in ranges if (spent := spent + r["n"]) > budget), None)
        if spends is None:
            return float("inf")
        spent -= spends["n"]
        latest = max([latest] + [r["high"] for r in ranges if r["place"] < spends["place"]])
        if spends["low"] == spends["high"]:
            return latest
        low, high = spends["low"], spends["high"]
    return latest


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, its source's words and target, and the words that the mix takes, repeats counted."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = stored(docs.select("doc_id", F.col("doc_id").alias("key"), "source", word_count("text").alias("size")), "sizes")
    return finish_times(sizes).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """The documents that the mix takes, as often as it takes them, in order of virtual finish time; columns unchanged.

    The order depends on the documents alone, so reruns agree.
    """
    rows = stored(docs.select(F.struct("*").alias("_doc"), F.monotonically_increasing_id().alias("_row"), F.xxhash64(F.struct("*")).alias("key"),
                              F.col(source).alias("source"), word_count(text).alias("size")), "rows")
    taken = finish_times(rows.select("_row", "key", "source", "size")).where("copies > 0").select("_row", "key", "finish", "again", "copies")
    repeated = rows.select("_doc", "_row").join(taken, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.orderBy(F.col("finish") + (F.col("_copy") - 1) * F.col("again"), "key").select("_doc.*")
