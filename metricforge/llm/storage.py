"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from metricforge.session import checkpoint_root


_MADE: list[str] = []


def stored(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    Spark knows the size of the table, so it broadcasts it in a join only if it
    is below ``spark.sql.autoBroadcastJoinThreshold``.  Every call takes a new
    folder.  ``release`` removes it unless ``keep`` is set.
    """
    path = f"{checkpoint_root(df.sparkSession)}/llm/{label}-{uuid.uuid4().hex}"
    if not keep:
        _MADE.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release(spark: SparkSession) -> None:
    """Remove the intermediate tables that ``stored`` has made in this process so far.

    Call it only when all results that were built on them have been written.
    """
    while _MADE:
        path = spark._jvm.org.apache.hadoop.fs.Path(_MADE.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
