"""From raw documents to token files: quality, near duplicates, benchmark leaks, mixing, output.

Each stage takes the session, the documents that the stage before kept, and
the folder of the input tables.  All but the last return the columns they were given.
A stage's result must be written before the next stage starts, which removes
the intermediate tables of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricforge.llm.decontamination import without_leaks
from metricforge.llm.mixing import mixed_documents
from metricforge.llm.near_duplicates import without_duplicates
from metricforge.llm.quality_rules import keep_good
from metricforge.llm.storage import release, stored
from metricforge.llm.token_output import written_report


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules of their language and source keep."""
    release(spark)
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    release(spark)
    return without_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    release(spark)
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as the weights of their sources ask for."""
    release(spark)
    return mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return where each document lies in them."""
    release(spark)
    return written_report(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing", mixing),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's rows are written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"), keep=True)
    return docs
