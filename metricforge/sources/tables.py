"""Loading the raw tables.

Each table lives in a folder as ``<name>.parquet``.  Only the columns a job
selects are read: Catalyst prunes the scan to them and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The raw table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Quoted text holds separators, line breaks and backslashes as they are, and a quote as two quotes.
DELIMITED = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n",
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Stands for NULL while a file is parsed.  Unicode reserves these code points for such marks, so no text has them.
NULL_MARK = "\ufdd0\ufdd1"


def read_delimited(spark: SparkSession, path: str, sep: str = ",", schema=None,
                   index_col: str | None = None) -> DataFrame:
    """Delimited text with a header (comma, semicolon or tab), text exactly as it was written.

    A cell with nothing in it is NULL, and one with two quotes is empty text.  A
    ``schema`` names and types the columns by position; without one every column is text.
    An unnamed first column (Spark calls it ``_c0``) is renamed to ``index_col``.
    A cell that does not fit its type ends the job.  Since a quoted cell may
    hold line breaks, each file is read by one task: deliver large logs as many files.
    """
    reader = spark.read.options(**DELIMITED).options(sep=sep, multiLine=True, mode="FAILFAST", nullValue=NULL_MARK, emptyValue="")
    df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    if index_col and "_c0" in df.columns:
        df = df.withColumnRenamed("_c0", index_col)
    return df


def decimal_comma(col) -> F.Column:
    """Text with ',' as decimal separator as a double ('1816,61' -> 1816.61).

    Text that is not such a number gives NULL.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    ok = c.rlike(r"^[+-]?[0-9]+(,[0-9]+)?$")
    return F.when(ok, F.translate(c, ",", ".").try_cast("double"))


def none_as_null(col) -> F.Column:
    """The literal text 'None' read as NULL; any other text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit("None"), c)


# Nested web-analytics report pages as landed JSON documents.
REPORT_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("query", T.StructType([
        T.StructField("dimensions", T.ArrayType(T.StringType())),
        T.StructField("metrics", T.ArrayType(T.StringType())),
    ])),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("dimensions", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
        T.StructField("metrics", T.ArrayType(T.DoubleType())),
    ]))),
    T.StructField("total_rows", T.LongType()),
])


def read_report_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Landed report pages (one JSON document per page, or per file with
    ``multi_line``) with the declared nested schema; no inference pass."""
    return spark.read.schema(REPORT_SCHEMA).option("multiLine", multi_line).json(path)


def read_series(spark: SparkSession, path: str, ts: str = "ts", value: str = "num_orders",
                fmt: str = "yyyy-MM-dd HH:mm:ss", sep: str = ",") -> DataFrame:
    """Delimited time series whose first column is the time axis (read as
    UTC) and whose second is a count."""
    raw = spark.read.option("header", True).option("sep", sep).csv(path)
    first, second = raw.columns[0], raw.columns[1]
    stamp = F.to_timestamp(F.concat(F.col(first), F.lit(" +0000")), fmt + " Z")
    return raw.select(stamp.alias(ts), F.col(second).try_cast("long").alias(value))
