"""Round trips of the readers and writers, and the generic cleaning operators."""

import pytest
from pyspark.sql import functions as F

from metricforge.operators.cleaning import canonicalize, cast_columns, drop_sparse_columns, fill_constant
from metricforge.operators.timeseries import lags, trailing_mean
from metricforge.plans.devices import flatten_reports
from metricforge.sources.tables import load, read_report_json, read_series


def test_report_json_round_trip(spark, sf001, tmp_folder):
    pages = load(spark, sf001, "audience_reports")
    pages.write.json(tmp_folder + "/pages")
    back = read_report_json(spark, tmp_folder + "/pages")
    a = sorted(map(tuple, flatten_reports(pages).collect()), key=str)
    b = sorted(map(tuple, flatten_reports(back).collect()), key=str)
    assert a == b and len(a) > 0


#: Made up for the test: all that a text cell may hold.
CELLS = [None, "", '"', '""', 'a"b', "\\", 'a\\"b', "a\nb", "a\r\nb", "\r", "\n", " a ", "\t", ";", ",", "a,b;c\td", '"a', 'a"', "\u65e5\u672c", "NaN", "null",
         "\\N", "\u2028", "\x00", "#x", "\ufeffx", "'", '"\n', "1686393501.0190", "x" * 5000]


def test_series_csv_round_trip(spark, tmp_folder):
    with open(tmp_folder + "/orders.csv", "w") as fh:
        fh.write("datetime,num_orders\n2018-03-01 00:00:00,9\n2018-03-01 00:10:00,14\n2018-03-01 00:20:00,\n")
    df = read_series(spark, tmp_folder + "/orders.csv").orderBy("ts").collect()
    assert [r["num_orders"] for r in df] == [9, 14, None]
    assert df[1]["ts"].minute == 10


def test_cleaning_operators(spark):
    df = spark.createDataFrame([("village Ozersk", 1.9, None), ("Ozersk", None, None), (None, 3.0, 1.0)],
                               "town string, closed_creds double, rare double")
    out = cast_columns(df, ["creds"], "long")
    assert [r["closed_creds"] for r in out.collect()] == [1, None, 3]
    assert fill_constant(df, {"closed_creds": 0.0}).where("closed_creds = 0").count() == 1
    assert [r["town"] for r in canonicalize(df, {"village Ozersk": "Ozersk"}).collect()] == ["Ozersk", "Ozersk", None]
    assert drop_sparse_columns(df, 50).columns == ["town", "closed_creds"]


def test_lags_and_trailing_mean(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(5)], "k int, ts int, v double")
    out = lags(df, "v", 2, ["k"]).withColumn("m", trailing_mean("v", 2, ["k"])).orderBy("ts").collect()
    assert [r["lag_2"] for r in out] == [None, None, 0.0, 1.0, 2.0]
    assert [r["m"] for r in out] == [None, None, 0.5, 1.5, 2.5]
