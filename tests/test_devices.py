"""Laws of the report flattening and the ARPU ranking."""

from pyspark.sql import functions as F

from metricforge.plans import devices
from metricforge.sources.tables import load


def test_rows_per_report_equal_items(spark, sf001):
    flat = devices.audience_report_flatten(spark, sf001).groupBy("report_id").count()
    pages = load(spark, sf001, "audience_reports").select("report_id", F.size("data").alias("n"))
    assert flat.join(pages, "report_id", "full").where(F.coalesce("count", F.lit(0)) != F.col("n")).count() == 0


def test_arpu_ranks_are_a_permutation(spark, sf001):
    for keep in (False, True):
        r = devices.device_arpu(spark, sf001, keep_unknown=keep).toPandas()
        assert sorted(r["rank"]) == list(range(1, len(r) + 1))
        top = r.sort_values("rank")
        known = top["arpu"].dropna().to_numpy()
        assert all(known[i] >= known[i + 1] for i in range(len(known) - 1))
