"""The daily rollup table: date partitions, reruns and partial reruns."""

from metricforge.plans import feed


def test_rollup_table_is_partitioned_and_rerun_safe(spark, sf001, tmp_folder):
    path = tmp_folder + "/rollup"
    first = feed.daily_activity_rollup(spark, sf001, table_path=path)
    table = spark.read.parquet(path)
    assert table.count() == first.count()
    assert table.select("event_date").distinct().count() == first.select("event_date").distinct().count()
    feed.daily_activity_rollup(spark, sf001, table_path=path)
    again = spark.read.parquet(path).select(*feed.ROLLUP_COLUMNS)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
