"""Locality canonicalisation and the group-mean fill on invented adverts."""

from pyspark.sql import functions as F

from metricforge.operators.cleaning import canonical_locality, fill_group_mean


def test_spelling_variants_share_a_name(spark):
    # invented locality spellings for the test
    names = ["Ozersk", "village Ozersk", "settlement Ozërsk", "urban settlement Ozersk", "Village Ozersk",
             "settlement village Ozersk", "Marigrad"]
    df = spark.createDataFrame([(n,) for n in names], "raw string")
    got = [r[0] for r in df.select(canonical_locality("raw")).collect()]
    assert got == ["Ozersk", "Ozersk", "Ozersk", "Ozersk", "Village Ozersk", "village Ozersk", "Marigrad"]


def test_group_mean_fill_levels(spark):
    rows = [(1, 40, 1, 20.0), (2, 40, 1, None), (3, 50, 2, 30.0), (4, 60, 2, None), (5, 70, None, None)]
    df = spark.createDataFrame(rows, "id long, area long, rooms int, living double")
    out = {r["id"]: r["living"] for r in fill_group_mean(df, "living", ["area", "rooms"]).collect()}
    # id 2 from its area group, id 4 from its rooms group, id 5 has no group with a value
    assert out == {1: 20.0, 2: 20.0, 3: 30.0, 4: 30.0, 5: None}
    assert df.where(F.col("living").isNull()).count() == 3
