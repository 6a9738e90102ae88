"""Call-log operators on a small invented log."""

from metricforge.operators.calls import clean_log, hold_times, milestones

# Invented call-log rows for the test: one call with two holds, a copy of an
# event exported twice under a new row id, and rows with invalid ids.
ROWS = [
    (1, "100.5", 1000.0, 0, "INFO", "IVRSTART", None, None),
    (2, "100.5", 1001.0, 0, "ENTERQUEUE", "sales", None, None),
    (3, "100.5", 1002.0, 7, "CONNECT", None, None, 2.0),
    (4, "100.5", 1010.0, 7, "CALLERONHOLD", None, None, None),
    (5, "100.5", 1020.0, 7, "CALLEROFFHOLD", None, None, None),
    (6, "100.5", 1050.0, 7, "CALLERONHOLD", None, None, None),
    (7, "100.5", 1055.0, 7, "CALLEROFFHOLD", None, None, None),
    (8, "100.5", 1055.0, 7, "CALLEROFFHOLD", None, None, None),
    (9, "100.5", 1100.0, 7, "COMPLETECALLER", None, 98.9, 2.0),
    (10, "1e0.5", 1000.0, 0, "INFO", "IVRSTART", None, None),
    (11, None, 1000.0, 0, "INFO", "IVRSTART", None, None),
]
SCHEMA = ("row_id long, call_id string, time_id double, agent long, verb string, data string, "
          "call_duration double, queue_duration double")


def test_hold_pairs_worked_case(spark):
    clean = clean_log(spark.createDataFrame(ROWS, SCHEMA))
    assert clean.count() == 8
    on_off = sorted(r["hold_seconds"] for r in hold_times(clean).collect())
    assert on_off == [5, 10]
    every_gap = sorted(r["hold_seconds"] for r in hold_times(clean, pairs="all").collect())
    assert every_gap == [5, 10, 30]


def test_milestones_worked_case(spark):
    row = milestones(clean_log(spark.createDataFrame(ROWS, SCHEMA))).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["call_id"], r["agent"], r["call_duration"], r["queue_duration"]) == ("100.5", 7, 98, 2)
    assert r["call_end_time"] is not None and r["ivr_out_time"] is None


def test_volume_and_profile_laws(spark, sf001):
    from pyspark.sql import functions as F

    from metricforge.plans import calls

    clean = calls.call_log_clean(spark, sf001)
    n_calls, n_rows = clean.select("call_id").distinct().count(), clean.count()
    vol = calls.call_volume_resample(spark, sf001).groupBy("every").agg(F.sum("calls"), F.sum("events")).collect()
    assert len(vol) == 3 and all(r[1] == n_calls and r[2] == n_rows for r in vol)
    prof = calls.call_arrival_profile(spark, sf001).groupBy("part").agg(F.sum("calls")).collect()
    assert len(prof) == 3 and all(r[1] == n_calls for r in prof)
