-- Share of queued calls that waited strictly under 20 seconds.
WITH valid AS (
  SELECT * FROM call_events WHERE call_id IS NOT NULL AND NOT regexp_matches(call_id, '[a-zA-Z]')
),
clean AS (
  SELECT min(row_id) AS row_id, call_id,
         make_timestamp(CAST(round(time_id * 1000000) AS BIGINT)) AS ts,
         agent, verb, data, call_duration, queue_duration
  FROM valid
  GROUP BY call_id, time_id, agent, verb, data, call_duration, queue_duration
),
q AS (SELECT DISTINCT call_id FROM clean WHERE verb = 'ENTERQUEUE'),
f AS (SELECT DISTINCT call_id FROM clean WHERE queue_duration < 20 AND call_id IN (SELECT call_id FROM q))
SELECT 20.0 AS limit_seconds, CAST((SELECT count(*) FROM q) AS BIGINT) AS queued,
       CAST((SELECT count(*) FROM f) AS BIGINT) AS fast,
       CASE WHEN (SELECT count(*) FROM q) <> 0 THEN 100.0 * (SELECT count(*) FROM f) / (SELECT count(*) FROM q) END AS pct
