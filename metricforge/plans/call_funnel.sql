-- Distinct calls per funnel stage and conversion from the previous stage.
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
s AS (
  SELECT 1 AS step, 'INFO' AS stage, count(DISTINCT call_id) FILTER (WHERE verb = 'INFO') AS calls FROM clean
  UNION ALL SELECT 2, 'ENTERQUEUE', count(DISTINCT call_id) FILTER (WHERE verb = 'ENTERQUEUE') FROM clean
  UNION ALL SELECT 3, 'CONNECT', count(DISTINCT call_id) FILTER (WHERE verb = 'CONNECT') FROM clean
)
SELECT CAST(a.step AS INTEGER) AS step, a.stage, CAST(a.calls AS BIGINT) AS calls,
       CASE WHEN a.step > 1 AND b.calls <> 0 THEN round_even(100.0 * a.calls / b.calls, 2) END AS pct_of_previous
FROM s a LEFT JOIN s b ON b.step = a.step - 1
