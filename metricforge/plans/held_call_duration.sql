-- Mean call duration of held calls per operator and hour.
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
held AS (SELECT DISTINCT call_id FROM clean WHERE verb IN ('CALLERONHOLD', 'CALLEROFFHOLD'))
SELECT agent, CAST(hour(ts) AS INTEGER) AS hour, round_even(avg(call_duration), 2) AS mean_call_duration
FROM clean WHERE agent <> 0 AND call_id IN (SELECT call_id FROM held)
GROUP BY agent, hour(ts)
