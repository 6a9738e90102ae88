-- Validated, de-duplicated call log.
WITH valid AS (
  SELECT * FROM call_events WHERE call_id IS NOT NULL AND NOT regexp_matches(call_id, '[a-zA-Z]')
),
clean AS (
  SELECT min(row_id) AS row_id, call_id,
         make_timestamp(CAST(round(time_id * 1000000) AS BIGINT)) AS ts,
         agent, verb, data, call_duration, queue_duration
  FROM valid
  GROUP BY call_id, time_id, agent, verb, data, call_duration, queue_duration
)
SELECT row_id, call_id, ts, agent, verb, data, call_duration, queue_duration FROM clean
