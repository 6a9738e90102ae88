-- One row per call and connected agent with milestone times and durations.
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
calls AS (
  SELECT call_id, min(ts) FILTER (WHERE verb = 'INFO') AS call_start,
         min(ts) FILTER (WHERE data = 'IVRGOAL') AS ivr_out_time,
         min(ts) FILTER (WHERE verb = 'ENTERQUEUE') AS queue_in,
         min(ts) FILTER (WHERE verb IN ('COMPLETECALLER', 'COMPLETEAGENT')) AS call_end_time,
         min(call_duration) AS cd, min(queue_duration) AS qd
  FROM clean GROUP BY call_id HAVING count(*) FILTER (WHERE verb = 'INFO') > 0
),
conn AS (SELECT call_id, agent, min(ts) AS op_connect_time FROM clean WHERE verb = 'CONNECT' GROUP BY 1, 2)
SELECT c.call_id, coalesce(k.agent, 0) AS agent, c.call_start, c.ivr_out_time, c.queue_in, k.op_connect_time,
       c.call_end_time, CAST(coalesce(trunc(c.cd), 0) AS BIGINT) AS call_duration,
       CAST(coalesce(trunc(c.qd), 0) AS BIGINT) AS queue_duration
FROM calls c LEFT JOIN conn k USING (call_id)
